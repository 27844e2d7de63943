"""Command-line interface. Run with `python -m loanmart COMMAND` or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from loanmart.definitions import (
    BAD_DPD,
    COHORT_CUTOFF,
    FIRST_MONTH,
    LABEL_MOB,
    LAST_MONTH,
    LabelDefinition,
    month_starts,
    parse_day,
)
from loanmart.operators.curves import bad_rate_curve
from loanmart.operators.deliveries import expand_extra_columns
from loanmart.plans.audit import (
    audit_snapshot_contents,
    inspect_label_store,
    audit_snapshot_counts,
)
from loanmart.plans.backfill import backfill, catch_up, daily_backfill, resume_backfill
from loanmart.plans.compaction import compact_store
from loanmart.plans.corrections import refresh_corrected_days
from loanmart.plans.ingest import ingest_csv_files, ingest_day, validate_ledger
from loanmart.plans.repair import repair_snapshots
from loanmart.plans.reporting import publish_reports
from loanmart.plans.stages import Mart, build_silver, publish_labels
from loanmart.queries.catalog import QUERIES
from loanmart.schema import CHANGES_SCHEMA
from loanmart.session import is_local, session_builder
from loanmart.sources.change_log import ChangeLog
from loanmart.sources.folders import Folder
from loanmart.sources.ledger_csv import (
    read_csv_lines,
    read_ledger_csv,
    stream_ledger_csv,
)
from loanmart.streaming.closing import MonthClose, Support
from loanmart.streaming.landing import LabelPublisher, LedgerLanding
from loanmart.streaming.monitors import (
    ChangeMonitor,
    LabelOutcomes,
    LiveBadRateCurve,
    WatchList,
)
from loanmart.streaming.upsert import SilverUpsert

Arguments = argparse.Namespace

_MAX_PREVIEW_ROWS = 100

_LEDGER_STREAMS = {
    "landing": lambda spark, args: LedgerLanding(
        spark, args.root, _parse_column_types(args)
    ),
    "labels": lambda spark, args: LabelPublisher(
        spark, args.root, _get_label_definition(args), _parse_column_types(args)
    ),
    "curve": lambda spark, args: LiveBadRateCurve(
        spark, args.root, _get_month_starts(args), _parse_column_types(args)
    ),
    "watch-list": lambda spark, args: WatchList(
        spark, args.root, _parse_column_types(args)
    ),
    "outcomes": lambda spark, args: LabelOutcomes(
        spark, args.root, _parse_column_types(args)
    ),
    "close": lambda spark, args: MonthClose(
        spark,
        args.root,
        definition=_get_label_definition(args),
        support=Support(args.min_rows, as_of=args.as_of),
        types=_parse_column_types(args),
    ),
}
_CHANGE_STREAMS = {
    "change-monitor": lambda spark, args: ChangeMonitor(spark, args.root),
    "upsert": lambda spark, args: SilverUpsert(
        _open_mart(spark, args), args.root, _open_change_log(spark, args)
    ),
}


def _parse_date_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a real day as YYYY-MM-DD"
        ) from None


def _parse_type_arg(text: str) -> tuple[str, str]:
    name, _, type_name = text.rpartition("=")
    if not name or not type_name:
        raise argparse.ArgumentTypeError(f"{text!r} is not COLUMN=TYPE")
    return name, type_name


_DATE_ARG_KWARGS = {"type": _parse_date_arg, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--source": {
        "required": True,
        "help": "the ledger's CSV file or folder, with a header",
    },
    "--multi-line": {"action": "store_true", "help": "CSV values may hold line breaks"},
    "--mart": {
        "default": "mart",
        "help": "the folder of the three stores (default: %(default)s)",
    },
    "--bronze": {"help": "the bronze store, if not MART/bronze"},
    "--silver": {"help": "the silver store, if not MART/silver"},
    "--gold": {"help": "the label store, if not MART/gold"},
    "--snapshotdate": _DATE_ARG_KWARGS | {"required": True, "help": "the day to land"},
    "--day": _DATE_ARG_KWARGS
    | {"help": "one day, instead of the month starts of a range"},
    "--start": _DATE_ARG_KWARGS
    | {"default": FIRST_MONTH, "help": "default: %(default)s"},
    "--end": _DATE_ARG_KWARGS | {"default": LAST_MONTH, "help": "default: %(default)s"},
    "--run-date": _DATE_ARG_KWARGS | {"required": True, "help": "the day of this run"},
    "--cutoff": _DATE_ARG_KWARGS
    | {"default": COHORT_CUTOFF, "help": "take loans that started before it"},
    "--dpd": {
        "type": int,
        "default": BAD_DPD,
        "help": "days past due (default: %(default)s)",
    },
    "--mob": {
        "type": int,
        "default": LABEL_MOB,
        "help": "months on book (default: %(default)s)",
    },
    "--type": {
        "type": _parse_type_arg,
        "action": "append",
        "default": [],
        "metavar": "COLUMN=TYPE",
        "help": "declare a column's type, such as 'due_amt=decimal(18,2)'; a mart remembers it",
    },
    "--mixed-headers": {"action": "store_true", "help": "the source's headers differ"},
    "--resume": {"action": "store_true", "help": "finish a run that stopped"},
    "--as-of": _DATE_ARG_KWARGS
    | {"default": date.max, "help": "close no month on the strength of later days"},
    "--min-rows": {
        "type": int,
        "default": Support.min_rows,
        "help": "rows that prove a day",
    },
    "--checksums": {
        "action": "store_true",
        "help": "compare the rows, not just their number",
    },
    "--changes": {"required": True, "help": "a Parquet table of new changes"},
    "--output": {
        "help": "write Parquet to this new folder instead of printing the first rows"
    },
    "--tables": {"required": True, "help": "the folder of Parquet input tables"},
    "--inbox": {"required": True, "help": "the folder where files arrive"},
    "--root": {
        "required": True,
        "help": "the folder for the job's tables and checkpoints",
    },
    "--every": {"help": "keep running at this interval, such as '10 minutes'"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "job": {"choices": [*_LEDGER_STREAMS, *_CHANGE_STREAMS]},
}
_SOURCE_OPTIONS = ("--source", "--multi-line")
_BACKFILL_OPTIONS = (*_SOURCE_OPTIONS, "--mixed-headers", "--type")
_STORE_OPTIONS = ("--mart", "--bronze", "--silver", "--gold")
_DATE_RANGE_OPTIONS = ("--start", "--end")
_LABEL_OPTIONS = ("--dpd", "--mob")


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanmart").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or session_builder().getOrCreate(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanmart")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command(
        "backfill",
        _backfill,
        *_BACKFILL_OPTIONS,
        *_STORE_OPTIONS,
        *_DATE_RANGE_OPTIONS,
        *_LABEL_OPTIONS,
        "--resume",
    )
    add_command(
        "daily-backfill",
        _daily_backfill,
        *_BACKFILL_OPTIONS,
        *_STORE_OPTIONS,
        *_DATE_RANGE_OPTIONS,
        *_LABEL_OPTIONS,
    )
    add_command(
        "catch-up",
        _catch_up,
        "--run-date",
        *_BACKFILL_OPTIONS,
        *_STORE_OPTIONS,
        "--start",
        *_LABEL_OPTIONS,
    )
    add_command("ingest", _ingest, "--snapshotdate", *_SOURCE_OPTIONS, *_STORE_OPTIONS)
    add_command("deliveries", _deliveries, "--inbox", "--root")
    add_command("validate", _validate, *_SOURCE_OPTIONS, "--root")
    add_command(
        "silver", _silver, *_STORE_OPTIONS, "--day", *_DATE_RANGE_OPTIONS, "--type"
    )
    add_command(
        "labels",
        _labels,
        *_STORE_OPTIONS,
        "--day",
        *_DATE_RANGE_OPTIONS,
        *_LABEL_OPTIONS,
    )
    add_command(
        "refresh", _refresh, "--changes", *_STORE_OPTIONS, *_LABEL_OPTIONS, "--type"
    )
    add_command("repair", _repair, *_STORE_OPTIONS, *_LABEL_OPTIONS, "--type")
    add_command("compact", _compact, "--root", *_STORE_OPTIONS)
    add_command(
        "audit", _audit, *_STORE_OPTIONS, *_LABEL_OPTIONS, "--checksums", "--output"
    )
    add_command("inspect", _inspect, *_STORE_OPTIONS, "--output")
    add_command("curve", _curve, *_STORE_OPTIONS, "--dpd", "--cutoff", "--output")
    add_command("reports", _reports, *_STORE_OPTIONS, *_DATE_RANGE_OPTIONS)
    add_command("query", _query, "query", "--tables", "--output")
    stream_options = (
        "job",
        "--inbox",
        "--root",
        "--every",
        "--type",
        "--as-of",
        "--min-rows",
    )
    add_command(
        "stream",
        _stream,
        *stream_options,
        *_STORE_OPTIONS,
        *_DATE_RANGE_OPTIONS,
        *_LABEL_OPTIONS,
    )
    add_command("rerun", _rerun, "--root", *_LABEL_OPTIONS, "--type")
    return parser


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill bronze, silver and gold for the first day of each month in a date range."""
    job = resume_backfill if args.resume else backfill
    job(
        _read_ledger(spark, args),
        _open_mart(spark, args),
        args.start,
        args.end,
        *_get_build_args(spark, args),
    )


def _daily_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill bronze, silver and gold for every day with data in a date range."""
    ledger_df = _read_ledger(spark, args)
    mart = _open_mart(spark, args)
    daily_backfill(ledger_df, mart, args.start, args.end, *_get_build_args(spark, args))


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Build any missing monthly snapshots up to the run date."""
    ledger_df = _read_ledger(spark, args)
    mart = _open_mart(spark, args)
    catch_up(ledger_df, mart, args.run_date, args.start, *_get_build_args(spark, args))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load or refresh one snapshot date in bronze."""
    bronze = _open_mart(spark, args).bronze
    change_log = _open_change_log(spark, args)
    ingest_day(
        args.source, bronze, args.snapshotdate, change_log, multiLine=args.multi_line
    )


def _deliveries(spark: SparkSession, args: Arguments) -> None:
    """Ingest CSV files with differing headers and list the rejected files."""
    ingest_csv_files(read_csv_lines(spark, args.inbox), args.root)


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Quarantine source rows with missing or malformed values."""
    validate_ledger(
        read_ledger_csv(spark, args.source, multiLine=args.multi_line), args.root
    )


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver from bronze."""
    mart = _open_mart(spark, args)
    build_silver(
        mart.bronze,
        mart.silver,
        _get_snapshot_dates(args),
        _parse_column_types(args),
        _open_change_log(spark, args),
    )


def _labels(spark: SparkSession, args: Arguments) -> None:
    """Publish labels from silver, overwriting existing labels for the same dates."""
    mart = _open_mart(spark, args)
    publish_labels(
        mart.silver, mart.gold, _get_snapshot_dates(args), _get_label_definition(args)
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections, log them in MART/changes and rebuild the affected snapshots."""
    changes_df = spark.read.parquet(args.changes)
    change_log = _open_change_log(spark, args)
    refresh_corrected_days(
        changes_df,
        _open_mart(spark, args),
        change_log,
        _get_label_definition(args),
        _parse_column_types(args),
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver and gold snapshots that are missing or out of sync with bronze."""
    repair_snapshots(_open_mart(spark, args), *_get_build_args(spark, args))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the streaming output under ROOT into finalized mart snapshots."""
    mart = _open_mart(spark, args)
    for layer, stream_store in Mart.under(spark, args.root).layers.items():
        print(
            f"{layer}: {len(compact_store(stream_store, mart.layers[layer]))} days compacted"
        )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Report the snapshot dates where silver or gold is out of sync with bronze."""
    mart = _open_mart(spark, args)
    definition = _get_label_definition(args)
    if args.checksums:
        report_df = audit_snapshot_contents(
            mart, definition, _open_change_log(spark, args)
        )
    else:
        report_df = audit_snapshot_counts(mart, definition)
    _write_or_show(report_df.orderBy("snapshot_date"), args)


def _inspect(spark: SparkSession, args: Arguments) -> None:
    """Show row counts and a preview of the label store."""
    _write_or_show(inspect_label_store(_open_mart(spark, args).gold), args)


def _curve(spark: SparkSession, args: Arguments) -> None:
    """Compute the bad rate by months on book."""
    _write_or_show(
        bad_rate_curve(_open_mart(spark, args).silver.read(), args.dpd, args.cutoff),
        args,
    )


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Write the monthly risk reports to MART/reports."""
    publish_reports(
        _open_mart(spark, args).silver, _get_month_starts(args), f"{args.mart}/reports"
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of tables."""
    _write_or_show(QUERIES[args.query](spark, args.tables), args)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on incoming ledger files (CSV) or change files (Parquet)."""
    if args.job in _LEDGER_STREAMS:
        stream_df = stream_ledger_csv(spark, args.inbox)
    else:
        stream_df = spark.readStream.schema(CHANGES_SCHEMA).parquet(args.inbox)
    job = (_LEDGER_STREAMS | _CHANGE_STREAMS)[args.job](spark, args)
    if args.every:
        job.follow(stream_df, args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream_df)


def _rerun(spark: SparkSession, args: Arguments) -> None:
    """Republish months that received late data after `stream close` finalized them."""
    job = MonthClose(
        spark,
        args.root,
        definition=_get_label_definition(args),
        types=_parse_column_types(args),
    )
    for month, label_count in job.rerun().items():
        print(f"{month}: {label_count} labels")


def _read_ledger(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.mixed_headers:
        ingest_result = ingest_csv_files(
            read_csv_lines(spark, args.source), f"{args.mart}/deliveries"
        )
        return expand_extra_columns(ingest_result.accepted)
    return read_ledger_csv(spark, args.source, multiLine=args.multi_line)


def _open_mart(spark: SparkSession, args: Arguments) -> Mart:
    roots = [
        getattr(args, name) or f"{args.mart}/{name}"
        for name in ("bronze", "silver", "gold")
    ]
    for root in roots:
        is_relative = not root.startswith(("/", "file:"))
        if is_relative and not is_local(spark) and Folder(spark, root).is_local_disk():
            raise SystemExit(f"{root} is on this machine only; name a shared folder")
    return Mart.at(spark, *roots)


def _get_build_args(spark: SparkSession, args: Arguments) -> tuple:
    """Return the trailing arguments for silver and gold builds: definition, types, change log."""
    return (
        _get_label_definition(args),
        _parse_column_types(args),
        _open_change_log(spark, args),
    )


def _parse_column_types(args: Arguments) -> dict[str, DataType]:
    return {name: DataType.fromDDL(type_name) for name, type_name in args.type}


def _open_change_log(spark: SparkSession, args: Arguments) -> ChangeLog:
    return ChangeLog(spark, f"{args.mart}/changes")


def _get_label_definition(args: Arguments) -> LabelDefinition:
    return LabelDefinition(args.dpd, args.mob)


def _get_month_starts(args: Arguments) -> list[date]:
    return month_starts(args.start, args.end)


def _get_snapshot_dates(args: Arguments) -> list[date]:
    return [args.day] if args.day else _get_month_starts(args)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_PREVIEW_ROWS, truncate=False)
