"""Change data capture (CDC): inserts, updates and deletes, delivered at least once in any order."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
)

from loanmart.functions.parsing import parse_snapshot_date, to_text
from loanmart.operators.ledger import empty_text_as_null, with_day
from loanmart.schema import LEDGER_COLUMNS

CHANGE_KINDS = ["insert", "update", "delete"]
CHANGE_KEY = ["loan_id", "snapshot_date"]

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of changed keys.
_BLOOM_FILTER_WORDS = 2**20


def rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    is_valid_kind = coalesce(col("change_kind").isin(CHANGE_KINDS), lit(False))
    return (
        when(~is_valid_kind, "unknown_kind")
        .when(to_text(col("loan_id")).isNull(), "no_loan_id")
        .when(parse_snapshot_date(col("snapshot_date")).isNull(), "no_day")
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with `snapshot_date` parsed as a date."""
    return with_day(changes.filter(rejection_reason().isNull()))


def get_latest_changes(valid_changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate to the latest change per loan and date, by `posted_at` and then `change_id`.

    Any `extra_keys` are added to the deduplication key.
    """
    keys = [*CHANGE_KEY, *extra_keys]
    value_cols = [name for name in LEDGER_COLUMNS if name not in CHANGE_KEY]
    latest = F.max(struct("posted_at", "change_id", "change_kind", *value_cols))
    return valid_changes.groupBy(keys).agg(latest.alias("last")).select(*keys, "last.*")


def filter_newer_changes(changes: DataFrame, change_log: DataFrame) -> DataFrame:
    """Keep the changes that are newer than every logged change for the same loan and date."""
    key = struct(*CHANGE_KEY)
    version = struct("posted_at", "change_id")
    logged = change_log.select(key.alias("rival_key"), version.alias("rival_rank"))
    return changes.join(
        logged, (key == col("rival_key")) & (version <= col("rival_rank")), "anti"
    )


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Return the ledger rows to upsert from deduplicated changes, each with its `change_id`."""
    upserts = changes.filter(col("change_kind") != "delete")
    return empty_text_as_null(upserts.select(*LEDGER_COLUMNS, "change_id"))


def split_by_bloom_filter(
    target: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `target` into rows that may match a change and rows that cannot, without shuffling it.

    Each changed key sets three bits in a broadcast Bloom filter. As the filter saturates, the first
    DataFrame gains false positives, but there are never false negatives.
    """
    if any(
        target.schema[name].dataType != changes.schema[name].dataType
        for name in CHANGE_KEY
    ):
        # Equal keys of different types have different hashes.
        return target, target.limit(0)
    key_hash = xxhash64(*CHANGE_KEY)
    one = lit(1).cast("bigint")
    word = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    offsets = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    ]
    mask = reduce(
        Column.bitwiseOR, [call_function("shiftleft", one, bit) for bit in offsets]
    )
    bloom = changes.groupBy(word.alias("changed_word")).agg(
        bit_or(mask).alias("changed_bits")
    )
    bloom = broadcast(bloom)
    may_match = (word == col("changed_word")) & (
        col("changed_bits").bitwiseAND(mask) == mask
    )
    return target.join(bloom, may_match, "left_semi"), target.join(
        bloom, may_match, "left_anti"
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Drop every target row whose key matches a change, then append the upsert rows."""
    # Adaptive execution splits a hot key only if both sides are shuffled for the join. Joining on
    # the epoch day keeps Spark from reusing the partitioning from deduplicating the changes.
    loan_id = col("loan_id")
    epoch_day = unix_date("snapshot_date")
    changed_keys = changes.select(
        loan_id.alias("changed_loan"), epoch_day.alias("changed_day")
    )
    join_condition = (loan_id == col("changed_loan")) & (
        epoch_day == col("changed_day")
    )
    unchanged = target.join(changed_keys, join_condition, "left_anti")
    return unchanged.unionByName(upserts, allowMissingColumns=True)
