"""Label quality checks: coverage, stability and agreement with final loan outcomes."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    when,
)

from loanmart.definitions import BAD_DPD, FINAL_INSTALLMENT, LABEL_MOB, LabelDefinition
from loanmart.functions.dates import is_in_dates
from loanmart.functions.delinquency import bad_flag, is_bad
from loanmart.functions.measures import rate
from loanmart.functions.parsing import parse_snapshot_date
from loanmart.operators.calendar import on_every_date
from loanmart.operators.labels import filter_mob
from loanmart.operators.ledger import enforce_schema
from loanmart.operators.panel import filter_has_loan_id
from loanmart.operators.ranking import ranking_power
from loanmart.sources.small_tables import create_small_table


def label_vs_final_outcome(
    cohort: DataFrame,
    definitions: Iterable[LabelDefinition],
    final: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """Evaluate each definition against the final-installment outcome, counting each loan once."""
    definitions = sorted(set(definitions))
    mob = col("mob")
    predictions = [
        bool_or(when(mob == rule.mob, is_bad(rule.dpd))) for rule in definitions
    ]
    loans = (
        filter_has_loan_id(cohort)
        .filter(mob.isin(final, *[rule.mob for rule in definitions]))
        .groupBy("loan_id")
        .agg(
            bool_or(when(mob == final, is_bad())).alias("bad"),
            array(predictions).cast("array<boolean>").alias("verdicts"),
        )
    )
    # A loan missing its label MOB or final MOB row has a null flag and is excluded from all counts.
    predicted_bad = col("flagged")
    actual_bad = col("bad")
    confusion_matrix = (
        loans.select(
            actual_bad, posexplode_outer("verdicts").alias("position", "flagged")
        )
        .groupBy("position")
        .agg(
            count_if(predicted_bad & actual_bad).alias("true_bad"),
            count_if(predicted_bad & ~actual_bad).alias("false_bad"),
            count_if(~predicted_bad & actual_bad).alias("missed_bad"),
            count_if(~predicted_bad & ~actual_bad).alias("true_good"),
        )
    )
    definition_names = create_small_table(
        cohort.sparkSession,
        enumerate(rule.name for rule in definitions),
        "position int, label_def string",
    )
    true_positives = col("true_bad")
    return (
        definition_names.join(confusion_matrix, "position", "left")
        .drop("position")
        .na.fill(0)
        .withColumn(
            "label_precision", rate(true_positives, true_positives + col("false_bad"))
        )
        .withColumn(
            "label_recall", rate(true_positives, true_positives + col("missed_bad"))
        )
    )


def early_dpd_ranking_power(
    cohort: DataFrame, final: int = FINAL_INSTALLMENT
) -> DataFrame:
    """Compute AUC and KS for DPD at each earlier MOB as a predictor of a bad final outcome."""
    early_mobs = range(1, final)
    mob = col("mob")
    score = coalesce("dpd", lit(0))
    loans = (
        filter_has_loan_id(cohort)
        .filter(mob.isin(*early_mobs, final))
        .groupBy("loan_id")
        .agg(
            bool_or(when(mob == final, is_bad())).alias("ends_bad"),
            array([F.max(when(mob == m, score)) for m in early_mobs]).alias("scores"),
        )
    )
    histogram = (
        loans.select("ends_bad", posexplode_outer("scores").alias("position", "score"))
        .dropna()
        .groupBy((col("position") + early_mobs.start).alias("mob"), "score")
        .agg(
            count_if("ends_bad").alias("positives"),
            count_if(~col("ends_bad")).alias("negatives"),
        )
    )
    n_bad = F.sum("positives")
    n_good = F.sum("negatives")
    return ranking_power(
        histogram, "mob", (n_bad + n_good).alias("loans"), n_bad.alias("bad_loans")
    )


def ever_bad_labels(silver: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """Return each loan's point-in-time label and its ever-bad label for MOB 1 through `mob`."""
    mobs = list(range(1, mob + 1))
    mob_col = col("mob")
    months_seen = sum(F.max((mob_col == m).cast("int")) for m in mobs)
    return (
        filter_has_loan_id(silver)
        .filter(mob_col.isin(mobs))
        .groupBy("loan_id")
        .agg(
            F.max(when(mob_col == mob, bad_flag())).alias("label"),
            F.max(bad_flag()).alias("ever_label"),
            F.min(when(is_bad(), mob_col)).alias("first_bad_mob"),
            months_seen.alias("months_seen"),
        )
        .filter(col("label").isNotNull())
    )


def label_rate_by_month(
    silver: DataFrame, months: Sequence[date], mob: int = LABEL_MOB
) -> DataFrame:
    """Report monthly label volume, default rate and counts of delinquent loans labelled good.

    A delinquent loan is labelled good if it missed one installment in February or has a null `dpd`.
    """
    monthly_counts = (
        filter_mob(silver, mob)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("label_count"),
            count_if(is_bad()).alias("bad_count"),
            count_if(col("dpd").between(1, BAD_DPD - 1)).alias("short_month_count"),
            count_if(col("dpd").isNull()).alias("null_dpd_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    window_3m = Window.orderBy("snapshot_date").rowsBetween(-2, 0)
    rolling_rate = rate(
        F.sum("bad_count").over(window_3m), F.sum("label_count").over(window_3m)
    )
    return on_every_date(monthly_counts, months).withColumns(
        {"bad_rate": rate("bad_count", "label_count"), "bad_rate_3m": rolling_rate}
    )


def unlabelled_loans(
    ledger: DataFrame, months: Sequence[date], mob: int = LABEL_MOB
) -> DataFrame:
    """Return the source loans left unlabelled by a backfill of `months`, with a reason for each."""
    is_label_mob = col("installment_num") == mob
    loans = (
        filter_has_loan_id(
            enforce_schema(
                ledger.withColumn("day", parse_snapshot_date(col("snapshot_date")))
            )
        )
        .groupBy("loan_id")
        .agg(
            count_if(is_label_mob & is_in_dates("day", months)).alias("labels"),
            bool_or(is_label_mob).alias("has_label_row"),
            F.max("installment_num").alias("last_installment"),
            F.max("tenure").alias("tenure"),
        )
    )
    reason = (
        when(col("has_label_row"), "not_landed")
        .when(col("last_installment") > mob, "row_missing")
        .when(col("tenure") < mob, "short_tenure")
        .otherwise("not_reached")
    )
    unlabelled = loans.filter(col("labels") == 0)
    return unlabelled.select("loan_id", "last_installment", reason.alias("reason"))
