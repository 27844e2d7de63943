"""Borrower-level risk. The data can be heavily skewed, so no window is partitioned by borrower."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    struct,
    transform,
    try_sum,
    when,
)

from loanmart.definitions import LABEL_MOB
from loanmart.functions.delinquency import is_bad
from loanmart.functions.measures import sum_where
from loanmart.functions.money import to_cents
from loanmart.functions.spreading import salt, value_band
from loanmart.operators.labels import filter_mob, with_default_label
from loanmart.sources.scratch import materialize

WORK_LIST_LENGTH = 100
_TOP_BORROWER_COUNT = 10


def customer_labels(labels: DataFrame) -> DataFrame:
    """Aggregate loan labels per borrower. A borrower is labelled bad if any of their loans is."""
    loans = (
        labels.dropna(subset=["loan_id", "Customer_ID"])
        .groupBy("Customer_ID", "loan_id")
        .agg(
            F.min("snapshot_date").alias("label_date"),
            F.min(when(col("label") == 1, col("snapshot_date"))).alias("bad_date"),
        )
    )
    bad_loans = count("bad_date")
    return loans.groupBy("Customer_ID").agg(
        count("*").alias("loans"),
        bad_loans.alias("bad_loans"),
        (bad_loans > 0).cast("int").alias("label"),
        F.min("label_date").alias("first_label_date"),
        F.min("bad_date").alias("first_bad_date"),
    )


def customer_exposure(panel: DataFrame) -> DataFrame:
    """Aggregate exposure per borrower and month, with the good balance at risk of cross-default."""
    bad_loans = count_if(is_bad())
    cross_default_balance = when(
        bad_loans > 0, sum_where(~is_bad(), "balance")
    ).otherwise(0)
    return (
        _drop_null_customers(panel)
        .groupBy("Customer_ID", "snapshot_date")
        .agg(
            count("*").alias("loans"),
            bad_loans.alias("bad_loans"),
            F.sum("balance").alias("total_balance"),
            F.sum("overdue_amt").alias("total_overdue"),
            F.max("dpd").alias("worst_dpd"),
            cross_default_balance.alias("cross_default_balance"),
        )
    )


def top_overdue_customers(
    panel: DataFrame, length: int = WORK_LIST_LENGTH
) -> DataFrame:
    """Return each month's top `length` borrowers by overdue amount, as a collections work list."""
    arrears = (
        _drop_null_customers(panel)
        .filter(col("overdue_amt") > 0)
        .groupBy("snapshot_date", "Customer_ID")
        .agg(
            count("*").alias("overdue_loans"),
            try_sum(to_cents("overdue_amt")).alias("overdue_cents"),
        )
    )
    # Spark applies the limit in every task before the shuffle, so no task sorts a whole month.
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc_nulls_first("overdue_cents"), "Customer_ID"
    )
    return arrears.select(
        "snapshot_date",
        row_number().over(rank_window).alias("place"),
        "Customer_ID",
        "overdue_loans",
        "overdue_cents",
    ).filter(col("place") <= length)


def exposure_concentration(panel: DataFrame) -> DataFrame:
    """Compute monthly balance concentration: top-ten share, Herfindahl index and Gini.

    Gini needs every borrower's rank. Borrowers are ranked within narrow exposure bands, and each
    band's ranks are then offset by the number of borrowers in higher bands. The result is exact.
    """
    histogram = (
        _drop_null_customers(panel)
        .filter(col("balance") > 0)
        .groupBy("snapshot_date", "Customer_ID")
        .agg(F.sum("balance").alias("exposure"))
        .groupBy("snapshot_date", "exposure")
        .agg(count("*").alias("customers"))
        .withColumn("band", value_band("exposure"))
    )
    exposure = col("exposure")
    customers = col("customers")
    rank_offset = col("above")

    def count_customers_above(sort_col: str, *keys: str) -> Column:
        return (
            F.sum(customers).over(Window.partitionBy(*keys).orderBy(desc(sort_col)))
            - customers
        )

    def add_top_exposure(acc: Column, entry: Column) -> Column:
        remaining_slots = greatest(
            _TOP_BORROWER_COUNT - rank_offset - entry["above"], lit(0)
        )
        return acc + entry["exposure"] * least(entry["customers"], remaining_slots)

    top_entry = when(
        rank_offset < _TOP_BORROWER_COUNT, struct(exposure, customers, rank_offset)
    )
    bands = (
        histogram.withColumn(
            "above", count_customers_above("exposure", "snapshot_date", "band")
        )
        .groupBy("snapshot_date", "band")
        .agg(
            F.sum(customers).alias("customers"),
            F.sum(customers * exposure).alias("balance"),
            F.sum(customers * exposure * exposure).alias("squares"),
            F.sum(customers * exposure * (rank_offset + customers / 2)).alias(
                "rank_weighted"
            ),
            collect_list(top_entry).alias("leaders"),
        )
        .withColumn("above", count_customers_above("band", "snapshot_date"))
    )
    customer_count = F.sum(customers)
    total = F.sum("balance")
    rank_weighted = F.sum(col("rank_weighted") + col("balance") * rank_offset)
    return bands.groupBy("snapshot_date").agg(
        customer_count.alias("customers"),
        total.alias("total_balance"),
        (F.sum(aggregate("leaders", lit(0.0), add_top_exposure)) / total).alias(
            "top_ten_share"
        ),
        (F.sum("squares") / (total * total)).alias("hhi"),
        (1 - 2 * rank_weighted / (customer_count * total)).alias("gini"),
    )


def repeat_borrower_history(panel: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """Join each loan's label to the borrower's label history from before the loan's start date.

    Labels are aggregated to one entry per borrower and month. That small array is replicated for
    each of the borrower's salts, so the join spreads a hot key's loans over many tasks.
    """
    labelled = with_default_label(filter_mob(panel, mob)).select(
        "loan_id", "snapshot_date", "Customer_ID", "loan_start_date", "label"
    )
    loans = materialize(labelled.dropna(), "labels").withColumn("salt", salt("loan_id"))
    histories = (
        loans.groupBy("Customer_ID", "snapshot_date")
        .agg(
            count("*").alias("labels"),
            F.sum("label").alias("bad"),
            collect_set("salt").alias("salts"),
        )
        .groupBy("Customer_ID")
        .agg(
            collect_list(struct("snapshot_date", "labels", "bad")).alias("months"),
            array_distinct(flatten(collect_list("salts"))).alias("salts"),
        )
        .select("Customer_ID", "months", explode("salts").alias("salt"))
    )
    prior_months = F.filter(
        "months", lambda x: x["snapshot_date"] < col("loan_start_date")
    )

    def sum_prior(field: str) -> Column:
        return aggregate("known", lit(0).cast("bigint"), lambda acc, x: acc + x[field])

    bad_dates = transform("known", lambda x: when(x["bad"] > 0, x["snapshot_date"]))
    return (
        loans.join(histories, ["Customer_ID", "salt"])
        .withColumn("known", prior_months)
        .select(
            "loan_id",
            "snapshot_date",
            "Customer_ID",
            "label",
            sum_prior("labels").alias("prior_labels"),
            sum_prior("bad").alias("prior_bad"),
            array_max(bad_dates).alias("last_bad_date"),
        )
    )


def _drop_null_customers(panel: DataFrame) -> DataFrame:
    return panel.filter(col("Customer_ID").isNotNull())
