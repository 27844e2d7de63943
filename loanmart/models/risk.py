"""Default and cure scorecards. Features use only a loan's current and past snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, date_sub, dayofmonth, when

from loanmart.definitions import BAD_DPD, LABEL_MOB
from loanmart.functions.dates import month_index
from loanmart.functions.delinquency import arrears_stage, bad_flag
from loanmart.models.scorecard import Backtest, BinnedFeature, backtest
from loanmart.operators.curves import LARGE_LOAN_FROM, MEDIUM_LOAN_FROM
from loanmart.operators.panel import (
    loan_history_window,
    next_month_value,
    previous_month_value,
)

LEAD_MONTHS = 3


def backtest_default_model(
    panel: DataFrame, train_through: date, score_from: date
) -> Backtest:
    """Backtest a model that predicts the standard default label `LEAD_MONTHS` months ahead."""
    lead_window = (
        Window.partitionBy("loan_id")
        .orderBy(month_index("snapshot_date"))
        .rangeBetween(LEAD_MONTHS, LEAD_MONTHS)
    )
    label = F.max(when(col("mob") == LABEL_MOB, bad_flag())).over(lead_window)
    label_date = add_months("snapshot_date", LEAD_MONTHS)
    # One missed installment does not reach BAD_DPD if the month before the label date is short.
    short_month = dayofmonth(date_sub(label_date, 1)) < BAD_DPD
    features = _behavioural_features() | {"short_month": BinnedFeature(short_month, 2)}
    examples = _build_examples(panel.withColumn("label", label), "label", features)
    examples = examples.withColumn("snapshot_date", label_date)
    return backtest(examples, "label", features, train_through, score_from)


def backtest_cure_model(panel: DataFrame, train_through: date) -> Backtest:
    """Backtest a model that predicts whether a loan in arrears cures by the next month."""
    cured = when(col("overdue_amt") > 0, next_month_value("overdue_amt") <= 0).cast(
        "int"
    )
    features = _behavioural_features()
    examples = _build_examples(panel.withColumn("cured", cured), "cured", features)
    return backtest(
        examples, "cured", features, train_through, train_through + timedelta(days=1)
    )


def _behavioural_features() -> dict[str, BinnedFeature]:
    overdue = col("overdue_amt")
    paid = col("paid_amt")
    due = col("due_amt")
    prev_overdue = previous_month_value("overdue_amt")
    trend = (
        when(prev_overdue.isNull(), 0)
        .when(overdue < prev_overdue, 1)
        .when(overdue == prev_overdue, 2)
        .otherwise(3)
    )
    payment = (
        when(due <= 0, 0).when(paid <= 0, 1).when(paid < due, 2).when(paid == due, 3)
    )
    amount = col("loan_amt")
    size = (
        when(amount < MEDIUM_LOAN_FROM, 0)
        .when(amount < LARGE_LOAN_FROM, 1)
        .otherwise(2)
    )
    return {
        "arrears_trend": BinnedFeature(trend, 4),
        "payment": BinnedFeature(payment.otherwise(4), 5),
        "late_months": BinnedFeature(
            count_if(overdue > 0).over(loan_history_window()), 5
        ),
        "loan_size": BinnedFeature(size, 3),
    }


def _build_examples(
    panel: DataFrame, label_col: str, features: dict[str, BinnedFeature]
) -> DataFrame:
    bins = {name: feature.band() for name, feature in features.items()}
    return panel.withColumns(bins | {"stage": arrears_stage()}).filter(
        col(label_col).isNotNull()
    )
