"""Forecasting and predictive model queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanmart.definitions import LAST_MONTH
from loanmart.models import markov, risk, segments, vintages
from loanmart.queries.inputs import panel_rows, silver_rows

# Default scoring starts three months after training ends to avoid label leakage: every training
# label is known by the first prediction date.
DEFAULT_TRAIN_THROUGH = date(2024, 4, 1)
DEFAULT_SCORE_FROM = date(2024, 7, 1)
CURE_TRAIN_THROUGH = date(2024, 5, 1)


def lifetime_default_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stage's 12-month and lifetime probability of going three installments overdue."""
    return markov.lifetime_default_probability(panel_rows(spark, tables), LAST_MONTH)


def arrears_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project the latest portfolio twelve months ahead by arrears stage."""
    return markov.arrears_projection(panel_rows(spark, tables), LAST_MONTH)


def vintage_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return fitted bad rates for every vintage and month on book, observed or not."""
    return vintages.vintage_forecast(silver_rows(spark, tables))


def default_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability of default three months ahead for out-of-time loans."""
    panel = panel_rows(spark, tables)
    return risk.backtest_default_model(
        panel, DEFAULT_TRAIN_THROUGH, DEFAULT_SCORE_FROM
    ).scored


def default_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return out-of-time mean squared error, AUC and KS for the default model and its baseline."""
    panel = panel_rows(spark, tables)
    return risk.backtest_default_model(
        panel, DEFAULT_TRAIN_THROUGH, DEFAULT_SCORE_FROM
    ).quality


def cure_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability of curing within a month for out-of-time loans in arrears."""
    return risk.backtest_cure_model(
        panel_rows(spark, tables), CURE_TRAIN_THROUGH
    ).scored


def cure_model_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return out-of-time mean squared error, AUC and KS for the cure model and its baseline."""
    return risk.backtest_cure_model(
        panel_rows(spark, tables), CURE_TRAIN_THROUGH
    ).quality


def repayment_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Segment loans by their arrears trajectory over the first six months."""
    return segments.repayment_segments(silver_rows(spark, tables)).loans
