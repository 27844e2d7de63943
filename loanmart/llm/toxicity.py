"""Document toxicity scoring with a convolutional classifier and per-language thresholds."""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from loanmart.llm.batches import (
    prepare_session,
    release_memory,
    split_batch,
    with_computed_columns,
)
from loanmart.llm.columns import collect_salts, salted_join
from loanmart.llm.text_cnn import train_cnn, word_features
from loanmart.llm.words import Runs
from loanmart.sources.scratch import materialize
from loanmart.sources.small_tables import create_small_table

_SCORE_BINS = 100
_CALIBRATION_FOLDS = 8
# Penalty, in misclassifications, for moving a threshold from 0.5 to either 0 or 1.
_THRESHOLD_REGULARISATION = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the `doc_id` values of its training rows."""

    network: Broadcast
    fitted_on: DataFrame


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 3000,
    max_bytes_per_label: int = 12_000_000,
) -> ToxicityModel:
    """Train on the full text of a sample of the documents that `labels` marks as `toxic` 0 or 1.

    For each label, documents are sampled in hashed-id order, up to `max_rows_per_label` and
    `max_bytes_per_label`. One eighth of the ids is always held out for calibration in
    `with_language_flags`. Rows with a null id or label are ignored, and conflicting labels resolve
    to toxic. If there are no labels, every text gets a low score.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    doc_id = col("doc_id")
    size = coalesce(octet_length("text"), lit(0)).alias("size")
    text_hash = xxhash64("text").alias("text_hash")
    train_labels = _deduplicate_labels(labels).filter(
        pmod(xxhash64(doc_id), _CALIBRATION_FOLDS) > 0
    )
    candidates = (
        docs.select(doc_id.cast("long"), text_hash, size)
        .join(train_labels, "doc_id")
        .distinct()
    )
    candidates = materialize(candidates, "labelled")
    sampled_rows = []
    for label in (0, 1):
        eligible = candidates.filter(
            (col("toxic") == label) & (col("size") <= max_bytes_per_label)
        )
        rows = eligible.orderBy(xxhash64(doc_id), doc_id, "text_hash").take(
            max_rows_per_label
        )
        sampled_rows += compress(
            rows, np.cumsum([row.size for row in rows]) <= max_bytes_per_label
        )
    sample = broadcast(create_small_table(spark, sampled_rows, candidates.schema))
    examples = docs.select(doc_id, text_hash, "text").join(
        sample, ["doc_id", "text_hash"]
    )
    examples = examples.dropDuplicates(["doc_id", "text_hash"]).orderBy(
        "doc_id", "text_hash"
    )
    network = train_cnn(*_collect_features_and_labels(examples))
    release_memory()
    return ToxicityModel(spark.sparkContext.broadcast(network), sample.select(doc_id))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed from the full `text` alone.

    Null texts and texts without words get the network's baseline score. Identical texts get
    identical scores, and empty input produces empty output.
    """
    network = model.network

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": network.value.probabilities(word_features(texts))}

    return with_computed_columns(docs, col("text"), score_batch, "score double")


def calibrate_language_thresholds(
    scored: DataFrame, labels: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Choose a threshold for each `lang`, using all labelled rows that were not used in training.

    Thresholds are searched in steps of 0.01 to minimize misclassifications. Regularisation toward
    0.5 breaks ties and keeps languages with few or no labels at 0.5. A null `lang` is treated as a
    language of its own.
    """
    holdout_labels = _deduplicate_labels(labels).join(model.fitted_on, "doc_id", "anti")
    toxic = col("toxic")
    scores = scored.select("doc_id", col("lang").alias("key"), "score")
    scores = scores.join(holdout_labels, "doc_id", "left")
    histogram = scores.groupBy(
        "key", floor(col("score") * _SCORE_BINS).alias("bin")
    ).agg(
        count_if(toxic == 1).alias("toxic"),
        count_if(toxic == 0).alias("clean"),
        collect_salts("doc_id"),
    )
    languages = histogram.groupBy("key").agg(
        collect_list(struct("bin", "toxic", "clean")).alias("bins"),
        array_distinct(flatten(collect_list("salts"))).alias("salts"),
    )

    def compute_cost(cutoff_bin: Column) -> Column:
        def add_bin_errors(acc: Column, score_bin: Column) -> Column:
            return acc + when(
                score_bin["bin"] >= cutoff_bin, score_bin["clean"]
            ).otherwise(score_bin["toxic"])

        threshold = cutoff_bin / _SCORE_BINS
        error_count = aggregate("bins", lit(0).cast("long"), add_bin_errors)
        return struct(
            error_count + _THRESHOLD_REGULARISATION * F.abs(2 * threshold - 1),
            threshold.alias("at"),
        )

    best = array_min(transform(sequence(lit(1), lit(_SCORE_BINS - 1)), compute_cost))
    return languages.select("key", "salts", best["at"].alias("threshold"))


def with_language_flags(
    scored: DataFrame, labels: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Add each row's language `threshold`, and set `flagged` when its score is at or above it."""
    thresholds = calibrate_language_thresholds(scored, labels, model)
    with_thresholds = salted_join(scored, col("lang"), "doc_id", thresholds)
    # Without the coalesce, a filter on the flag makes Spark infer a null check and score texts twice.
    meets_threshold = col("score") >= col("threshold")
    return with_thresholds.withColumn("flagged", coalesce(meets_threshold, lit(False)))


def _collect_features_and_labels(examples: DataFrame) -> tuple[Runs, np.ndarray]:
    table = examples.toArrow()
    batches = [batch for chunk in table["text"].chunks for batch in split_batch(chunk)]
    features = Runs.joined(map(word_features, batches or [pa.array([], pa.string())]))
    return features, np.array(table["toxic"].to_pylist(), int)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
