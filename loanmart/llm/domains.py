"""A naive Bayes classifier that assigns each text a probability distribution over domains."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from loanmart.llm import words
from loanmart.llm.batches import map_slices, with_computed_columns

_NUM_BUCKETS = 1 << 16


@dataclass(frozen=True)
class DomainModel:
    """Log priors for `domains` and the per-domain log likelihood of each word hash bucket."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_chances: Broadcast


def fit_domain_model(
    examples: DataFrame, label_col: str, domains: Sequence[str]
) -> DomainModel:
    """Fit the model on the full `text` of rows whose `label_col` is in `domains`, ignoring others.

    Each task pre-aggregates word counts into a fixed-size table. With no examples, the model
    predicts a uniform distribution over the domains.
    """
    domains = tuple(domains)
    # The last column holds the document count.
    shape = len(domains), _NUM_BUCKETS + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            token_hashes = words.hash_whitespace_tokens(batch["text"])
            domain_indices = batch["domain"].to_numpy()
            row_indices = np.repeat(domain_indices, token_hashes.sizes)
            np.add.at(
                counts.ravel(),
                row_indices * shape[1] + _bucket_indices(token_hashes),
                1,
            )
            np.add.at(counts[:, _NUM_BUCKETS], domain_indices, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}

    domain_index = array_position(lit(list(domains)), col(label_col).cast("string")) - 1
    labelled = examples.select("text", domain_index.alias("domain")).filter(
        "domain >= 0"
    )
    partial_counts = map_slices(labelled, count_partition, "cell long, count long")
    totals = partial_counts.groupBy("cell").sum("count").toArrow()
    counts = np.zeros(shape)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()

    doc_counts, counts = counts[:, _NUM_BUCKETS] + 1, counts[:, :_NUM_BUCKETS]
    # Smooth towards the pooled distribution so unseen words do not favour the smallest domain.
    pooled = counts.sum(axis=0) + 1
    smoothed = counts + _NUM_BUCKETS * pooled / pooled.sum()
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.copy()
    log_likelihoods_bc = examples.sparkSession.sparkContext.broadcast(log_likelihoods)
    return DomainModel(
        domains, np.log(doc_counts / doc_counts.sum()), log_likelihoods_bc
    )


def with_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add `n_tokens` (the word count of the full `text`) and `posteriors`, in model domain order.

    Words are not independent, so the log likelihood is divided by the square root of the word count
    to avoid overconfidence on mixed-domain texts. A null or empty text has no tokens and gets the
    priors.
    """

    def classify(texts: pa.Array) -> dict:
        token_hashes = words.hash_whitespace_tokens(texts)
        log_likelihoods = token_hashes.totals(
            model.log_chances.value.take(_bucket_indices(token_hashes), axis=0)
        )
        logits = (
            model.log_priors
            + log_likelihoods / np.sqrt(np.maximum(token_hashes.sizes, 1))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        posteriors = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return {
            "n_tokens": token_hashes.sizes,
            "posteriors": pa.array(list(posteriors)),
        }

    return with_computed_columns(
        docs, col("text"), classify, "n_tokens long, posteriors array<double>"
    )


def _bucket_indices(token_hashes: words.Runs) -> np.ndarray:
    return token_hashes.values.view(np.int64) & (_NUM_BUCKETS - 1)
