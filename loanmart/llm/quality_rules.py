"""Rule-based document quality checks, and host-level filtering by failure rate."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from loanmart.llm import words
from loanmart.llm.batches import with_computed_columns
from loanmart.llm.columns import collect_salts, salted_join
from loanmart.llm.shrinkage import estimate_prior_strength, posterior_mean_rate
from loanmart.sources.scratch import materialize

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityThresholds:
    """Document quality thresholds, and the failure rate above which a host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_capital_share: float = 0.5
    max_host_failure_rate: float = 0.6

    def broken(self) -> dict[str, Column]:
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "shouting": col("n_capitals") > self.max_capital_share * col("word_chars"),
        }


def with_rule_results(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add `METRIC_COLUMNS`, `failed_rules` and `base_failed`, computed from the full `text`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines`
    counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered
    by repeated word trigrams. `base_failed` flags text that is too short or repetitive. Null or
    empty text gets 0 for every metric and fails as too short.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    violations = thresholds.broken()
    failed_rules = [when(condition, name) for name, condition in violations.items()]
    return with_computed_columns(
        docs, col("text"), _compute_metrics, schema
    ).withColumns(
        {
            "failed_rules": array_compact(array(*failed_rules)),
            "base_failed": violations["too_short"] | violations["repetitive"],
        }
    )


def with_host_verdicts(
    rule_results: DataFrame,
    host_col: str,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `host_failure_rate`, `host_rejected` and `kept` to the output of `with_rule_results`.

    Each host's failure rate is shrunk towards a beta prior fitted to all hosts, so a small host is
    not rejected over a few bad documents. A document is kept if it passes every rule and its host
    is not rejected; a rate exactly at the threshold passes. Documents with a null host get a null
    rate and are filtered on their own rule results only. Duplicate rows are counted individually.
    `doc_id` is used only for salting and may be null. Empty input returns an empty result.
    """
    has_failed = size("failed_rules") > 0
    agg_exprs = (
        count("*").alias("trials"),
        count_if(has_failed).alias("failures"),
        collect_salts("doc_id"),
    )
    by_host = rule_results.filter(col(host_col).isNotNull()).groupBy(
        col(host_col).alias("key")
    )
    host_stats = materialize(by_host.agg(*agg_exprs), "hosts")

    failures = col("failures")
    trials = col("trials")
    mean_rate = host_stats.agg(
        (F.sum(failures / trials) + 0.01) / (count("*") + 0.02)
    ).first()[0]
    prior_mean = lit(mean_rate).cast("double")
    failure_rate = posterior_mean_rate(
        failures, trials, prior_mean, estimate_prior_strength(host_stats, prior_mean)
    )
    host_rates = host_stats.select(
        "key", "salts", failure_rate.alias("host_failure_rate")
    )

    is_rejected = coalesce(
        col("host_failure_rate") > thresholds.max_host_failure_rate, lit(False)
    )
    joined = salted_join(rule_results, col(host_col), "doc_id", host_rates)
    return joined.withColumns(
        {"host_rejected": is_rejected, "kept": ~has_failed & ~is_rejected}
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = words.text_bytes(texts)
    in_word = ~words.is_space(text_bytes.values)
    word_spans = words.hash_spans(text_bytes, in_word)

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_bytes.bounds))

    continuation_bytes = count_per_doc(text_bytes.values & 0xC0 == 0x80)
    return {
        "n_words": word_spans.sizes,
        "word_chars": word_spans.totals(word_spans.ends - word_spans.starts)
        - continuation_bytes,
        "n_symbols": count_per_doc(_IS_SYMBOL.take(text_bytes.values)),
        "n_dup_lines": _count_duplicate_lines(text_bytes, word_spans),
        "n_repeat_words": _count_repeated_words(word_spans),
        "n_capitals": count_per_doc(words.between(text_bytes.values, "A", "Z")),
    }


def _count_duplicate_lines(
    text_bytes: words.Runs, word_spans: words.Spans
) -> np.ndarray:
    lines = words.hash_spans(text_bytes, text_bytes.values != ord("\n"))
    has_words = np.searchsorted(word_spans.starts, lines.ends) > np.searchsorted(
        word_spans.starts, lines.starts
    )
    doc_indices = lines.owners[has_words]
    _, duplicate_indices = _find_duplicate_pairs(lines.values[has_words], doc_indices)
    return np.bincount(doc_indices[duplicate_indices], minlength=len(text_bytes))


def _count_repeated_words(word_spans: words.Spans) -> np.ndarray:
    hashes, ngram_starts = words.hash_ngrams(word_spans, 3)
    repeated_starts = ngram_starts[
        np.concatenate(_find_duplicate_pairs(hashes, word_spans.owners[ngram_starts]))
    ]
    is_repeated = np.zeros(len(word_spans.values), np.int64)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = 1
    return word_spans.totals(is_repeated)


def _find_duplicate_pairs(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of equal hashes within a document, pairing neighbours in sort order."""
    keys = hashes + words.mix64(doc_indices.view(np.uint64))
    order = np.argsort(keys)
    match_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[match_positions], order[match_positions + 1]
