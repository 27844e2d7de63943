"""Predefined queries over a directory of `documents`, `labels` and `pages` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    greatest,
    length,
    regexp_extract,
    sha2,
    size,
)

from loanmart.llm.bpe import load_vocabulary, with_token_ids
from loanmart.llm.columns import broadcast_if_small
from loanmart.llm.cross_entropy import cross_entropy_difference
from loanmart.llm.domains import fit_domain_model, with_posteriors
from loanmart.llm.host_reputation import UrlRule, with_url_verdicts
from loanmart.llm.jaccard_join import find_similar_components
from loanmart.llm.licences import with_licences
from loanmart.llm.mixing import fit_sampling_rates, with_copy_counts
from loanmart.llm.page_differencing import extract_main_text
from loanmart.llm.quality_rules import with_host_verdicts, with_rule_results
from loanmart.llm.toxicity import fit_toxicity, with_language_flags, with_toxicity
from loanmart.llm.urls import url_path
from loanmart.sources.scratch import materialize
from loanmart.sources.tables import read_table

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.2, "fr": 0.2, "es": 0.14}
# Sample 60% of the tokens without upsampling any document.
MIX_LIMITS = {"budget": 0.6, "max_rate": 1.0}


def is_held_out() -> Column:
    """Flag documents in the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").filter(~is_held_out())


def quality_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting those labelled as high quality."""
    docs = read_table(spark, tables_dir, "documents")
    high_quality_ids = (
        training_labels(spark, tables_dir).filter("quality = 1").select("doc_id")
    )
    return cross_entropy_difference(
        docs, docs.join(broadcast_if_small(high_quality_ids), "doc_id", "semi")
    )


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect each document's licences and usage category."""
    scanned = with_licences(read_table(spark, tables_dir, "documents"))
    return scanned.select("doc_id", "licences", "usage", "licence_sentences")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, tables_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to host reputation.

    A page whose path ends in a document id inherits that document's labels, and is marked bad if
    the document is toxic or low quality.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path(col("url")), r"/(\d+)(?:/|\.\w+)?\z", 1).try_cast(
        "long"
    )
    labels = read_table(spark, tables_dir, "labels")
    labelled_pages = pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    verdicts = with_url_verdicts(
        pages, labelled_pages.select("url", is_bad.alias("bad")), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run document-level and host-level quality checks, using `source` as the host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    rule_results = materialize(with_rule_results(docs).drop("text"), "measures")
    return with_host_verdicts(rule_results, "source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules", "host_failure_rate", "host_rejected"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score document toxicity; `predicted` uses a 0.5 threshold, `flagged` a per-language one."""
    docs = read_table(spark, tables_dir, "documents")
    labels = training_labels(spark, tables_dir)
    model = fit_toxicity(docs, labels)
    scored_docs = materialize(
        with_toxicity(docs, model).select("doc_id", "lang", "score"), "scores"
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return with_language_flags(scored_docs, labels, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 80%."""
    return find_similar_components(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text for auditing."""
    docs = read_table(spark, tables_dir, "documents")
    return with_token_ids(docs, load_vocabulary(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts to match `LANGUAGE_WEIGHTS`."""
    docs = read_table(spark, tables_dir, "documents")
    scored_docs = with_posteriors(
        docs, fit_domain_model(docs, "lang", list(LANGUAGE_WEIGHTS))
    )
    scored_docs = materialize(
        scored_docs.select("doc_id", "source", "n_tokens", "posteriors"), "posteriors"
    )
    copy_counts = with_copy_counts(
        scored_docs,
        fit_sampling_rates(scored_docs, list(LANGUAGE_WEIGHTS.values()), **MIX_LIMITS),
    )
    posterior_cols = {
        f"p_{lang}": col("posteriors")[i] for i, lang in enumerate(LANGUAGE_WEIGHTS)
    }
    return copy_counts.withColumns(posterior_cols).drop("posteriors")
