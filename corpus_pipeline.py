"""Corpus preprocessing pipeline: filter, deduplicate, resample and tokenize raw documents.

Each stage takes the previous stage's output and the table directory used to load labels.
Every stage except tokenization returns rows from its input with the same columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from loanmart.llm.bpe import load_vocabulary, with_token_ids
from loanmart.llm.domains import fit_domain_model, with_posteriors
from loanmart.llm.jaccard_join import drop_near_duplicates
from loanmart.llm.mixing import fit_sampling_rates, replicate_rows, with_copy_counts
from loanmart.llm.quality_rules import with_host_verdicts, with_rule_results
from loanmart.llm.queries import LANGUAGE_WEIGHTS, MIX_LIMITS, training_labels
from loanmart.llm.toxicity import fit_toxicity, with_language_flags, with_toxicity
from loanmart.schema import quoted
from loanmart.session import session_builder
from loanmart.sources.scratch import materialize
from loanmart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality sources and documents that fail a quality rule. Null or empty text fails."""
    checked_df = with_host_verdicts(
        with_rule_results(_nest_input_columns(docs)), "source"
    )
    return _restore_input_columns(checked_df.filter("kept"), docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op without labels."""
    labels = training_labels(spark, sf_dir)
    model = fit_toxicity(docs, labels)
    scored_df = with_language_flags(
        with_toxicity(_nest_input_columns(docs), model), labels, model
    )
    return _restore_input_columns(scored_df.filter("NOT flagged"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Blank texts are all kept."""
    return _restore_input_columns(drop_near_duplicates(_nest_input_columns(docs)), docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards the target language weights, classifying by text where `lang` is null."""
    scored_df = with_posteriors(
        _nest_input_columns(docs),
        fit_domain_model(docs, "lang", list(LANGUAGE_WEIGHTS)),
    )
    posteriors_df = materialize(
        scored_df.select("n_tokens", "posteriors"), "posteriors"
    )
    plan = fit_sampling_rates(
        posteriors_df, list(LANGUAGE_WEIGHTS.values()), **MIX_LIMITS
    )
    return _restore_input_columns(
        replicate_rows(with_copy_counts(scored_df, plan)), docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its `ids` round-trip. Null text counts as empty."""
    return with_token_ids(docs, load_vocabulary(), round_trip=True).select(
        *("doc_id", "lang", "source", "ids"),
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_languages),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args(argv)
    run(session_builder("corpus-pipeline").getOrCreate(), args.tables).write.parquet(
        args.output
    )


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Copy all columns except `text` into a struct so that operators cannot overwrite them."""
    original_struct = struct(*(quoted(name) for name in docs.columns if name != "text"))
    return docs.select(
        "doc_id", "text", "lang", "source", original_struct.alias("original")
    )


def _restore_input_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("original.*", "text").select(*map(quoted, docs.columns))


if __name__ == "__main__":
    main()
