import random

import pytest

import corpus_pipeline
from loanmart.sources.scratch import materialize
from loanmart.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "flagged",
    "row",
    "rate",
    "copies",
    "ids",
    "original",
    "toxic",
)
SYLLABLES = {
    "en": "ta ne ri so",
    "de": "mu ka lo pe",
    "fr": "vi du xa bo",
    "es": "ge fu wy zi",
}


def run_pipeline_stages(spark, rows, labels, data_dir):
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs_df = with_conflicting_columns(table(spark, rows, SCHEMA), *CONFLICTING_COLUMNS)
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(data_dir)), "test")
        results[name] = docs_df.collect()
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(11)
    langs = rng.choices(list(SYLLABLES), [6, 2, 2, 1], k=400)
    clean = [(generate_text(rng, 100, SYLLABLES[lang]), lang) for lang in langs]
    clean += [(generate_text(rng, 3000), None)]
    # "grawlix" is a placeholder for a toxic term.
    toxic = [
        (f"{generate_text(rng, 100, SYLLABLES[lang])} grawlix", lang)
        for lang in langs[:60]
    ]
    duplicates = [
        (apply_random_edits(rng, text, i % 2), lang)
        for i, (text, lang) in enumerate(clean[:20])
    ]
    texts = [*clean, *toxic, *duplicates, *((text, None) for text in EDGE_CASE_TEXTS)]
    rows = [
        (doc_id, text, lang, [None, "a", "b"][doc_id % 3], None)
        for doc_id, (text, lang) in enumerate(texts)
    ]
    rows += [rows[30], (None, generate_text(rng, 100), "en", "a", 0)]
    labels = [
        (doc_id, int(doc_id >= len(clean)))
        for doc_id in range(0, len(clean) + len(toxic), 2)
    ]

    results = run_pipeline_stages(spark, rows, labels, tmp_path)
    assert len(results["quality_rules"]) == len(rows) - len(EDGE_CASE_TEXTS)
    assert len(results["toxicity"]) == len(clean) + len(duplicates) + 2
    deduplicated_ids = [row.doc_id for row in results["near_duplicates"]]
    assert len(deduplicated_ids) == len(clean) + 1 and set(deduplicated_ids) == {
        None,
        *range(len(clean)),
    }
    sampled_rows = results["mixing"]
    assert set(sampled_rows) < set(results["near_duplicates"])
    assert {row.rate for row in sampled_rows} == {"clash"}
    assert sum(row.lang == "en" for row in sampled_rows) / len(
        sampled_rows
    ) == pytest.approx(0.46, abs=0.06)
    assert {row.doc_id for row in results["bpe_encoding"]} == {
        row.doc_id for row in sampled_rows
    }
    assert all(
        row.round_trips and row.n_tokens > 100 for row in results["bpe_encoding"]
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert not any(run_pipeline_stages(spark, [], [], tmp_path).values())


@pytest.mark.parametrize(
    "name, expected", [("toxicity", 4), ("near_duplicates", 3), ("bpe_encoding", 4)]
)
def test_downstream_stages_handle_null_and_empty_texts(
    spark, small_tables, name, expected
):
    rows = [(None, None, None, None, None)] * 2 + [
        (1, "", "en", "a", 0),
        (2, " ", "en", "a", 1),
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage(spark, table(spark, rows, SCHEMA), small_tables).collect())
        == expected
    )


def test_end_to_end_run_encodes_subset_of_documents(spark, small_tables, tmp_path):
    corpus_pipeline.main([small_tables, f"{tmp_path}/tokens"])
    encoded_rows = (
        spark.read.parquet(f"{tmp_path}/tokens")
        .select("doc_id", "round_trips")
        .collect()
    )
    assert len(set(encoded_rows)) == len(encoded_rows) and all(
        row.round_trips for row in encoded_rows
    )
    assert (
        0.25
        < len(encoded_rows) / read_table(spark, small_tables, "documents").count()
        < 0.6
    )
