import random

import pytest

from loanmart.llm.fingerprints import (
    SIGNATURE_SIZE,
    estimate_jaccard,
    parse_lz78_phrases,
    with_signatures,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)


def exact_jaccard_similarity(a, b):
    a, b = (set(parse_lz78_phrases(text or "")) for text in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def estimate_similarities(spark, pairs):
    signatures_df = with_signatures(
        table(spark, pairs, "a string, b string"), {"of_a": "a", "of_b": "b"}
    )
    return signatures_df.select("a", "b", estimate_jaccard("of_a", "of_b")).collect()


def test_lz78_phrases_extend_previous_phrases():
    assert parse_lz78_phrases("abababab") == ["a", "b", "ab", "aba"]
    assert parse_lz78_phrases("😀😀😀é") == ["😀", "😀😀", "é"]


def test_jaccard_estimate_is_exact_for_short_texts(spark):
    short_texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100]
    for a, b, estimate in estimate_similarities(
        spark, [(a, b) for a in short_texts for b in short_texts]
    ):
        assert estimate == pytest.approx(exact_jaccard_similarity(a, b))


def test_jaccard_estimate_is_within_tolerance_for_long_texts(spark):
    rng = random.Random(7)
    texts = [
        generate_text(rng, size) for size in (200, 500, 3000, 60_000) for _ in range(3)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, num_edits))
        for text in texts
        for num_edits in (0, 5, 400)
    ]
    pairs += [
        (text, text + generate_text(rng, len(text) // 5, "xy zw qu vi"))
        for text in texts
    ]
    errors = [
        estimate - exact_jaccard_similarity(a, b)
        for a, b, estimate in estimate_similarities(spark, pairs)
    ]
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors)) / len(errors) < 0.04


def test_equal_texts_have_equal_signatures(spark):
    signatures_df = with_signatures(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_TEXTS * 2), "signature"
        )
    )
    signatures = [row.signature for row in sorted(signatures_df.collect())]
    assert (
        signatures[: len(EDGE_CASE_TEXTS)] == signatures[len(EDGE_CASE_TEXTS) :]
        and signatures[0] == signatures[1] == []
    )
    assert max(map(len, signatures)) == SIGNATURE_SIZE
    assert all(signature == sorted(set(signature)) for signature in signatures)
    assert "Exchange" not in get_executed_plan(signatures_df)


def test_empty_input_returns_no_rows(spark):
    assert with_signatures(make_documents_df(spark, [])).collect() == []
