import math
import random
from collections import Counter

import pytest

from loanmart.llm import cross_entropy
from loanmart.llm.cross_entropy import ModelSettings, cross_entropy_difference
from loanmart.llm.queries import is_held_out, quality_likeness
from loanmart.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
    table,
    with_conflicting_columns,
)


def brute_force(texts, target_texts, settings):
    word_counts = Counter(
        word for text in target_texts for word in split_words(text, lower=True)
    )
    vocabulary = {
        word for word, count in word_counts.items() if count >= settings.min_count
    }

    def extract_ngrams(text):
        tokens = [
            word if word in vocabulary else "? ?"
            for word in split_words(text, lower=True)
        ]
        padded = [" "] * (settings.order - 1) + tokens + [" "]
        return [tuple(padded[i : i + settings.order]) for i in range(len(tokens) + 1)]

    def compute_losses(corpus, leave_out):
        training_ngrams = [
            ngram[i:]
            for text in corpus
            for ngram in extract_ngrams(text)
            for i in range(settings.order)
        ]
        counts = Counter(training_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in training_ngrams)

        def estimate_prob(ngram):
            if len(ngram) == 1:
                return (counts[ngram] - leave_out + 1) / (
                    context_counts[()] - leave_out + len(vocabulary) + 2
                )
            if context_counts[ngram[:-1]] == leave_out:
                return estimate_prob(ngram[1:])
            mle_prob = (counts[ngram] - leave_out) / (
                context_counts[ngram[:-1]] - leave_out
            )
            return settings.weight * mle_prob + (1 - settings.weight) * estimate_prob(
                ngram[1:]
            )

        return [
            -sum(math.log2(estimate_prob(g)) for g in extract_ngrams(text))
            / len(extract_ngrams(text))
            for text in texts
        ]

    doc_losses = zip(
        texts, compute_losses(target_texts, 0), compute_losses(texts, 1), strict=True
    )
    return [
        (doc_id, len(extract_ngrams(text)), a, b, a - b)
        for doc_id, (text, a, b) in enumerate(doc_losses)
    ]


@pytest.mark.parametrize(
    "settings, target_size",
    [
        (ModelSettings(), 30),
        (ModelSettings(3, min_count=12), 30),
        (ModelSettings(1), 0),
    ],
)
def test_losses_match_brute_force(spark, settings, target_size, monkeypatch):
    monkeypatch.setattr(cross_entropy, "_GRAMS_PER_SHARD", 5000)
    rng = random.Random(1)
    target_texts = [None, *(generate_text(rng, 40, "ta ne ri") for _ in range(30))][
        :target_size
    ]
    texts = [
        generate_text(rng, size) for size in [*range(60), 30_000]
    ] + EDGE_CASE_TEXTS * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "block", "is_target"
    )
    actual = sorted(
        cross_entropy_difference(
            docs_df, make_documents_df(spark, target_texts), settings
        ).collect()
    )
    assert actual == [
        pytest.approx(row, abs=1e-5)
        for row in brute_force(texts, target_texts, settings)
    ]


def test_vocabulary_includes_all_repeated_words_in_large_target_corpus(spark):
    rare_word_texts = [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(110)]
    target_texts = [*rare_word_texts, *rare_word_texts, "once"]
    texts = [rare_word_texts[0], rare_word_texts[-1], "once", "never seen"]
    actual = cross_entropy_difference(
        make_documents_df(spark, texts), make_documents_df(spark, target_texts)
    ).collect()
    expected = brute_force(texts, target_texts, ModelSettings())
    assert sorted(actual) == [pytest.approx(row, abs=1e-5) for row in expected]


def test_losses_match_brute_force_with_many_shards_and_ids_too_large_to_pack(
    spark, monkeypatch
):
    monkeypatch.setattr(cross_entropy, "_GRAMS_PER_SHARD", 50)
    original_grams = cross_entropy._grams
    monkeypatch.setattr(
        cross_entropy,
        "_grams",
        lambda ids, order, _: original_grams(ids, order, 1 << 40),
    )
    rng, settings = random.Random(2), ModelSettings(3)
    texts = [generate_text(rng, size) for size in range(50)]
    docs_df = make_documents_df(spark, texts)
    target_df = make_documents_df(spark, texts[::2])
    actual = sorted(cross_entropy_difference(docs_df, target_df, settings).collect())
    expected = brute_force(texts, texts[::2], settings)
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_scores_blocks_without_words(spark):
    docs_df = make_documents_df(spark, [None, " "])
    expected = brute_force([None, " "], [None, " "], ModelSettings())
    actual = sorted(cross_entropy_difference(docs_df, docs_df).collect())
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_preserves_null_and_duplicate_ids(spark):
    docs_df = table(
        spark, [(None, "a b"), (4, "a b"), (4, "a b")], "doc_id int, text string"
    )
    actual = cross_entropy_difference(docs_df, docs_df).collect()
    assert Counter(row.doc_id for row in actual) == {None: 1, 4: 2}
    expected = brute_force(["a b"] * 3, ["a b"] * 3, ModelSettings())
    assert [row.score for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-5
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(
            make_documents_df(spark, []), make_documents_df(spark, ["a a"])
        ).collect()
        == []
    )


def test_held_out_low_quality_documents_score_worse_than_high_quality(
    spark, medium_tables
):
    labels_df = read_table(spark, medium_tables, "labels").filter(is_held_out())
    rows = quality_likeness(spark, medium_tables).join(labels_df, "doc_id").collect()
    low_quality, high_quality = (
        [row.score for row in rows if row.quality == label] for label in (0, 1)
    )
    assert sum(a > b for a in low_quality for b in high_quality) > 0.75 * len(
        low_quality
    ) * len(high_quality)
