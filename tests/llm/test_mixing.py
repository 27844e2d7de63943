import random

import numpy as np
import pytest

from loanmart.llm.domains import fit_domain_model, with_posteriors
from loanmart.llm.mixing import fit_sampling_rates, replicate_rows, with_copy_counts
from loanmart.llm.queries import LANGUAGE_WEIGHTS, language_mix
from loanmart.sources.scratch import materialize
from loanmart.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

SCORED = "doc_id long, n_tokens long, posteriors array<double>"
LABELLED = "doc_id long, text string, topic string"
SYLLABLES = {"sea": "ta ne ri so", "land": "mu ka lo pe"}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(10)
    token_counts = rng.integers(0, 200, 4000)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 4000)
    rows = zip(range(4000), token_counts.tolist(), posteriors.tolist(), strict=True)
    return materialize(table(spark, rows, SCORED), "test"), token_counts, posteriors


def test_posteriors_classify_unseen_texts_and_stay_uncertain_for_mixed_texts(spark):
    rng = random.Random(10)
    training_rows = [
        (None, generate_text(rng, 60, syllables), topic)
        for topic, syllables in [*SYLLABLES.items()] * 40
    ]
    training_rows += [
        (1, "ta ta", None),
        (1, "mu mu", "air"),
        (2, None, "sea"),
        (2, "", "land"),
    ]
    model = fit_domain_model(
        table(spark, training_rows, LABELLED), "topic", list(SYLLABLES)
    )
    texts = [
        *(generate_text(rng, 50_000, syllables) for syllables in SYLLABLES.values()),
        "ta mu ne ka",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "posteriors", "n_tokens"
    )
    sea_posteriors = [
        row.posteriors[0] for row in sorted(with_posteriors(docs_df, model).collect())
    ]
    assert (
        sea_posteriors[0] > 0.99
        and sea_posteriors[1] < 0.01
        and 0.3 < sea_posteriors[2] < 0.7
    )
    assert sea_posteriors[3:] == pytest.approx([0.5] * len(EDGE_CASE_TEXTS))


def test_expected_and_sampled_token_counts_match_targets(corpus):
    scored_df, token_counts, posteriors = corpus
    plan = fit_sampling_rates(scored_df, [1, 1, 1], budget=0.9)
    sampled_df = with_copy_counts(
        with_conflicting_columns(scored_df, "rate", "copies", "copy"), plan
    )
    rates, copies = np.array(
        sampled_df.orderBy("doc_id").select("rate", "copies").collect()
    ).T
    assert (
        rates.min() >= 0
        and copies.max() > 1
        and replicate_rows(sampled_df).count() == copies.sum()
    )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [0.3 * token_counts.sum()] * 3, rel=0.003
    )
    assert (copies * token_counts) @ posteriors == pytest.approx(
        plan.target_tokens, rel=0.06
    )


def test_infeasible_targets_yield_least_squares_rates(corpus):
    scored_df, token_counts, posteriors = corpus
    plan = fit_sampling_rates(scored_df, [0, 1, 3], max_rate=1.5)
    available_tokens = token_counts @ posteriors
    rates = np.zeros(len(token_counts))
    for _ in range(3000):
        residuals = (rates * token_counts) @ posteriors - plan.target_tokens
        rates = np.clip(rates - posteriors @ (residuals / available_tokens), 0, 1.5)
    assert plan.expected_tokens == pytest.approx(
        (rates * token_counts) @ posteriors, rel=0.02
    )


def test_sampling_is_deterministic_across_partitionings_and_duplicate_rows(corpus):
    scored_df = corpus[0]
    plan = fit_sampling_rates(scored_df, [1, 1, 1], max_steps=2)
    expected = set(
        with_copy_counts(scored_df, plan).select("doc_id", "copies").collect()
    )
    duplicated_df = with_copy_counts(
        scored_df.union(scored_df).repartition(5), plan
    ).select("doc_id", "copies")
    assert set(duplicated_df.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(None, None, None), (None, "", "sea")]])
def test_rates_are_uniform_when_corpus_has_no_tokens(spark, rows):
    docs_df = table(spark, rows, LABELLED)
    scored_df = with_posteriors(
        docs_df, fit_domain_model(docs_df, "topic", list(SYLLABLES))
    )
    sampled_rows = with_copy_counts(
        scored_df, fit_sampling_rates(scored_df, [1, 2])
    ).collect()
    assert [(row.rate, row.copies) for row in sampled_rows] == [(1, 1)] * len(rows)


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError):
        fit_sampling_rates(corpus[0], [1, -1, 1])


def test_language_mix_matches_target_weights_on_ground_truth_labels(
    spark, medium_tables
):
    sampled_df = language_mix(spark, medium_tables).join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    tokens_by_lang = dict(
        sampled_df.selectExpr("lang", "rate * n_tokens AS tokens")
        .groupBy("lang")
        .sum()
        .collect()
    )
    token_shares = {
        lang: total / sum(tokens_by_lang.values())
        for lang, total in tokens_by_lang.items()
    }
    assert token_shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)
