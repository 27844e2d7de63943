import random

import numpy as np
import pyarrow as pa
import pytest

from loanmart.llm.queries import toxicity_scores
from loanmart.llm.text_cnn import TextCnn, train_cnn, word_features
from loanmart.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    with_language_flags,
    with_toxicity,
)
from loanmart.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ["grawlix", "snarfle", "blorp"]


def generate_examples(seed, count):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.3) for _ in range(count)]
    insertions = [rng.choice(INSULTS) if label else "" for label in labels]
    return [
        f"{generate_text(rng, 40)} {insertion} {generate_text(rng, 40)}"
        for insertion in insertions
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_examples(1, 300)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (0, labels[0]),
        (300, 0),
        (301, 0),
        (302, 7),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]),
        "toxic",
        "size",
        "text_hash",
    )
    return fit_toxicity(
        docs_df.union(docs_df),
        table(spark, [*enumerate(labels), *edge_case_labels], LABELS),
    )


def score_texts(spark, model, texts):
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "score")
    return [row.score for row in sorted(with_toxicity(docs_df, model).collect())]


def test_classifies_unseen_texts_correctly(spark, model):
    texts, labels = generate_examples(2, 200)
    assert [int(score >= 0.5) for score in score_texts(spark, model, texts)] == labels


def test_detects_toxicity_at_end_of_long_text_without_affecting_adjacent_rows(
    spark, model
):
    long_text = generate_text(random.Random(3), 150_000)
    scores = score_texts(
        spark, model, [long_text, f"{long_text} “GRAWLIX!”", "ta", "blorp", "ta"]
    )
    assert [score >= 0.5 for score in scores] == [False, True, False, True, False]


def test_edge_case_texts_get_low_deterministic_scores(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert (
        all(0 <= score < 0.5 for score in scores)
        and scores[0] == scores[1] == scores[2]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]


def test_filtering_on_flag_evaluates_scoring_udf_once(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["ta ne", "blorp"]), "lang"
    )
    classified_df = with_language_flags(
        with_toxicity(docs_df, model), table(spark, [], LABELS), model
    )
    for condition, doc_id in (("NOT flagged", 0), ("flagged", 1)):
        assert (
            get_executed_plan(classified_df.filter(condition)).count("ArrowEvalPython")
            == 1
        )
        assert [row.doc_id for row in classified_df.filter(condition).collect()] == [
            doc_id
        ]


def test_wide_filters_learn_word_order():
    rng = random.Random(4)
    labels = np.arange(600) % 2
    phrases = ["go away" if label else "away ta go" for label in labels]
    features = word_features(
        pa.array(
            [
                f"{generate_text(rng, 4)} {phrase} {generate_text(rng, 4)}"
                for phrase in phrases
            ]
        )
    )
    network = train_cnn(features.take(np.arange(500)), labels[:500])
    assert (
        (network.probabilities(features)[500:] >= 0.5) == labels[500:]
    ).mean() > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    features = word_features(pa.array(["a b c d e", "", "f g", "h a i j"]))
    labels = np.array([1, 0, 0, 1])
    network = TextCnn(
        *(
            param.astype(float)
            for param in vars(train_cnn(features, labels, 0)).values()
        )
    )
    network.table[features.values] = rng.normal(
        0, 0.3, (*features.values.shape, network.table.shape[1])
    )
    dense_grads, embedding_indices, word_grads = network.gradients(features, labels)
    dense_grads["table"] = np.zeros_like(network.table)
    np.add.at(dense_grads["table"], embedding_indices, word_grads[:, None])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(features))).sum()

    for name, gradient in dense_grads.items():
        loss_before = compute_loss()
        setattr(network, name, getattr(network, name) + 1e-7 * gradient)
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(spark, [f"text {doc_id:05}" for doc_id in range(200)])
    labels_df = table(spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS)
    assert (
        fit_toxicity(docs_df, labels_df, max_rows_per_label=7).fitted_on.count() == 14
    )
    assert (
        fit_toxicity(docs_df, labels_df, max_bytes_per_label=35).fitted_on.count() == 6
    )


def test_tunes_threshold_per_language(spark):
    # Language -> (toxic score, clean score, labelled rows per class).
    cases = {
        "shy": (0.305, 0.1, 20),
        None: (0.9, 0.695, 20),
        "rare": (0.2, 0.1, 1),
        "new": (0.6, 0.4, 0),
    }
    rows, labels = [], []
    for lang, (toxic_score, clean_score, labels_per_class) in cases.items():
        labels += [(len(rows) + i, i % 2) for i in range(2 * labels_per_class)]
        rows += [
            (len(rows) + i, lang, toxic_score if i % 2 else clean_score)
            for i in range(40)
        ]
    scored_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, lang string, score double"), "threshold"
    )
    model = ToxicityModel(None, table(spark, [], "doc_id long"))
    actual = with_language_flags(
        scored_df, table(spark, labels, LABELS), model
    ).collect()
    assert {row.lang: row.threshold for row in actual} == {
        "shy": 0.3,
        None: 0.7,
        "rare": 0.5,
        "new": 0.5,
    }
    assert all(
        row.flagged == (row.doc_id % 2 == 1 and row.lang != "rare") for row in actual
    )


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    labels_df = table(spark, [], LABELS)
    model = fit_toxicity(make_documents_df(spark, []), labels_df)
    assert (
        score_texts(spark, model, []) == []
        and max(score_texts(spark, model, INSULTS)) < 0.5
    )


def test_toxicity_query_predicts_held_out_labels(spark, medium_tables):
    scored_df = toxicity_scores(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    toxic_predictions, clean_predictions = (
        [row.predicted for row in held_out if row.toxic == label] for label in (1, 0)
    )
    assert np.mean(toxic_predictions) > 0.6 and np.mean(clean_predictions) < 0.05
