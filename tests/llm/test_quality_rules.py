import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from loanmart.llm.quality_rules import (
    METRIC_COLUMNS,
    with_host_verdicts,
    with_rule_results,
)
from loanmart.llm.queries import quality_verdicts
from loanmart.llm.shrinkage import (
    MAX_PRIOR_STRENGTH,
    MIN_PRIOR_STRENGTH,
    estimate_prior_strength,
)
from loanmart.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_words,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, site string"
CLEAN_TEXT = " ".join(f"word{i}" for i in range(50))


def compute_expected_metrics(text):
    text = text or ""
    words = split_words(text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    n_symbols, n_uppercase = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    size_metrics = len(words), sum(map(len, words))
    return (
        *size_metrics,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        n_uppercase,
    )


def collect_host_verdicts(spark, rows):
    docs_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "kept", "n_words", "trials", "host_failure_rate"
    )
    return with_host_verdicts(with_rule_results(docs_df), "site").collect()


def test_metrics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "A",
        "b#",
        "é<",
        "abcdefgh",
        "abcdefghi",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(rng.choices(CLEAN_TEXT.split(), k=200_000)),
    ]
    actual = (
        with_rule_results(make_documents_df(spark, texts))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *compute_expected_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_each_rule_applies_its_exact_threshold(spark):
    first_half = " ".join(CLEAN_TEXT.split()[:25])
    failed_rules_by_text = {
        CLEAN_TEXT: [],
        CLEAN_TEXT.rpartition(" ")[0]: ["too_short"],
        None: ["too_short"],
        f"{first_half} {CLEAN_TEXT.replace('word', 'other')} {first_half}": [],
        f"{first_half} {CLEAN_TEXT}": ["repetitive"],
        CLEAN_TEXT.replace("word", "$"): ["symbols"],
        CLEAN_TEXT.upper(): ["shouting"],
    }
    rows = collect_host_verdicts(
        spark, [(None, text, None) for text in failed_rules_by_text]
    )
    assert {row.text: row.failed_rules for row in rows} == failed_rules_by_text
    assert all(
        row.kept == (not row.failed_rules) and row.key == "clash" for row in rows
    )
    assert {row.host_failure_rate for row in rows} == {None}


def test_symbol_rule_rejects_pipe_delimited_text_but_allows_a_few_symbols(spark):
    failed_rules_by_text = {
        CLEAN_TEXT.replace(" ", " | "): ["symbols"],
        CLEAN_TEXT.replace("word", "#word", 6): ["symbols"],
        CLEAN_TEXT.replace("word", "#word", 5): [],
    }
    rows = collect_host_verdicts(
        spark, [(None, text, None) for text in failed_rules_by_text]
    )
    assert {row.text: row.failed_rules for row in rows} == failed_rules_by_text
    assert all(row.kept == (not row.failed_rules) for row in rows)


def test_rejects_all_documents_from_high_failure_host_unless_sample_is_small(spark):
    counts_by_site = {
        "spam": (90, 100),
        "unlucky": (2, 3),
        **{f"good{n}": (n, 40) for n in range(12)},
    }
    rows = [
        (7, "short" if i < n_failed else CLEAN_TEXT, site)
        for site, (n_failed, n_docs) in counts_by_site.items()
        for i in range(n_docs)
    ]
    verdicts = collect_host_verdicts(spark, rows)
    assert len(verdicts) == len(rows)
    assert {row.site for row in verdicts if row.host_rejected} == {"spam"}
    assert all(
        row.kept == (row.text == CLEAN_TEXT and row.site != "spam") for row in verdicts
    )
    rates = {row.site: row.host_failure_rate for row in verdicts}
    assert 0 < rates["good0"] < rates["unlucky"] < 0.6 and 0.85 < rates["spam"] < 0.9


def test_recovers_prior_strength_from_beta_binomial_groups(spark):
    rng = random.Random(1)

    def simulate_and_estimate(rates, trials):
        rows = [
            (trials, sum(rng.random() < rate for _ in range(trials))) for rate in rates
        ]
        return estimate_prior_strength(
            table(spark, rows, "trials long, failures long"), lit(0.2)
        )

    assert simulate_and_estimate(
        [rng.betavariate(4, 16) for _ in range(3000)], 30
    ) == pytest.approx(20, 0.15)
    assert simulate_and_estimate([0.2] * 3000, 30) == MAX_PRIOR_STRENGTH
    assert simulate_and_estimate([0.2] * 10, 1) == MIN_PRIOR_STRENGTH


def test_empty_input_returns_no_rows(spark):
    assert collect_host_verdicts(spark, []) == []


def test_quality_query_keeps_high_quality_and_drops_low_quality_documents(
    spark, medium_tables
):
    verdicts_df = quality_verdicts(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    keep_rates = dict(
        verdicts_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.35
