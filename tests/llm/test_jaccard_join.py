import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanmart.llm import jaccard_join
from loanmart.llm.cliques import is_near_centre
from loanmart.llm.count_tree import CountTree
from loanmart.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_components,
)
from loanmart.llm.shingles import shingle_sets
from loanmart.llm.words import Runs
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
    table,
    with_conflicting_columns,
)

SMALL_CELLS = JoinSettings(cell_sets=8, cell_shingles=1000)


def shingles(text, width=5):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold_pct=80):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def brute_force(texts, settings):
    sets = [shingles(text, settings.width) for text in texts]
    roots, degrees = list(range(len(texts))), [0] * len(texts)
    for pair in find_similar_pairs(sets, settings.percent):
        min_root, max_root = sorted(roots[node] for node in pair)
        roots = [min_root if root == max_root else root for root in roots]
        for node in pair:
            degrees[node] += 1
    return list(zip(range(len(texts)), map(len, sets), roots, degrees, strict=True))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    cluster = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(70)]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(14):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng, rng.randrange(25))}" for _ in range(40)
    ]
    numeric_texts = [
        " ".join(map(str, range(count))) for count in (8, 9, 83, 84, 104, 130)
    ]
    long_text = generate_text(rng, 30_000)
    corpus = [
        *cluster,
        *edit_chain,
        *prefixed_texts,
        *numeric_texts,
        long_text,
        apply_random_edits(rng, long_text, 400),
        base_text.upper(),
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 80) for _ in range(40)),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("settings", [SMALL_CELLS, JoinSettings(width=2, percent=55)])
def test_components_and_degrees_match_brute_force(spark, texts, settings, monkeypatch):
    monkeypatch.setattr("loanmart.llm.shingles._SHINGLES_PER_SHARD", 10_000)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "row", "root", "n_shingles", "holder"
    )
    assert_same_rows(
        find_similar_components(docs_df, settings).collect(),
        brute_force(texts, settings),
    )


def test_deduplication_keeps_min_id_per_component_and_preserves_columns(spark, texts):
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "row", "root")
    deduplicated_df = drop_near_duplicates(docs_df, SMALL_CELLS)
    assert deduplicated_df.columns == docs_df.columns
    roots = {root for _, _, root, _ in brute_force(texts, SMALL_CELLS)}
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(roots)


def test_large_near_duplicate_cluster_is_counted_without_all_pairs_tiling(
    spark, monkeypatch
):
    rng = random.Random(9)
    base_text = generate_text(rng, 200)
    cluster = [apply_random_edits(rng, base_text, 1) for _ in range(300)]
    texts = [
        *cluster,
        *cluster[:5],
        *(apply_random_edits(rng, base_text, num_edits) for num_edits in (3, 4, 4)),
    ]
    original_join_tiles = jaccard_join._join_tiles
    tiles_per_member = []

    def join_tiles_spy(members_df, *args, **kwargs):
        replication_counts = members_df.groupBy("block", "row").count().collect()
        tiles_per_member.extend(row["count"] for row in replication_counts)
        return original_join_tiles(members_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    components_df = find_similar_components(
        make_documents_df(spark, texts), SMALL_CELLS
    )
    assert_same_rows(components_df.collect(), brute_force(texts, SMALL_CELLS))
    assert np.mean(tiles_per_member) < 3


@pytest.mark.parametrize("percent", [30, 55, 80, 100])
def test_sets_near_centre_form_a_clique(percent):
    sets = [
        set(subset) for size in range(1, 13) for subset in combinations(range(12), size)
    ]
    values = np.array([value for subset in sets for value in subset], np.uint64)
    centre = np.arange(10, dtype=np.uint64)
    near_mask = is_near_centre(
        Runs.of_sizes(values, list(map(len, sets))), centre, percent
    )
    near_sets = [
        subset for subset, is_near in zip(sets, near_mask, strict=True) if is_near
    ]
    assert set(range(10)) in near_sets
    assert (
        len(find_similar_pairs(near_sets, percent))
        == len(near_sets) * (len(near_sets) - 1) // 2
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c d"),
        (None, "e f"),
        (9, "C  D"),
        (3, None),
    ]
    docs_df = table(spark, rows, "doc_id long, text string")
    expected_components = [
        (None, 1, 7, 2),
        (7, 1, 7, 2),
        (7, 1, 7, 2),
        (7, 1, 7, 1),
        (None, 1, None, 0),
    ]
    assert_same_rows(
        find_similar_components(docs_df).collect(),
        [*expected_components, (9, 1, 7, 1), (3, 0, 3, 0)],
    )
    expected_deduplicated = [(7, "a b"), (7, "c d"), (None, "e f"), (3, None)]
    assert_same_rows(drop_near_duplicates(docs_df).collect(), expected_deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_components(make_documents_df(spark, [])).collect() == []


def test_count_tree_finds_all_similar_pairs_and_prunes_most_comparisons(texts):
    texts = [text for text in texts if split_words(text)]
    tree = CountTree(shingle_sets(pa.array(texts), 5), 80)
    root = tree.index(np.arange(len(texts)))
    left, right = map(np.concatenate, zip(*tree.candidates(root, root), strict=True))
    is_similar = tree.verify(left, right)
    actual = sorted(
        (min(pair), max(pair))
        for pair in zip(left[is_similar], right[is_similar], strict=True)
    )
    assert actual == sorted(find_similar_pairs([shingles(text) for text in texts]))
    assert len(left) < len(texts) ** 2 / 10
