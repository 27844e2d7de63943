"""Count the links within a large group of near-duplicates without pairwise comparison.

Two sets containing `a` and `b` of a centre's `c` shingles share at least `a + b - c` shingles. All
sets close enough to the same centre therefore form a clique, where every pair is linked. The bound
holds for any centre, so a poor choice only leaves more pairs to compare.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from loanmart.llm.columns import collect_salts, salted_join
from loanmart.llm.shingles import shingle_sets_from_rows
from loanmart.llm.words import Runs
from loanmart.sources.scratch import materialize

_CENTRE_SAMPLE_SIZE = 7


def find_cliques(
    members: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return each `row` in a `clique`, with the `root` (minimum row) and its number of `links`.

    `members` contains each `row` with its `text` and `copies`, assigned to one `cell` out of the
    `cells` in a `block`. A row close to the centres of several blocks joins the largest clique.
    """
    clique = col("clique")

    def with_clique_aggregates(rows: DataFrame, *agg_exprs: Column) -> DataFrame:
        rows = materialize(rows, "cliques")
        clique_stats = rows.groupBy(clique.alias("key")).agg(
            collect_salts("row"), *agg_exprs
        )
        return salted_join(rows, clique, "row", clique_stats)

    candidates = with_clique_aggregates(
        _find_members_near_centres(members, shingle_size, threshold_pct),
        count("*").alias("size"),
    )
    largest_clique = max_by(clique, struct("size", clique)).alias("clique")
    assignments = candidates.groupBy("row", "copies").agg(largest_clique)
    with_totals = with_clique_aggregates(
        assignments, F.min("row").alias("root"), F.sum("copies").alias("rows")
    )
    links = (col("rows") - col("copies")).alias("links")
    return materialize(with_totals.select("row", clique, "root", links), "cliques")


def majority_shingles(sets: Runs) -> np.ndarray:
    """Return the shingles present in more than half of the sets, in ascending order."""
    shingles, doc_freqs = np.unique(sets.values, return_counts=True)
    return shingles[2 * doc_freqs > len(sets)]


def is_near_centre(sets: Runs, centre: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Flag sets close enough to `centre` that any two are at least `threshold_pct`% similar."""
    overlap = sets.totals(np.isin(sets.values, centre).astype(np.int64))
    return (100 + threshold_pct) * (
        2 * overlap - len(centre)
    ) >= 2 * threshold_pct * sets.sizes


def _find_members_near_centres(
    members: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return the members close to their block's centre, labelled with a clique id.

    The same small sample is replicated to every cell of a block, so all cells compute the same
    centre by majority vote.
    """

    def filter_near_centre(cell: pa.Table) -> pa.Table:
        sets = shingle_sets_from_rows(cell, shingle_size)
        is_member = cell["copies"].is_valid().to_numpy()
        centre = majority_shingles(sets.take(np.flatnonzero(~is_member)))
        matches = cell.filter(is_member & is_near_centre(sets, centre, threshold_pct))
        clique_id = hashlib.blake2b(centre.tobytes(), digest_size=16).hexdigest()
        return matches.select(["row", "copies"]).append_column(
            "clique", pa.repeat(clique_id, len(matches))
        )

    sample_buckets = members.groupBy(
        "block", "cells", pmod(xxhash64("row"), lit(_CENTRE_SAMPLE_SIZE))
    )
    all_cells = explode(sequence(lit(0), col("cells") - 1)).alias("cell")
    samples = sample_buckets.agg(min_by("text", "row").alias("text")).select(
        "block", all_cells, "text"
    )
    cells = members.select("block", "cell", "text", "row", "copies")
    cells = cells.unionByName(samples, allowMissingColumns=True)
    schema = cells.select(
        "row", "copies", col("text").alias("clique")
    ).schema.toNullable()
    return cells.groupBy("block", "cell").applyInArrow(filter_near_centre, schema)
