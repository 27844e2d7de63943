"""Exact Jaccard similarity self-join on word shingles, with connected components.

1. Group documents with identical shingle sets into equivalence classes.
2. Assign each class to a few blocks keyed by its rarest shingles (prefix filtering), so that every
   similar pair shares a block.
3. Split large blocks into bounded-size tiles. Each task joins one tile using a count-vector R-tree
   and returns a spanning forest and link counts rather than the pairs. In large blocks, members
   guaranteed to match one another (cliques) are counted without pairwise comparison.
4. Merge the forests into connected components and join them back to the documents.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    nullif,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanmart.llm.cliques import find_cliques
from loanmart.llm.columns import (
    broadcast_if_small,
    collect_salts,
    unique_column_name,
    salted_join,
)
from loanmart.llm.count_tree import CountTree, intersection_sizes
from loanmart.llm.shingles import (
    prefix_blocks,
    shingle_sets_from_rows,
    with_set_digests,
)
from loanmart.llm.words import Runs
from loanmart.operators.linkage import find_connected_components
from loanmart.sources.scratch import materialize

_NO_ID = 2**63 - 1


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents by the Jaccard similarity of their `width`-word shingles.

    `percent` is the minimum similarity, as a percentage. A tile has two cells, each limited to
    roughly `cell_sets` sets or `cell_shingles` shingles. These limits only control task size and
    never affect the result.
    """

    width: int = 5
    percent: int = 80
    cell_sets: int = 1024
    cell_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def find_similar_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    forms a single shingle. `component_id` is the minimum `doc_id` in the connected component, and
    `n_links` counts the other rows linked to this one. The similarity threshold is inclusive.

    Null, empty or blank text has no shingles or links. Duplicate rows are treated like any other
    exact duplicates. A null `doc_id` sorts last. Other columns are ignored, and empty input
    returns an empty result. A large near-duplicate cluster costs one pass per member. Only members
    too far from its centre to be guaranteed matches are compared with the whole cluster, and that
    work is distributed across many tasks.
    """
    components = _compute_components(docs, settings, count_links=True)
    doc_id, component_id = (
        nullif(col(f"{name}.id"), lit(_NO_ID)) for name in ("row", "root")
    )
    return components.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the lowest-id row, with all columns, from each `find_similar_components` component."""
    key_counts = (
        _compute_components(docs, settings, count_links=False)
        .groupBy("row", "root")
        .count()
    )
    is_root = (col("row") == col("root")).alias("is_root")
    key_col = unique_column_name(docs, "row")
    duplicate_keys = key_counts.filter(~is_root | (col("count") > 1)).select(
        col("row").alias(key_col), is_root
    )
    duplicate_keys = materialize(duplicate_keys, "affected")

    keyed_docs = docs.withColumn(key_col, _unique_row_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "anti"
    )
    duplicate_roots = duplicate_keys.filter("is_root").select(key_col)
    if not duplicate_roots.isEmpty():
        root_docs = keyed_docs.join(
            broadcast_if_small(duplicate_roots), key_col, "semi"
        )
        deduplicated = deduplicated.unionByName(root_docs.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def _unique_row_key() -> Column:
    """Build a key that sorts by id and uses a text hash to distinguish null or duplicate ids."""
    return struct(
        coalesce(col("doc_id").cast("long"), lit(_NO_ID)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def _compute_components(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    texts = docs.select(_unique_row_key().alias("row"), "text")
    doc_digests = materialize(
        with_set_digests(texts, settings.width).drop("text"), "sets"
    )
    digest = struct("set_hash", "set_check")
    classes = doc_digests.filter("n_shingles > 0").groupBy(
        "set_hash", "set_check", "n_shingles"
    )
    classes = classes.agg(
        F.min("row").alias("row"), count("*").alias("copies"), collect_salts("row")
    )
    classes = materialize(classes, "classes")

    members = _block_members(texts, classes, settings)
    forests = _build_forests(members, settings, count_links)
    roots = find_connected_components(forests.select("row", "root")).toDF("row", "root")
    link_stats = forests.select("row", "root", "links").unionByName(
        roots, allowMissingColumns=True
    )
    link_stats = link_stats.groupBy("row").agg(
        F.min("root").alias("root"), F.sum("links").alias("links")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    root = coalesce("root", "row")
    class_components = classes.join(link_stats, "row", "left").select(
        digest.alias("key"), "salts", root.alias("root"), n_links.alias("links")
    )
    return salted_join(doc_digests, digest, "row", class_components).withColumns(
        {"root": root, "n_links": coalesce("links", lit(0))}
    )


def _block_members(
    texts: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per (class, block), with its text and its preceding blocks in `earlier`."""
    total_shingles = (
        classes.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    )
    class_blocks = (
        prefix_blocks(texts, settings.width, settings.percent, total_shingles)
        .select("set_hash", explode("blocks").alias("block"))
        .groupBy("set_hash")
        .agg(sort_array(collect_set("block")).alias("blocks"))
        .join(classes, "set_hash")
    )
    class_blocks = materialize(
        class_blocks.select("row", "copies", "n_shingles", "blocks"), "reach"
    )
    class_texts = texts.join(
        broadcast_if_small(class_blocks.select("row")), "row", "semi"
    )
    class_texts = class_texts.dropDuplicates(["row"]).join(class_blocks, "row")
    members = materialize(class_texts, "texts").select(
        "*", posexplode("blocks").alias("at", "block")
    )
    return members.withColumn("earlier", F.slice("blocks", 1, col("at"))).drop(
        "blocks", "at"
    )


def _build_forests(
    members: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Map each linked class to a `root`, with per-tile link counts in `links`."""
    members = members.withColumns(
        {"settled": lit(False), "clique": lit(None).cast("string")}
    )
    return (
        _build_forests_with_link_counts if count_links else _build_spanning_forests
    )(members, settings)


def _build_forests_with_link_counts(
    members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Count all links, skipping pairwise comparisons within each large block's largest clique."""
    partitioned = _assign_cells(members, settings)
    large_blocks = partitioned.filter("cells > 1")
    if large_blocks.isEmpty():
        return _join_tiles(_replicate_to_tiles(partitioned), settings, count_links=True)
    cliques = find_cliques(large_blocks, settings.width, settings.percent)
    clique_ids = cliques.select("row", "clique")
    by_block = (
        large_blocks.drop("clique")
        .join(clique_ids, "row")
        .groupBy(col("block").alias("key"))
    )
    main_cliques = by_block.agg(
        collect_salts("row"), mode("clique", deterministic=True).alias("main")
    )
    labelled_members = salted_join(
        members.drop("clique").join(clique_ids, "row", "left"),
        col("block"),
        "row",
        main_cliques,
    )
    in_main_clique = coalesce(col("clique") == col("main"), lit(False))
    remaining_tiles = _replicate_to_tiles(
        _assign_cells(labelled_members.withColumn("settled", in_main_clique), settings)
    )
    forests = _join_tiles(remaining_tiles, settings, count_links=True)
    return forests.drop("block").unionByName(cliques.drop("clique"))


def _build_spanning_forests(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find enough links to determine the connected components.

    Members already connected to their block's first member need no further comparison with one
    another.
    """
    members = _assign_cells(members, settings)
    is_first = col("row") == col("first")
    target_cells = when(is_first, sequence(lit(0), col("cells") - 1)).otherwise(
        array("cell")
    )
    diagonal_tiles = members.withColumn("cell", explode(target_cells)).withColumn(
        "other", col("cell")
    )
    cell_forests = _join_tiles(diagonal_tiles, settings, count_links=False)
    large_blocks = members.filter("cells > 1").drop("settled")
    if large_blocks.isEmpty():
        return cell_forests
    connected = cell_forests.select(
        "block", "row", col("root").alias("first"), lit(True).alias("settled")
    )
    large_blocks = large_blocks.join(
        connected.distinct(), ["block", "row", "first"], "left"
    )
    remaining_tiles = _replicate_to_tiles(
        _assign_cells(large_blocks.na.fill({"settled": False}), settings)
    )
    return cell_forests.union(_join_tiles(remaining_tiles, settings, count_links=False))


def _assign_cells(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash-partition each block into `cells`, with non-`settled` rows in the first `open_cells`."""
    is_settled = col("settled")
    weight = greatest(
        col("n_shingles"), lit(settings.cell_shingles // settings.cell_sets)
    )
    weight = least(weight, lit(settings.cell_shingles))

    def count_cells(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, weight).otherwise(0)) / settings.cell_shingles
        )

    block_stats = members.groupBy(col("block").alias("key")).agg(
        collect_salts("row"),
        F.min("row").alias("first"),
        count("*").alias("members"),
        count_cells(~is_settled).alias("open_cells"),
        (count_cells(~is_settled) + count_cells(is_settled)).alias("cells"),
    )
    block_stats = block_stats.filter("members > 1 AND open_cells > 0").drop("members")
    row_hash = xxhash64("row", "block")
    open_cells = col("open_cells")
    cell = when(is_settled, open_cells + pmod(row_hash, col("cells") - open_cells))
    joined = salted_join(members, col("block"), "row", block_stats).filter(
        open_cells.isNotNull()
    )
    return joined.withColumn("cell", cell.otherwise(pmod(row_hash, open_cells)))


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member once for every cell it must be compared against."""
    last_cell = when(col("settled"), col("open_cells")).otherwise(col("cells")) - 1
    return members.withColumn("other", explode(sequence(lit(0), last_cell)))


def _join_tiles(
    members: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = shingle_sets_from_rows(tile, settings.width)
        order = np.lexsort(
            [field.to_numpy() for field in reversed(tile["row"].flatten())]
        )
        tile = tile.drop_columns("text").take(order)
        roots, link_counts = _link_tile(
            tile, CountTree(shingle_sets.take(order), settings.percent), count_links
        )
        columns = {
            "block": tile["block"],
            "row": tile["row"],
            "root": tile["row"].take(roots),
        }
        return pa.table({**columns, "links": link_counts}).filter(link_counts > 0)

    tiles = members.select(
        *("block", "row", "copies", "earlier", "clique", "cell", "text"),
        least("cell", "other").alias("low"),
        greatest("cell", "other").alias("high"),
    )
    key_type = "struct<id: long, text_hash: long>"
    schema = f"block long, row {key_type}, root {key_type}, links long"
    return materialize(
        tiles.groupBy("block", "low", "high").applyInArrow(join_tile, schema), "forests"
    )


def _link_tile(
    tile: pa.Table, tree: CountTree, count_links: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's root (the lowest index in its component) and its linked row count."""
    cell_ids = tile["cell"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    earlier_blocks = tile["earlier"].combine_chunks()
    earlier_blocks = Runs(
        earlier_blocks.values.to_numpy(), earlier_blocks.offsets.to_numpy()
    )
    clique_ids = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    cell_indexes = [
        tree.index(np.flatnonzero(cell_ids == cell_id))
        for cell_id in np.unique(cell_ids)
    ]
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    if len(cell_indexes) == 1 and tile["low"][0] != tile["high"][0]:
        return roots, link_counts
    for a, b in tree.candidates(cell_indexes[0], cell_indexes[-1]):
        is_uncounted = (clique_ids[a] != clique_ids[b]) | (clique_ids[a] < 0)
        a, b = a[is_uncounted], b[is_uncounted]
        if len(a):
            # Count a pair only in its first shared block. When not counting, skip connected pairs.
            is_new = (
                intersection_sizes(earlier_blocks, a, b) == 0
                if count_links
                else roots[a] != roots[b]
            )
            a, b = a[is_new], b[is_new]
        if len(a):
            is_similar = tree.verify(a, b)
            a, b = a[is_similar], b[is_similar]
            np.add.at(
                link_counts, np.concatenate([a, b]), copy_counts[np.concatenate([b, a])]
            )
            _merge_components(roots, a, b)
    return roots, link_counts


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (is_disconnected := roots[a] != roots[b]).any():
        a, b = a[is_disconnected], b[is_disconnected]
        min_root, max_root = sorted((roots[a[0]], roots[b[0]]))
        roots[roots == max_root] = min_root
