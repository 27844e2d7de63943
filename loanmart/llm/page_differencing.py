"""Main text extraction that removes boilerplate shared by pages with neighbouring URLs."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    length,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from loanmart.llm.batches import with_computed_columns
from loanmart.llm.columns import collect_salts, salted_join
from loanmart.llm.html_lines import extract_page_lines
from loanmart.llm.urls import url_host, url_path
from loanmart.sources.scratch import materialize
from loanmart.sources.small_tables import collect_small, create_small_table

_PAGES_PER_RUN = 256
_ARTICLE_QUORUM = 4
_SAME_STORY_THRESHOLD = 0.8


def extract_main_text(pages: DataFrame, window_radius: int = 4) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and removed line count, `n_shared_lines`.

    Each page is split into lines. Lines marked up as boilerplate are dropped first, since adverts
    and comments vary between pages. Within a host, pages are sorted by path and compared with up
    to `window_radius` neighbours on each side. Lines are aligned by longest common subsequence
    (LCS) and removed if a majority of neighbours share them. Articles can quote the same sentence,
    so a line inside article markup is removed only if all neighbours share it and there are at
    least four. Duplicates of a page do not count as neighbours.

    Character references are decoded, whitespace is collapsed, and lines are joined with a space.
    Null or empty `html` produces empty text. A page with no neighbours, or no host in its `url`,
    keeps all its lines. Ties on path are broken by content, and duplicate rows get identical
    results. `page_id` is passed through without affecting the result. Other columns are ignored,
    and empty input returns an empty result.
    """
    schema = "title string, lines array<string>, in_article array<boolean>"
    parsed = with_computed_columns(
        pages.select("page_id", "url", "html"), col("html"), _parse_pages, schema
    )
    host = url_host(col("url"))
    line_hashes = transform("lines", lambda line: xxhash64(line))
    fingerprint = struct(
        xxhash64("title").alias("title"),
        line_hashes.alias("hashes"),
        transform("lines", lambda line: length(line)).alias("sizes"),
        "in_article",
    )
    join_key = struct(
        host.alias("host"), xxhash64("title", "lines", "in_article").alias("content")
    )
    fingerprints = parsed.select(
        join_key.alias("key"), "page_id", "url", fingerprint.alias("page")
    )
    distinct_pages = (
        materialize(fingerprints, "outlines")
        .filter((col("key.host") != "") & (F.size("page.hashes") > 0))
        .groupBy("key", "page")
        .agg(F.min(url_path(col("url"))).alias("path"), collect_salts("page_id"))
    )
    page_neighbours = _with_neighbour_pages(
        _with_row_index(distinct_pages, "key.host", "path", "key.content"),
        window_radius,
    )
    shared_lines = with_computed_columns(
        page_neighbours, struct("page", "partners"), _diff_pages, "shared array<int>"
    )
    shared_lines = materialize(shared_lines.select("key", "salts", "shared"), "shared")

    shared_indices = coalesce("shared", array())
    content_lines = F.filter("lines", lambda _, i: ~array_contains(shared_indices, i))
    text = array_join(content_lines, " ").alias("text")
    joined = salted_join(
        parsed, join_key, "page_id", shared_lines.filter("size(shared) > 0")
    )
    return joined.select(
        "page_id", "url", text, F.size(shared_indices).alias("n_shared_lines")
    )


def lcs_indices(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence (Hirschberg's algorithm)."""
    common_values = set(left) & set(right)

    def align(indices: list[int], other_values: list[int]) -> list[int]:
        values = [left[i] for i in indices]
        if values == other_values or len(indices) <= 1 or not other_values:
            return (
                indices
                if values == other_values or set(values) & set(other_values)
                else []
            )
        mid = len(indices) // 2
        prefix_lengths = _lcs_lengths(values[:mid], other_values)
        suffix_lengths = _lcs_lengths(values[mid:][::-1], other_values[::-1])
        split = int((prefix_lengths + suffix_lengths[::-1]).argmax())
        return align(indices[:mid], other_values[:split]) + align(
            indices[mid:], other_values[split:]
        )

    indices = [i for i, value in enumerate(left) if value in common_values]
    return align(indices, [value for value in right if value in common_values])


def _lcs_lengths(values: list[int], other_values: list[int]) -> np.ndarray:
    """Return the LCS length between `values` and each prefix of `other_values`."""
    other_values, lengths = np.array(other_values), np.zeros(
        len(other_values) + 1, np.int32
    )
    for value in values:
        candidate_lengths = np.maximum(
            lengths[1:], lengths[:-1] + (other_values == value)
        )
        lengths[1:] = np.maximum.accumulate(candidate_lengths)
    return lengths


def _parse_pages(pages: pa.Array) -> dict:
    titles, lines = zip(
        *(extract_page_lines(page or "") for page in pages.to_pylist()), strict=True
    )
    texts = [[line.text for line in page_lines] for page_lines in lines]
    article_flags = [[line.in_article for line in page_lines] for page_lines in lines]
    return {
        "title": pa.array(titles, pa.string()),
        "lines": pa.array(texts, pa.list_(pa.string())),
        "in_article": pa.array(article_flags, pa.list_(pa.bool_())),
    }


def _with_row_index(rows: DataFrame, *order: str) -> DataFrame:
    """Add a zero-based `position` using a distributed sort, collecting only per-partition stats."""
    monotonic_id = col("slot")
    sorted_rows = rows.orderBy(*order).withColumn("slot", monotonically_increasing_id())
    sorted_rows = materialize(
        sorted_rows.withColumn("part", spark_partition_id()), "ordered"
    )
    partition_stats = sorted_rows.groupBy("part").agg(F.min(monotonic_id), count("*"))
    partitions = sorted(collect_small(partition_stats, "partitions"))
    starts = accumulate((size for _, _, size in partitions), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partitions, starts, strict=False)
    ]
    offsets = broadcast(
        create_small_table(rows.sparkSession, offsets, "part int, shift long")
    )
    position = (monotonic_id + col("shift")).alias("position")
    return sorted_rows.join(offsets, "part").select(*rows.columns, position)


def _with_neighbour_pages(pages: DataFrame, window_radius: int) -> DataFrame:
    """Collect each page's neighbours in small overlapping chunks to avoid skew from large hosts."""
    position = col("position")
    first_chunk, own_chunk, last_chunk = (
        floor((position + offset) / _PAGES_PER_RUN)
        for offset in (-window_radius, 0, window_radius)
    )
    chunk_window = Window.partitionBy("run", "key.host").orderBy(position)
    preceding = collect_list("page").over(chunk_window.rowsBetween(-window_radius, -1))
    following = collect_list("page").over(chunk_window.rowsBetween(1, window_radius))
    return (
        pages.withColumn("run", explode(sequence(first_chunk, last_chunk)))
        .withColumn("partners", concat(preceding, following))
        .filter(col("run") == own_chunk)
    )


def _diff_pages(pairings: pa.StructArray) -> dict:
    shared_indices = [_find_shared_lines(**pairing) for pairing in pairings.to_pylist()]
    return {"shared": pa.array(shared_indices, pa.list_(pa.int32()))}


def _find_shared_lines(page: dict, partners: list[dict]) -> list[int]:
    match_counts = [0] * len(page["hashes"])
    n_compared = 0
    for partner in partners:
        indices = lcs_indices(page["hashes"], partner["hashes"])
        shared_chars = sum(page["sizes"][i] for i in indices)
        overlap = shared_chars / min(sum(page["sizes"]), sum(partner["sizes"]))
        is_near_duplicate = (
            overlap >= _SAME_STORY_THRESHOLD and page["title"] == partner["title"]
        )
        if is_near_duplicate or len(indices) == len(match_counts):
            continue
        n_compared += 1
        for i in indices:
            match_counts[i] += 1
    min_matches = {True: max(n_compared, _ARTICLE_QUORUM), False: n_compared // 2 + 1}
    return [
        i
        for i, in_article in enumerate(page["in_article"])
        if match_counts[i] >= min_matches[in_article]
    ]
