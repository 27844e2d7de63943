"""Word shingle sets, and blocking keys that any two similar sets are guaranteed to share.

This uses prefix filtering: under any global shingle order, two similar sets share one of their
first few shingles. Ordering rare shingles first keeps boilerplate out of the prefixes, but requires
corpus-wide frequencies. Documents are therefore processed in batches (the `parcel` column). A batch
sends one posting per distinct shingle to the shard that owns it, the shard responds with counts for
the shared shingles, and the batch computes its prefixes. This limits skew: a shingle that occurs in
a third of all documents still costs its shard only one posting per batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from loanmart.llm import words
from loanmart.llm.batches import (
    batch_by_size,
    map_slices,
    pack_binary,
    split_batch,
    unpack_binary,
    with_computed_columns,
)
from loanmart.llm.words import Runs

_SHINGLES_PER_BATCH = 1 << 20
_SHINGLES_PER_SHARD = 1 << 20
_INDEX_BITS = 16

# Within a shard, a shingle's `key` is 32 more bits of its hash; a collision only adds candidates.
# `first` is the index of the first set in the batch that contains the shingle, `holders` is the
# number of sets that contain it, and `ticket` identifies that group of sets within the batch.
_SINGLETON_POSTING_DTYPE = np.dtype([("key", "u4"), ("first", "u2")])
_SHARED_POSTING_DTYPE = np.dtype(
    [*_SINGLETON_POSTING_DTYPE.descr, ("holders", "u2"), ("ticket", "u4")]
)
_RESPONSE_DTYPE = np.dtype(
    [("ticket", "u4"), ("shingles", "u4"), ("holders", "i8"), ("block", "i8")]
)
_SET_DTYPE = np.dtype([("set_hash", "i8"), ("size", "i8")])
_TICKET_DTYPE = np.dtype([("ticket", "u4"), ("place", "u2")])
_MESSAGE_SCHEMA = "shard long, parcel long, head binary, tail binary"


def shingle_sets(texts: pa.Array, width: int) -> Runs:
    """Return the distinct shingle hashes of each text."""
    tokens = words.hash_whitespace_tokens(texts)
    short_indices = np.flatnonzero((tokens.sizes > 0) & (tokens.sizes < width))
    pad_positions = np.repeat(
        tokens.bounds[short_indices + 1], width - tokens.sizes[short_indices]
    )
    sizes = np.where(tokens.sizes > 0, np.maximum(tokens.sizes, width), 0)
    padded = Runs.of_sizes(np.insert(tokens.values, pad_positions, 0), sizes)
    hashes, _ = words.hash_ngrams(padded, width)
    shingles = Runs.of_sizes(words.mix64(hashes), np.maximum(sizes - width + 1, 0))
    for text_shingles in np.split(shingles.values, shingles.bounds[1:-1]):
        text_shingles.sort()
    distinct_indices = words.run_bounds(shingles.owners, shingles.values)[:-1]
    return Runs(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.bounds),
    )


def shingle_sets_from_rows(rows: pa.Table, width: int) -> Runs:
    """Return the shingle set of each `text` in a non-empty table, computed one slice at a time."""
    return Runs.joined(
        shingle_sets(chunk, width)
        for chunk in split_batch(rows["text"].combine_chunks())
    )


def with_set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Add `n_shingles`, plus `set_hash` and `set_check`, which together identify the set."""

    def compute_digests(chunk: pa.Array) -> dict:
        sets = shingle_sets(chunk, width)
        checksums = sets.totals(words.mix64(sets.values)).view(np.int64)
        return {
            "n_shingles": sets.sizes,
            "set_hash": _set_hashes(sets),
            "set_check": checksums,
        }

    schema = "n_shingles long, set_hash long, set_check long"
    return with_computed_columns(texts, col("text"), compute_digests, schema)


def prefix_blocks(
    texts: DataFrame, width: int, threshold_pct: int, total_shingles: int
) -> DataFrame:
    """Return `set_hash` and `blocks` for sets that could reach `threshold_pct` Jaccard similarity.

    A block is keyed by the first set containing a prefix shingle, so each set falls into only a
    few blocks, and near-duplicates mostly fall into the same ones. Identical sets may each produce
    a row, with identical blocks.
    """
    num_shards = np.uint64(total_shingles // _SHINGLES_PER_SHARD + 1)

    def emit_postings(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch_index, sets in enumerate(_batch_shingle_sets(chunks, width)):
            yield from _build_postings(
                sets, TaskContext.get().partitionId() << 22 | batch_index, num_shards
            )

    def assign_blocks(messages: pa.Table) -> pa.Table:
        return _select_prefixes(messages, threshold_pct)

    # Sort deterministically so that a task retried after executor loss produces the same batches.
    sorted_texts = texts.select("text").sortWithinPartitions(xxhash64("text"))
    responses = (
        map_slices(sorted_texts, emit_postings, _MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_count_shared_shingles, _MESSAGE_SCHEMA)
    )
    return responses.groupBy("parcel").applyInArrow(
        assign_blocks, "set_hash long, blocks array<long>"
    )


def _set_hashes(sets: Runs) -> np.ndarray:
    return sets.totals(sets.values).view(np.int64)


def _batch_shingle_sets(chunks: Iterator[pa.RecordBatch], width: int) -> Iterator[Runs]:
    chunk_sets = (shingle_sets(chunk["text"], width) for chunk in chunks)
    for batch in batch_by_size(
        chunk_sets, lambda sets: len(sets) + len(sets.values), _SHINGLES_PER_BATCH
    ):
        sets = Runs.joined(batch)
        distinct_indices = np.unique(_set_hashes(sets), return_index=True)[1]
        yield from map(
            sets.take,
            np.array_split(
                distinct_indices, (len(distinct_indices) >> _INDEX_BITS - 1) + 1
            ),
        )


def _build_postings(sets: Runs, batch_id: int, num_shards: np.uint64) -> Iterator[dict]:
    """Yield one postings message per shard, then the batch's metadata under a negative shard id."""
    order = np.argsort(sets.values)
    hashes = sets.values[order]
    posting_lists = Runs(sets.owners.astype(np.uint16)[order], words.run_bounds(hashes))
    hashes = hashes[posting_lists.bounds[:-1]]
    is_shared = posting_lists.sizes > 1
    shard_ids = ((hashes >> np.uint64(32)) * num_shards >> np.uint64(32)).view(np.int64)
    singletons = _build_structured_array(
        _SINGLETON_POSTING_DTYPE,
        hashes[~is_shared],
        posting_lists.values[posting_lists.bounds[:-1][~is_shared]],
    )
    posting_lists = posting_lists.take(np.flatnonzero(is_shared))
    first_set_indices = np.minimum.reduceat(
        posting_lists.values, posting_lists.bounds[:-1]
    )
    group_ids = len(sets) + np.arange(len(posting_lists))
    shared = _build_structured_array(
        _SHARED_POSTING_DTYPE,
        hashes[is_shared],
        first_set_indices,
        posting_lists.sizes,
        group_ids,
    )

    bounds = words.run_bounds(shard_ids)
    shared_bounds = np.searchsorted(np.flatnonzero(is_shared), bounds)
    yield {
        "shard": shard_ids[bounds[:-1]],
        "parcel": np.full(len(bounds) - 1, batch_id),
        "head": pack_binary(singletons, bounds - shared_bounds),
        "tail": pack_binary(shared, shared_bounds),
    }
    yield {
        "shard": [-1 - batch_id],
        "parcel": [batch_id],
        "head": [
            _build_structured_array(_SET_DTYPE, _set_hashes(sets), sets.sizes).tobytes()
        ],
        "tail": [
            _build_structured_array(
                _TICKET_DTYPE, group_ids[posting_lists.owners], posting_lists.values
            ).tobytes()
        ],
    }


def _count_shared_shingles(messages: pa.Table) -> pa.Table:
    """Count shared shingles per `ticket`, grouped by frequency and first containing set."""
    if messages["shard"][0].as_py() < 0:
        return messages
    message_batch_ids = messages["parcel"].to_numpy()
    singletons = Runs(*unpack_binary(messages["head"], _SINGLETON_POSTING_DTYPE))
    shared = Runs(*unpack_binary(messages["tail"], _SHARED_POSTING_DTYPE))
    keys = np.concatenate([singletons.values["key"], shared.values["key"]]).astype(
        np.int64
    )
    packed_keys = np.sort(keys << 31 | np.arange(len(keys)))
    posting_lists = Runs(packed_keys & (2**31 - 1), words.run_bounds(packed_keys >> 31))
    counts = np.concatenate(
        [np.ones(len(singletons.values), np.int64), shared.values["holders"]]
    )
    frequencies = posting_lists.totals(counts[posting_lists.values])
    posting_lists, frequencies = (
        posting_lists.take(np.flatnonzero(frequencies > 1)),
        frequencies[frequencies > 1],
    )

    def gather_shared(*arrays: np.ndarray) -> np.ndarray:
        return np.concatenate(arrays)[posting_lists.values]

    batch_ids = message_batch_ids[gather_shared(singletons.owners, shared.owners)]
    first_set_ids = batch_ids << _INDEX_BITS | gather_shared(
        singletons.values["first"], shared.values["first"]
    )
    group_keys = {
        "parcel": batch_ids,
        "ticket": gather_shared(singletons.values["first"], shared.values["ticket"]),
        "holders": frequencies[posting_lists.owners],
        "block": np.minimum.reduceat(first_set_ids, posting_lists.bounds[:-1])[
            posting_lists.owners
        ],
    }
    grouped = pa.table(group_keys).group_by(list(group_keys), use_threads=False)
    grouped = grouped.aggregate([([], "count_all")]).sort_by("parcel")
    fields = (
        grouped[name].to_numpy() for name in ("ticket", "count_all", "holders", "block")
    )
    bounds = words.run_bounds(grouped["parcel"].to_numpy())
    return pa.table(
        {
            "shard": pa.repeat(messages["shard"][0], len(bounds) - 1),
            "parcel": grouped["parcel"].take(bounds[:-1]),
            "head": pack_binary(
                _build_structured_array(_RESPONSE_DTYPE, *fields), bounds
            ),
            "tail": pa.nulls(len(bounds) - 1, pa.binary()),
        }
    )


def _select_prefixes(messages: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the blocks of each set's prefix shingles.

    A shingle is in the prefix if it and all more frequent ones are enough to reach the threshold.
    """
    messages = messages.sort_by("shard")
    sets = unpack_binary(messages["head"][:1], _SET_DTYPE)[0]
    memberships = unpack_binary(messages["tail"][:1], _TICKET_DTYPE)[0]
    responses = unpack_binary(messages["head"][1:], _RESPONSE_DTYPE)[0]
    all_set_indices = np.arange(len(sets))
    group_ids = np.concatenate([all_set_indices, memberships["ticket"]])
    group_members = Runs(
        np.concatenate([all_set_indices, memberships["place"]]),
        words.run_bounds(group_ids),
    )
    group_members = group_members.take(responses["ticket"].astype(np.int64))
    responses = responses[group_members.owners]
    order = np.lexsort(
        (-responses["block"], -responses["holders"], group_members.values)
    )
    responses = responses[order]
    set_indices = group_members.values[order]

    cumulative_counts = np.append(0, np.cumsum(responses["shingles"], dtype=np.int64))
    suffix_sizes = (
        cumulative_counts[1:]
        - cumulative_counts[np.searchsorted(set_indices, set_indices)]
    )
    in_prefix = 100 * suffix_sizes >= threshold_pct * sets["size"][set_indices]
    set_blocks = pa.table(
        {"set_hash": sets["set_hash"][set_indices], "block": responses["block"]}
    )
    by_set = set_blocks.filter(in_prefix).group_by("set_hash", use_threads=False)
    return by_set.aggregate([("block", "distinct")]).rename_columns(
        {"block_distinct": "blocks"}
    )


def _build_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records
