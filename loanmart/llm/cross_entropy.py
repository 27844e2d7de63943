"""Score documents by the cross-entropy difference between a target and a background model.

Based on Moore and Lewis, "Intelligent selection of language model training data" (2010).

The vocabulary and count tables grow with the corpus, so they are sharded and never collected.
Documents are tokenized in blocks, which send requests (`questions`) to shards and receive responses
(`answers`). Each block first requests ids for its distinct words from the shards that own them. It
then sends its distinct n-grams and their counts the same way, receives the corpus totals, and uses
them to score its documents. A word or n-gram therefore costs one entry per block, however often it
occurs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanmart.llm import words
from loanmart.llm.batches import batch_by_size, map_slices, pack_binary, unpack_binary
from loanmart.llm.varints import (
    pack_varints,
    pack_delta_varints,
    unpack_varints,
    unpack_delta_varints,
)
from loanmart.llm.words import Runs
from loanmart.sources.scratch import materialize, temporary_folder

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_KEY_BITS = 64
_SHORT_CODES = (1 << 14) - 1
_TOKENS_PER_BLOCK = 1 << 19
_GRAMS_PER_SHARD = 1 << 20
_LEAVE_ONE_OUT_OFFSET = np.float32([0, 1])
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ModelSettings:
    """Settings shared by the target and background n-gram models.

    The vocabulary contains every word that occurs at least `min_count` times in the target, with no
    size limit. All other words map to a single unknown token. Unigrams use add-one smoothing. Each
    higher order up to `order` is interpolated with the lower orders using `weight`
    (Jelinek-Mercer smoothing), which treats small and large corpora alike.
    """

    order: int = 2
    weight: float = 0.3
    min_count: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.order <= 3 and 0 <= self.weight < 1):
            raise ValueError("expected an order of 1 to 3 and a weight below 1")


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss`, `background_loss` and `score` for each document.

    The target model is trained on the full `text` of `target`, and the background model on that of
    `docs`. The background model uses leave-one-out counts, since every rare n-gram would otherwise
    predict itself. Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token
    is appended. Losses are in bits per token, and `score` is `target_loss - background_loss`, so
    lower scores are closer to the target.

    A null or empty text has only the end-of-text token. Duplicate rows are each counted and get the
    same score. `doc_id` is passed through and may be null. Other columns are ignored. An empty
    target produces a uniform model over the unknown and end-of-text tokens, and empty `docs`
    produces an empty result.
    """
    blocks = _encode_corpora(docs, target, settings.min_count)

    corpus_sizes, vocab_size, base = np.zeros((2, 2)), 2, _FIRST_WORD
    agg_exprs = F.sum("n_tokens"), F.sum("n_texts"), F.sum("n_known"), F.max("last_id")
    for is_target, *corpus_size, n_known, last_id in (
        blocks.groupBy("is_target").agg(*agg_exprs).collect()
    ):
        corpus_sizes[:, 0 if is_target else 1] = corpus_size
        vocab_size, base = vocab_size + n_known, max(base, last_id + 1)
    n_shards = np.uint64(settings.order * corpus_sizes[0].sum() // _GRAMS_PER_SHARD + 1)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block in _rows(batches):
            yield _build_ngram_requests(
                block, _grams(_tokens(block), settings.order, base), n_shards
            )

    def score_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _tokens(block)
        counts = _lookup_token_counts(
            _grams(tokens, settings.order, base), answers, n_shards
        )
        losses = _compute_losses(
            tokens, counts, corpus_sizes, vocab_size, settings.weight
        )
        doc_columns = {"doc_id": block["doc_ids"][0].values, "n_tokens": tokens.sizes}
        return pa.table(
            {
                **doc_columns,
                "target_loss": losses[:, 0],
                "background_loss": losses[:, 1],
            }
        )

    schema = "shard long, block long, is_target boolean, grams binary, counts binary"
    requests = map_slices(
        blocks.select("block", "is_target", "tokens"), build_requests, schema
    )
    schema = "block long, shard long, totals binary"
    responses = requests.groupBy("shard").applyInArrow(_aggregate_ngram_counts, schema)
    cogrouped = (
        blocks.where("NOT is_target")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    schema = "doc_id long, n_tokens long, target_loss double, background_loss double"
    difference = col("target_loss") - col("background_loss")
    return cogrouped.applyInArrow(score_block, schema).withColumn("score", difference)


def _encode_corpora(docs: DataFrame, target: DataFrame, min_count: int) -> DataFrame:
    """Materialize both corpora as blocks of token ids, with a boundary token after each text.

    The sum of `n_known` over all blocks is the vocabulary size.
    """
    spark = docs.sparkSession
    target_blocks = _pack_blocks(
        target.select("text", lit(None).alias("doc_id")), is_target=True
    )
    blocks = target_blocks.union(_pack_blocks(docs, is_target=False))
    with temporary_folder(spark, "words") as temp_dir, _shuffle_cleanup_enabled(spark):
        blocks.write.mode("append").parquet(temp_dir)
        blocks = spark.read.schema(blocks.schema).parquet(temp_dir)
        n_shards = (
            blocks.agg(F.sum("n_words")).first()[0] or 0
        ) // _GRAMS_PER_SHARD + 1

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            return (_build_vocab_requests(block, n_shards) for block in _rows(batches))

        def assign_ids(questions: pa.Table) -> pa.Table:
            return _assign_word_ids(questions, n_shards, min_count)

        block_vocabs = blocks.where("n_words > 0").select("block", "words", "counts")
        requests = map_slices(
            block_vocabs,
            build_requests,
            "shard long, block long, words binary, counts binary",
        )
        schema = "block long, shard long, ids binary, n_known long"
        responses = requests.groupBy("shard").applyInArrow(assign_ids, schema)
        cogrouped = (
            blocks.drop("words", "counts")
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
        )
        schema = (
            "block long, is_target boolean, n_texts long, doc_ids array<long>, "
            "n_tokens long, n_known long, last_id long, tokens binary"
        )
        return materialize(cogrouped.applyInArrow(_encode_block, schema), "blocks")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless already configured."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _pack_blocks(docs: DataFrame, is_target: bool) -> DataFrame:
    """Pack documents into dictionary-encoded blocks of bounded size, one row per block.

    `words` holds the block's sorted distinct word hashes, and `counts` their contribution to the
    target counts. A token's code is its index in a list of the boundary token, then the `common`
    words, then all words.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenized = (
            (batch["doc_id"].to_pylist(), words.hash_whitespace_tokens(batch["text"]))
            for batch in batches
        )
        blocks = batch_by_size(
            tokenized,
            lambda chunk: len(chunk[0]) + chunk[1].bounds[-1],
            _TOKENS_PER_BLOCK,
        )
        for block_index, chunks in enumerate(blocks):
            doc_ids = [
                doc_id for chunk_doc_ids, _ in chunks for doc_id in chunk_doc_ids
            ]
            token_hashes = Runs.joined(chunk_hashes for _, chunk_hashes in chunks)
            inverse, unique_hashes = pd.factorize(token_hashes.values, sort=True)
            counts = np.bincount(inverse)
            most_common = np.argsort(-counts, kind="stable")[:_SHORT_CODES]
            codes = np.arange(len(unique_hashes)) + len(most_common) + 1
            codes[most_common] = np.arange(len(most_common)) + 1
            yield {
                "block": [
                    TaskContext.get().partitionId() << 32 | block_index << 1 | is_target
                ],
                "n_texts": [len(doc_ids)],
                "n_words": [len(unique_hashes)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "words": pack_binary(unique_hashes, [0, len(unique_hashes)]),
                "counts": pack_varints(counts * is_target),
                "common": pack_varints(most_common),
                "codes": pack_varints(
                    np.insert(codes[inverse], token_hashes.bounds[1:], 0)
                ),
            }

    schema = (
        "block long, n_texts long, n_words long, doc_ids array<long>, "
        "words binary, counts binary, common binary, codes binary"
    )
    blocks = map_slices(
        docs.select(col("doc_id").cast("long"), "text"), pack_partition, schema
    )
    return blocks.withColumn("is_target", lit(is_target))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _build_vocab_requests(block: pa.RecordBatch, n_shards: int) -> dict:
    hashes = unpack_binary(block["words"], np.uint64)[0]
    # Range-partition the hashes so that the responses line up with the block's sorted words.
    shard_ids = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    bounds = words.run_bounds(shard_ids)
    return {
        "shard": shard_ids[bounds[:-1]].astype(np.int64),
        "block": pa.repeat(block["block"][0], len(bounds) - 1),
        "words": pack_binary(hashes, bounds),
        "counts": pack_varints(unpack_varints(block["counts"]).values, bounds),
    }


def _assign_word_ids(questions: pa.Table, n_shards: int, min_count: int) -> pa.Table:
    """Assign ids to one shard of the vocabulary and return the ids each block requested.

    Ids are interleaved across shards and assigned by descending frequency within each shard. The
    assignment does not depend on request order, so task retries are deterministic.
    """
    hashes, bounds = unpack_binary(questions["words"], np.uint64)
    inverse, unique_hashes = pd.factorize(hashes, sort=True)
    counts = np.bincount(inverse, unpack_varints(questions["counts"]).values)
    vocab_indices = np.flatnonzero(counts >= max(min_count, 1))
    id_offsets = (
        np.arange(len(vocab_indices)) * n_shards + questions["shard"][0].as_py()
    )
    ids = np.full(len(unique_hashes), _UNKNOWN, np.int64)
    ids[vocab_indices[np.argsort(-counts[vocab_indices], kind="stable")]] = (
        _FIRST_WORD + id_offsets
    )
    block_ids = questions["block"].to_numpy()
    n_known = pa.array(
        np.where(block_ids == block_ids.min(), len(vocab_indices), 0), pa.int64()
    )
    responses = questions.select(["block", "shard"])
    responses = responses.append_column("ids", pack_varints(ids[inverse], bounds))
    return responses.append_column("n_known", n_known)


def _encode_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    ids = unpack_varints(answers.sort_by("shard")["ids"]).values
    most_common, codes = (
        unpack_varints(block[name]).values for name in ("common", "codes")
    )
    tokens = np.concatenate([np.uint64([_BOUNDARY]), ids[most_common], ids])[codes]
    return pa.table(
        {
            **{
                name: block[name]
                for name in ("block", "is_target", "n_texts", "doc_ids")
            },
            "n_tokens": [len(tokens)],
            "n_known": [sum(answers["n_known"].to_pylist())],
            "last_id": [int(tokens.max())],
            "tokens": pack_varints(tokens),
        }
    )


def _tokens(block: pa.Table | pa.RecordBatch) -> Runs:
    tokens = unpack_varints(block["tokens"]).values
    return Runs(tokens, np.append(0, np.flatnonzero(tokens == _BOUNDARY) + 1))


def _grams(tokens: Runs, order: int, base: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token, for every order.

    A key packs the token ids as digits in `base` if they fit, and hashes them otherwise.
    """
    grams = [tokens.values]
    positions = words.indices_within_runs(tokens.sizes)
    for lag in range(1, order):
        lagged = np.where(
            positions < lag, np.uint64(_BOUNDARY), np.roll(tokens.values, lag)
        )
        if base ** (lag + 1) <= 1 << _KEY_BITS:
            grams.append(lagged * np.uint64(base**lag) + grams[-1])
        else:
            grams.append(lagged + words.mix64(grams[-1]))
    return np.stack(grams)


def _order_by_shard(
    unique_grams: np.ndarray, n_shards: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a block's n-grams by shard, and the sorted shard ids."""
    shard_ids = (words.mix64(unique_grams) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids[sort_indices]


def _build_ngram_requests(
    block: pa.RecordBatch, grams: np.ndarray, n_shards: np.uint64
) -> dict:
    unique_grams, counts = np.unique(grams, return_counts=True)
    sort_indices, shard_ids = _order_by_shard(unique_grams, n_shards)
    bounds = words.run_bounds(shard_ids)
    return {
        "shard": shard_ids[bounds[:-1]].astype(np.int64),
        "block": pa.repeat(block["block"][0], len(bounds) - 1),
        "is_target": pa.repeat(block["is_target"][0], len(bounds) - 1),
        "grams": pack_delta_varints(unique_grams[sort_indices], bounds),
        "counts": pack_varints(counts[sort_indices], bounds),
    }


def _aggregate_ngram_counts(questions: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts per model and return those each background block requested."""
    grams = unpack_delta_varints(questions["grams"])
    inverse, unique_grams = pd.factorize(grams.values)
    is_background = ~questions["is_target"].to_numpy()
    flat_indices = 2 * inverse + np.repeat(is_background, grams.sizes)
    totals = np.bincount(
        flat_indices, unpack_varints(questions["counts"]).values, 2 * len(unique_grams)
    )
    totals = pack_varints(totals.reshape(-1, 2)[inverse].ravel(), 2 * grams.bounds)
    responses = questions.select(["block", "shard"]).append_column("totals", totals)
    return responses.filter(is_background)


def _lookup_token_counts(
    grams: np.ndarray, answers: pa.Table, n_shards: np.uint64
) -> np.ndarray:
    """Return n-gram counts from the shard responses, indexed by order, token and model."""
    inverse, unique_grams = pd.factorize(grams.ravel(), sort=True)
    received = unpack_varints(answers.sort_by("shard")["totals"]).values.reshape(-1, 2)
    totals = np.empty(received.shape, np.float32)
    totals[_order_by_shard(unique_grams, n_shards)[0]] = received
    return totals.take(inverse.reshape(grams.shape), axis=0)


def _compute_losses(
    tokens: Runs,
    counts: np.ndarray,
    corpus_sizes: np.ndarray,
    vocab_size: int,
    weight: float,
) -> np.ndarray:
    """Return each text's mean loss per model; `corpus_sizes` holds their token and text counts."""
    counts = counts - _LEAVE_ONE_OUT_OFFSET
    corpus_sizes = corpus_sizes - _LEAVE_ONE_OUT_OFFSET
    probs = (counts[0] + 1.0) / (corpus_sizes[0] + vocab_size)
    for lower_order_counts, ngram_counts in zip(counts, counts[1:], strict=False):
        # An n-gram's context is the (n-1)-gram ending at the previous token, or the start of text.
        context_counts = np.roll(lower_order_counts, 1, axis=0)
        context_counts[tokens.bounds[:-1]] = corpus_sizes[1]
        interpolated = (
            weight * ngram_counts / np.maximum(context_counts, 1) + (1 - weight) * probs
        )
        probs = np.where(context_counts > 0, interpolated, probs)
    return tokens.totals(-np.log2(probs)) / tokens.sizes[:, None]
