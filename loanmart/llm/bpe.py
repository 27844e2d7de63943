"""Byte-level BPE encoding and decoding of documents."""

import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from loanmart.llm.batches import with_computed_columns
from loanmart.llm.transducer import Decoder, Encoder, Vocabulary, compute_max_lookahead

_CHUNK_SIZE = 1 << 14


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a `tokenizers` JSON file, by default in TOKENIZER_DIR.

    Configurations that need more than plain merges and special tokens are rejected.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_bpe(config)
    token_to_id = config["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
    tokens = [b""] * (max(*token_to_id.values(), *special_ids.values()) + 1)
    for token, token_id in (token_to_id | special_ids).items():
        tokens[token_id] = (
            token.encode()
            if token in special_ids
            else bytes(map(char_to_byte.get, token))
        )
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    byte_ids = [token_to_id[char] for char in char_to_byte]
    vocabulary = Vocabulary(
        tokens, byte_ids, merges, special_ids, _build_split_pattern()
    )
    compute_max_lookahead(vocabulary)
    return vocabulary


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full `text` into an `ids` column. If `round_trip` is set, also add `decoded`.

    Special tokens that appear in the text map to their own IDs, and none are inserted. Null or
    empty text yields an empty array. Text is processed in chunks, so working memory does not grow
    with word length. Rows are encoded independently without a shuffle: duplicate rows get
    identical IDs, and empty input produces empty output.
    """
    codec = _LazyCodec(docs, vocabulary)

    def encode(texts: pa.Array) -> dict:
        encoder, decoder = codec.encoder, codec.decoder
        id_buffers = (
            b"".join(encoder.encode(_iter_chunks(text or "")))
            for text in texts.to_pylist()
        )
        ids = pa.array(
            [np.frombuffer(buffer, np.int32) for buffer in id_buffers],
            pa.list_(pa.int32()),
        )
        return (
            {"ids": ids, "decoded": _decode_batch(ids, decoder)}
            if round_trip
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_computed_columns(docs, col("text"), encode, schema)


def with_decoded_text(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, preserving special tokens.

    Null arrays are treated as empty, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _LazyCodec(encoded_df, vocabulary)

    def decode(ids: pa.Array) -> dict:
        return {"decoded": _decode_batch(ids, codec.decoder)}

    return with_computed_columns(encoded_df, col("ids"), decode, "decoded string")


class _LazyCodec:
    """Encoder and decoder built lazily per task, so the encoder's cache is freed when it ends."""

    def __init__(self, rows: DataFrame, vocabulary: Vocabulary):
        self._vocabulary = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self._vocabulary.value)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self._vocabulary.value)


def _decode_batch(ids: pa.Array, decoder: Decoder) -> pa.Array:
    end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    ids_per_doc = np.split(ids.flatten().fill_null(-1).to_numpy(), end_offsets[:-1])
    return pa.array(
        ["".join(decoder.decode(_iter_chunks(token_ids))) for token_ids in ids_per_doc],
        pa.string(),
    )


def _iter_chunks(items: Sequence) -> Iterator[Sequence]:
    return (
        items[start : start + _CHUNK_SIZE]
        for start in range(0, len(items), _CHUNK_SIZE)
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table, remapping space and unprintable bytes to U+0100 and up."""
    chars = map(chr, range(256))
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]


@lru_cache(maxsize=1)
def _build_split_pattern() -> str:
    """Build the pre-tokenization regex with the same letter and number classes as `tokenizers`.

    That library's Unicode tables can be older than those of `regex`, so it is probed to find
    which recently added characters it recognizes.
    """
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumeric = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
    recent_chars = "".join(
        char for char in alphanumeric if unicodedata.category(char) == "Cn"
    )
    unmatched = pre_tokenizers.Split(
        Regex(r"[\p{L}\p{N}]+"), "removed"
    ).pre_tokenize_str(recent_chars)
    unknown_codepoints = [ord(char) for part, _ in unmatched for char in part] or [
        0x10FFFF
    ]
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(unknown_codepoints), lambda pair: pair[1] - pair[0]
        )
    ]
    ranges = "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)
    # The leading range rejects common characters early, without scanning the full list of ranges.
    unknown_class = (
        f"[{chr(unknown_codepoints[0])}-{chr(unknown_codepoints[-1])}&&[{ranges}]]"
    )
    letter_class = rf"[\p{{L}}--{unknown_class}]"
    number_class = rf"[\p{{N}}--{unknown_class}]"
    other_class = rf"[[^\s\p{{L}}\p{{N}}]{unknown_class}]"
    return rf"(?V1) ?{letter_class}+|'s|'t|'re|'ve|'m|'ll|'d| ?{number_class}+| ?{other_class}+|\s+(?!\S)|\s+"


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    unsupported_settings += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    is_byte_bpe = model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    if (
        not is_byte_bpe
        or not pre_tokenizer.get("use_regex", True)
        or any(unsupported_settings)
    ):
        raise ValueError("only plain byte-level BPE files are supported")
