"""Vectorized tokenization and hashing for batches of texts, with no per-word Python loop."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanmart.llm.batches import unpack_binary

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Runs:
    """A ragged array with one run per text: text `i` has `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Runs":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def joined(cls, chunks: Iterable["Runs"]) -> "Runs":
        """Concatenate one or more chunks, keeping only one input chunk in memory at a time."""
        buffer, sizes = bytearray(), []
        for chunk in chunks:
            buffer += chunk.values.tobytes()
            sizes.append(chunk.sizes)
        values = np.frombuffer(buffer, chunk.values.dtype).reshape(
            -1, *chunk.values.shape[1:]
        )
        return cls.of_sizes(values, np.concatenate(sizes))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "Runs":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        value_indices = np.repeat(self.bounds[indices], sizes) + indices_within_runs(
            sizes
        )
        return Runs.of_sizes(self.values[value_indices], sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each text."""
        non_empty = self.sizes > 0
        sums = np.add.reduceat(weights, self.bounds[:-1][non_empty])
        totals = np.zeros((len(self), *sums.shape[1:]), sums.dtype)
        totals[non_empty] = sums
        return totals


@dataclass(frozen=True)
class Spans(Runs):
    """Hashes of text spans, with their byte offsets in the batch."""

    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> Runs:
    """View texts as UTF-8 bytes, treating nulls as empty."""
    return Runs(*unpack_binary(texts, np.uint8))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | between(data, "\t", "\r")


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def hash_whitespace_tokens(texts: pa.Array) -> Spans:
    """Split on ASCII whitespace and hash each token, lowercasing ASCII letters only."""
    text_buffer = text_bytes(texts)
    lowercased = text_buffer.values | (
        between(text_buffer.values, "A", "Z").view(np.uint8) * np.uint8(0x20)
    )
    return hash_spans(Runs(lowercased, text_buffer.bounds), ~is_space(lowercased))


def hash_alphanumeric_tokens(texts: pa.Array) -> tuple[Runs, Spans]:
    """Return the normalized text bytes and the hashes of their lowercased alphanumeric tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    text_buffer = text_bytes(normalized)
    token_mask = (
        between(text_buffer.values, "a", "z")
        | between(text_buffer.values, "0", "9")
        | (text_buffer.values > 0x7F)
    )
    return text_buffer, hash_spans(text_buffer, token_mask)


def hash_spans(text_buffer: Runs, token_mask: np.ndarray) -> Spans:
    """Hash each maximal span of bytes selected by `token_mask`, without crossing text boundaries."""
    is_continuation = np.zeros(len(token_mask) + 1, bool)
    is_continuation[1:-1] = token_mask[:-1] & token_mask[1:]
    is_continuation[text_buffer.bounds] = False
    starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(token_mask & ~is_continuation[1:]) + 1
    hashes = hash_bytes(text_buffer.values, starts, ends)
    return Spans(hashes, np.searchsorted(starts, text_buffer.bounds), starts, ends)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `data[start:end]`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        extra_lane_counts = (lengths[long_indices] - 1) // 8
        offsets = 8 * (indices_within_runs(extra_lane_counts) + 1)
        remaining_bytes = np.repeat(lengths[long_indices], extra_lane_counts) - offsets
        lanes = (
            uint64_view[np.repeat(starts[long_indices], extra_lane_counts) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        lanes = mix64(lanes + offsets.view(np.uint64) * _HASH_MULTIPLIER)
        hashes[long_indices] += np.add.reduceat(
            lanes, np.cumsum(extra_lane_counts) - extra_lane_counts
        )
    return hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER


def hash_ngrams(words: Runs, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of `width` words within a text."""
    count = max(len(words.values) - width + 1, 0)
    hashes = words.values[:count]
    for offset in range(1, width):
        hashes = mix64(hashes) + words.values[offset : offset + count]
    text_indices = words.owners
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[width - 1 : width - 1 + count]
    )
    return hashes[starts], starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def indices_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of consecutive rows that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)
