"""Varint encoding for runs of uint64 values: seven bits per byte, so small values stay compact."""

import numpy as np
import pyarrow as pa

from loanmart.llm.batches import pack_binary, unpack_binary
from loanmart.llm.words import Runs

_MIN_VALUE_BY_LENGTH = np.array(
    [0, *(1 << bits for bits in range(7, 64, 7))], np.uint64
)


def pack_varints(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Encode each run as one binary value; without `bounds`, all values form a single run."""
    values = values.astype(np.uint64, copy=False)
    byte_offsets = np.append(
        0, np.cumsum(np.searchsorted(_MIN_VALUE_BY_LENGTH, values, "right"))
    )
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[1:] - 1
    continuation_bit = 0
    while len(values):
        encoded[positions] = values.astype(np.uint8) & 0x7F | continuation_bit
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> np.uint64(7)
        positions = positions[remaining] - 1
        continuation_bit = 0x80
    return pack_binary(encoded, byte_offsets[[0, -1] if bounds is None else bounds])


def unpack_varints(packed: pa.Array | pa.ChunkedArray) -> Runs:
    if not len(packed):
        return Runs(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    encoded, bounds = unpack_binary(packed, np.uint8)
    last_byte_indices = np.flatnonzero(encoded < 0x80)
    sizes = np.diff(last_byte_indices, prepend=-1)
    values = encoded[last_byte_indices].astype(np.uint64)
    for offset in range(1, sizes.max(initial=1)):
        remaining = np.flatnonzero(sizes > offset)
        high_bits = (encoded[last_byte_indices[remaining] - offset] & 0x7F).astype(
            np.uint64
        )
        values[remaining] |= high_bits << np.uint64(7 * offset)
    return Runs(values, np.searchsorted(last_byte_indices, bounds))


def pack_delta_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode runs as varints. Each run must be sorted and non-empty."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[bounds[:-1]] = values[bounds[:-1]]
    return pack_varints(deltas, bounds)


def unpack_delta_varints(packed: pa.Array | pa.ChunkedArray) -> Runs:
    deltas = unpack_varints(packed)
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas.values))
    return Runs(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.bounds[:-1]], deltas.sizes),
        deltas.bounds,
    )
