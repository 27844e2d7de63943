"""Streaming byte-level BPE encoder and decoder, with memory use independent of text length.

The lookahead argument follows Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import codecs
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from loanmart.llm.batches import unpack_binary

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32
# How far the split pattern can look past the end of a piece, as in "'ll", plus a safety margin.
_PATTERN_LOOKAHEAD = 4


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and the merges as (left, right, result) ids in rank order."""

    tokens: Sequence[bytes]
    byte_ids: Sequence[int]
    merges: Sequence[tuple[int, int, int]]
    special_ids: dict[str, int]
    split_pattern: str


def compute_max_lookahead(vocabulary: Vocabulary) -> int:
    """Return the maximum number of trailing bytes whose tokens can change when text is appended.

    Apply the merges in rank order to a text and to an extension of it. The results agree up to a
    boundary, initially the end of the shorter text. The boundary only moves when a merge consumes
    the token on its left, and then by that token's length. `max_shift` tracks how far back it can
    be with a given token on its right. This requires each merge's inputs to be fully built before
    that merge is applied, which holds for any trained merge list.
    """
    max_shift = dict.fromkeys(vocabulary.byte_ids, 0)
    used_ids = set()
    for left, right, result in vocabulary.merges:
        if left not in max_shift or right not in max_shift or result in used_ids:
            raise ValueError("a merge comes before the merges that make its parts")
        used_ids.update((left, right))
        max_shift[left] = max(
            max_shift[left], len(vocabulary.tokens[left]) + max_shift[right]
        )
        max_shift[result] = max(max_shift.get(result, 0), max_shift[left])
    return max(max_shift.values())


class Encoder:
    """Encodes a stream of text chunks, emitting each token id once later input cannot change it."""

    def __init__(self, vocabulary: Vocabulary):
        self.lookahead = compute_max_lookahead(vocabulary)
        self._vocabulary = vocabulary
        self._stride = max(map(len, vocabulary.tokens))
        self._results = [result for _, _, result in vocabulary.merges]
        self._ranks = [{} for _ in range(len(vocabulary.tokens) + 1)]
        for rank, (left, right, _) in enumerate(vocabulary.merges):
            self._ranks[left][right] = rank
        self._split = regex.compile(vocabulary.split_pattern).findall
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._horizon = _PATTERN_LOOKAHEAD + max(map(len, special_tokens), default=0)
        self._cache = _PieceCache(self)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed 32-bit ids. The state is the pending text, minus its first `emitted_bytes`."""
        pending, emitted_bytes = "", 0
        for chunk in chunks:
            if pending:
                ids, pending, emitted_bytes = self._stable_part(pending, emitted_bytes)
                yield ids
            pending += chunk
        yield self._ids(self._pieces(pending), emitted_bytes)

    def piece_ids(self, piece: str) -> bytes:
        special_id = self._vocabulary.special_ids.get(piece)
        return _pack_ids(
            self._merge(piece.encode()) if special_id is None else [special_id]
        )

    def _stable_part(self, text: str, emitted_bytes: int) -> tuple[bytes, str, int]:
        pieces, unstable_pieces = self._pieces(text), []
        while pieces and sum(map(len, unstable_pieces)) < self._horizon:
            unstable_pieces.insert(0, pieces.pop())
        ids = self._ids(pieces, emitted_bytes)
        pending = "".join(unstable_pieces)
        emitted_bytes = 0 if pieces else emitted_bytes
        if unstable_pieces[0] in self._vocabulary.special_ids:
            return ids, pending, emitted_bytes
        # The first unstable piece may be unbounded, but its tokens outside the lookahead are final.
        prefix = pending[: -self._horizon].encode()
        stable_tokens = []
        for token in (
            self._merge(prefix[emitted_bytes:]) if len(prefix) > self.lookahead else ()
        ):
            end = emitted_bytes + len(self._vocabulary.tokens[token])
            if end > len(prefix) - max(self.lookahead, 4 * _PATTERN_LOOKAHEAD):
                break
            stable_tokens.append(token)
            emitted_bytes = end
        emitted_text = prefix[:emitted_bytes].decode(errors="ignore")
        return (
            ids + _pack_ids(stable_tokens),
            pending[len(emitted_text) :],
            emitted_bytes - len(emitted_text.encode()),
        )

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize a text by splitting it at boundaries that no token can span."""
        pieces = []
        for index, segment in enumerate(self._special.split(text)):
            pieces += [segment] if index % 2 else self._split(segment, concurrent=False)
        return pieces

    def _ids(self, pieces: list[str], emitted_bytes: int) -> bytes:
        if emitted_bytes and pieces:
            return _pack_ids(
                self._merge(pieces[0].encode()[emitted_bytes:])
            ) + self._ids(pieces[1:], 0)
        return b"".join(map(self._cache.__getitem__, pieces))

    def _merge(self, piece: bytes) -> list[int]:
        """Apply merges over a sliding window, keeping the tokens that end before the lookahead."""
        window_size = self.lookahead + self._stride
        tokens = []
        start = 0
        while len(piece) - start > window_size:
            stable_end = start + self._stride
            for token in self._merge_window(piece[start : start + window_size]):
                if start + len(self._vocabulary.tokens[token]) > stable_end:
                    break
                tokens.append(token)
                start += len(self._vocabulary.tokens[token])
        return tokens + self._merge_window(piece[start:])

    def _merge_window(self, window: bytes) -> list[int]:
        """Apply the merges by rank, leftmost first. The -1 sentinels at both ends never merge."""
        pair_ranks = self._ranks
        results = self._results
        no_merge_rank = len(self._results)
        tokens = [-1, *map(self._vocabulary.byte_ids.__getitem__, window), -1]
        ranks = [
            pair_ranks[left].get(right, no_merge_rank)
            for left, right in pairwise(tokens)
        ]
        while (rank := min(ranks)) < no_merge_rank:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            tokens[index] = merged = results[rank]
            ranks[index - 1] = pair_ranks[tokens[index - 1]].get(merged, no_merge_rank)
            ranks[index] = pair_ranks[merged].get(tokens[index + 1], no_merge_rank)
        return tokens[1:-1]


class Decoder:
    """Decodes a stream of id chunks to text, buffering only the bytes of an incomplete character."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield decoded text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        pending = b""
        for ids in chunks:
            valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
            pending += unpack_binary(self._tokens.take(valid_ids), np.uint8)[
                0
            ].tobytes()
            text, consumed = codecs.utf_8_decode(pending, "replace", False)
            pending = pending[consumed:]
            yield text
        yield pending.decode(errors="replace")


class _PieceCache(dict):
    """Cache of token ids for recently seen short pieces, cleared when full."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self._encoder.piece_ids(piece)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
