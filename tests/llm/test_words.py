import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmart.llm import words
from loanmart.llm.batches import (
    MAX_SLICE_BYTES,
    pack_binary,
    split_batch,
    unpack_binary,
)
from tests.llm.corpora import split_words

PARTS = st.sampled_from([*"aAbÉé \n\t\x00\xa0", "abcdefgh", "hgfedcba"])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.lists(PARTS, max_size=25).map("".join), max_size=8))
def test_hashes_match_if_and_only_if_tokens_match(texts):
    hashes = words.hash_whitespace_tokens(
        pa.array(["cut off", *texts], pa.string())[1:]
    )
    expected_tokens = [split_words(text, lower=True) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, expected_tokens))
    flat_tokens = [token for tokens in expected_tokens for token in tokens]
    token_hash_pairs = set(zip(flat_tokens, hashes.values, strict=True))
    assert len(token_hash_pairs) == len(set(flat_tokens)) == len(set(hashes.values))


def test_split_batch_respects_byte_limit_except_for_single_oversized_text():
    texts = ["x" * size for size in [1000] * 2000 + [3 * MAX_SLICE_BYTES, 5]]
    chunks = list(split_batch(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= MAX_SLICE_BYTES or len(chunk) == 1 for chunk in chunks)


def test_binary_packing_round_trips_after_slicing():
    values, offsets = unpack_binary(
        pack_binary(np.arange(5), [0, 2, 2, 5])[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])
