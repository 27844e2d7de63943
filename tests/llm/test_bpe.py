import hashlib
import os
import random
from itertools import accumulate, islice, repeat
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanmart.llm.bpe import load_vocabulary, with_decoded_text, with_token_ids
from loanmart.llm.queries import token_digests
from loanmart.llm.transducer import Decoder, Encoder, Vocabulary, compute_max_lookahead
from loanmart.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab1 \n\t'.=é漢😀 ",
    "'ll",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def split_into_chunks(items, chunk_size):
    return [
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    ]


def encode_in_chunks(encoder, text, chunk_size):
    return np.frombuffer(
        b"".join(encoder.encode(split_into_chunks(text, chunk_size))), np.int32
    ).tolist()


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60),
    st.integers(1, 30),
)
def test_encoding_matches_reference_for_any_chunk_size(
    encoder, library, fragments, chunk_size
):
    assert (
        encode_in_chunks(encoder, "".join(fragments), chunk_size)
        == library.encode("".join(fragments)).ids
    )


@pytest.mark.parametrize(
    "letters", ["a", "theing", "01", " ", " \n", "-=", "'.", "é漢", "😀!", "ÃÂ"]
)
def test_encodes_pretokens_much_longer_than_lookahead(encoder, library, letters):
    long_run = "".join(
        random.Random(9).choices(letters, k=4 * encoder.lookahead + 2000)
    )
    text = f"x {long_run}'s<|endoftext|>{long_run} y"
    for chunk_size in (97, 1000):
        assert encode_in_chunks(encoder, text, chunk_size) == library.encode(text).ids


def test_pretokenization_matches_reference_across_unicode_blocks(encoder, library):
    text = "".join(
        f"a{chr(code_point)}'s1"
        for code_point in range(0, 0x40000, 13)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encode_in_chunks(encoder, text, 5000) == library.encode(text).ids


def test_encodes_unbounded_word_with_bounded_lag(encoder, vocabulary):
    id_chunks = (
        np.frombuffer(ids, np.int32) for ids in encoder.encode(repeat("abc" * 100))
    )
    cumulative_bytes = accumulate(
        sum(len(vocabulary.tokens[token_id]) for token_id in ids) for ids in id_chunks
    )
    lags = [
        300 * (step + 1) - total
        for step, total in enumerate(islice(cumulative_bytes, 100))
    ]
    assert max(lags) < encoder.lookahead + 100


def test_max_lookahead_covers_chained_merges():
    # Merges are ranked "yz", "xy", ..., "ab", so the last letter determines how the first is merged.
    letters = range(ord("y"), ord("a") - 1, -1)
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([letter, letter + 1]) for letter in letters
    ]
    merges = [(letter, letter + 1, 256 + rank) for rank, letter in enumerate(letters)]
    assert compute_max_lookahead(Vocabulary(tokens, range(256), merges, {}, ".+")) == 25
    with pytest.raises(ValueError, match="before the merges"):
        compute_max_lookahead(
            Vocabulary(tokens, range(256), [(256, 97, 257), *merges], {}, ".+")
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=40),
    st.integers(1, 5),
)
def test_decoding_matches_reference_for_arbitrary_ids(
    vocabulary, library, ids, chunk_size
):
    decoded = Decoder(vocabulary).decode(
        split_into_chunks(np.array(ids, np.int32), chunk_size)
    )
    assert "".join(decoded) == library.decode(ids, skip_special_tokens=False)


def test_edge_case_and_duplicate_texts_round_trip(spark, vocabulary, library):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a<|endoftext|> b"]
        ),
        "ids",
        "decoded",
    )
    rows = with_decoded_text(with_token_ids(docs_df, vocabulary), vocabulary).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        text = row.text or ""
        assert (row.ids, row.decoded, row.computed) == (
            library.encode(text).ids,
            text,
            "clash",
        )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark, [(None,), ([],), ([64, None, -1, 99_999, 65],)], "ids array<int>"
    )
    assert sorted(
        row.decoded for row in with_decoded_text(ids_df, vocabulary).collect()
    ) == ["", "", "ab"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert with_token_ids(make_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_token_digests_match_reference(spark, small_tables, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        token_digests(spark, small_tables).collect(),
        [build_expected_row(*row) for row in rows],
    )
