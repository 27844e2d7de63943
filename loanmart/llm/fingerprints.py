"""Lempel-Ziv Jaccard distance (LZJD) signatures for compression-based document similarity.

Based on Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance"
(2017).
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    try_divide,
)

from loanmart.llm import words
from loanmart.llm.batches import with_computed_columns

SIGNATURE_SIZE = 128


def with_signatures(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add a signature for each text column; `columns` maps output names to input columns.

    By default, adds `signature` for `text`. A signature is a bottom-k MinHash sketch: the `size`
    smallest 32-bit phrase hashes of the full text in ascending order, or all of them if there are
    fewer. Identical texts get identical signatures, and a null or empty text gets an empty one. No
    shuffle is required. Empty input produces an empty result.
    """
    columns = dict(columns or {"signature": "text"})

    def compute_signatures(batch: pa.StructArray) -> dict:
        texts = {name: batch.field(name).to_pylist() for name in columns}
        signature_by_text = {
            text: signature(text or "", size) for text in set().union(*texts.values())
        }
        arrow_type = pa.list_(pa.int32())
        return {
            name: pa.array(
                [signature_by_text[text] for text in texts[name]], arrow_type
            )
            for name in columns
        }

    text_struct = struct(
        *(col(text_col).alias(name) for name, text_col in columns.items())
    )
    return with_computed_columns(
        docs,
        text_struct,
        compute_signatures,
        ", ".join(f"`{name}` array<int>" for name in columns),
    )


def estimate_jaccard(
    a: Column | str, b: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from their signatures.

    The smallest hashes of the union are a uniform sample of it, and each signature contains every
    sampled hash that belongs to its set. Returns 1 if both signatures are empty.
    """
    sample = F.slice(sort_array(array_union(a, b)), 1, size)
    intersection = array_intersect(sample, array_intersect(a, b))
    return coalesce(try_divide(F.size(intersection), F.size(sample)), lit(1.0))


def format_signature(signature: Column | str) -> Column:
    """Format a signature as a comma-separated string of hashes."""
    signature = col(signature) if isinstance(signature, str) else signature
    return array_join(signature.cast("array<string>"), ",")


def parse_lz78_phrases(text: str) -> list[str]:
    """Split text into LZ78 phrases, each the shortest next substring not yet in the dictionary."""
    dictionary, phrase = {}, ""
    for char in text:
        phrase += char
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return list(dictionary)


def signature(text: str, size: int) -> np.ndarray:
    phrase_bytes = words.text_bytes(
        pa.array(parse_lz78_phrases(text), pa.large_binary())
    )
    hashes = words.hash_bytes(
        phrase_bytes.values, phrase_bytes.bounds[:-1], phrase_bytes.bounds[1:]
    )
    hashes = np.sort(words.mix64(hashes).astype(np.int32))
    return hashes[words.run_bounds(hashes)[:-1][:size]]
