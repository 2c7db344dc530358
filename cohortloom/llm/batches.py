"""Utilities for processing text with NumPy and Arrow in batches of bounded byte size."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# All operators treat null text as an empty string and replace invalid UTF-8 with U+FFFD.
SANITIZED_TEXT = "make_valid_utf8(coalesce(cast(text AS string), ''))"
# Matches the seed of Spark's xxhash64, so a word hashes to the same value in SQL and in Python workers.
HASH_SEED = 42
SLICE_BYTES = 2 << 20

# Lead byte -> sequence length for the UTF-8 ranges that contain punctuation and symbols rather than letters.
_MULTIBYTE_PUNCTUATION = {0xC2: 2, 0xE2: 3}


def _build_byte_classes(punctuation_class: int) -> bytes:
    """Build a byte-to-class lookup table: 0 for whitespace, `punctuation_class` for punctuation, otherwise 1."""
    classes = dict.fromkeys(
        [*string.punctuation.encode(), *_MULTIBYTE_PUNCTUATION], punctuation_class
    )
    classes |= dict.fromkeys(string.whitespace.encode(), 0)
    return bytes(classes.get(byte, 1) for byte in range(256))


# Tokenization modes for `split_words`.
DROP_PUNCTUATION = _build_byte_classes(0)
SPLIT_ON_WHITESPACE = _build_byte_classes(1)
PUNCTUATION_AS_TOKENS = _build_byte_classes(2)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text `i` are `distinct[index[bounds[i]:bounds[i + 1]]]`.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, dropping other columns to avoid name collisions."""
    return documents.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", f"{SANITIZED_TEXT} AS text"
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to size-bounded slices of the `text` column as an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _compute_slices(texts, SLICE_BYTES)
            ]
        )

    return F.arrow_udf(apply, return_type)(F.expr(SANITIZED_TEXT))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`, not counting each slice's first row."""
    for batch in batches:
        for row_slice in _compute_slices(batch["text"], max_bytes):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Release unused memory from Arrow's pool. NumPy allocates separately, so their peaks would otherwise add up."""
    pa.default_memory_pool().release_unused()


def _compute_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of `data` between consecutive `offsets` as a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through the lookup `table`."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_words(texts: pa.Array, class_table: bytes) -> TokenizedTexts:
    """Split texts into words, defined as maximal runs of bytes with the same nonzero class."""
    data, offsets = flatten_bytes(texts)
    byte_classes = translate(data, class_table)
    for lead_byte, length in _MULTIBYTE_PUNCTUATION.items():
        byte_classes[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            class_table[lead_byte]
        )
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]] != 0)
    words = to_binary_array(data, run_offsets).take(word_runs).dictionary_encode()
    word_starts = run_offsets[word_runs]
    vocabulary = words.dictionary.view(pa.large_string())
    return TokenizedTexts(
        vocabulary,
        words.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
        word_starts,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(words)
    )


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine 64-bit columns into one unsigned hash per row using the SplitMix64 finalizer."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> 31
    return hashes


def build_ngrams(
    values: np.ndarray, offsets: np.ndarray, order: int, padding: int = 0
) -> np.ndarray:
    """Build the n-gram ending at each value.

    Row `k` holds the values lagged by `k` positions, with `padding` where the lag reaches before the start of a text.
    """
    ngrams = np.empty((order, len(values)), values.dtype)
    ngrams[0] = values
    text_starts = offsets[offsets < len(values)]
    for lag in range(1, order):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, text_starts] = padding
    return ngrams


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group: `arange(size)` for each size, concatenated."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
