"""Vectorised tokenisation of texts into 62-bit word hashes, with no per-word string allocation or function call."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.batches import flatten_bytes, hash_columns, places
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The highest set bit of every key.
KEY_FLAG = 1 << 62

# 0xFF never occurs in valid UTF-8, so it is safe to use as an end-of-text token.
_END_MARKER = pa.scalar(b" \xff ", pa.large_binary())
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token keys for all texts, and the offsets that delimit each text.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended to each.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), _END_MARKER
    )
    data, text_offsets = flatten_bytes(terminated)
    in_word = np.concatenate(
        [[False], (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))]
    )
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    lengths = ends - starts
    lowercased = np.concatenate(
        [data + (data - ord("A") < 26) * np.uint8(32), np.zeros(8, np.uint8)]
    )
    # Sliding window view: element i holds the eight bytes starting at offset i.
    windows = np.ndarray(len(data), "<u8", lowercased, strides=(1,))
    hashes = hash_columns(
        lengths, windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )

    if len(long_word_ids := np.flatnonzero(lengths > 8)):
        chunk_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, chunk_counts)
        chunk_offsets = 8 * places(chunk_counts) + 8
        chunks = windows[starts[word_ids] + chunk_offsets] & _LOW_BYTE_MASKS.take(
            lengths[word_ids] - chunk_offsets, mode="clip"
        )
        hashes[long_word_ids] += np.add.reduceat(
            hash_columns(-chunk_offsets, chunks), np.cumsum(chunk_counts) - chunk_counts
        )
    return (hashes >> 2).view(np.int64) | KEY_FLAG, np.searchsorted(
        starts, text_offsets
    )
