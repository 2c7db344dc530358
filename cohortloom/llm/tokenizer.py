"""Encode documents as token ids, using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortloom.llm.batches import to_binary_array, flatten_bytes, translate
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 40
_SEGMENTS_PER_CALL = 2_000


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())
_VISIBLE_ASCII_MASK = _build_byte_mask(bytes(range(0x21, 0x7F)))
_PUNCTUATION_MASK = _build_byte_mask(b".,;:!?")
_WHITESPACE_MASK = _build_byte_mask(b" \n")
# ASCII letters, plus UTF-8 lead bytes that never start a whitespace character.
_WORD_START_MASK = _build_byte_mask(
    string.ascii_letters.encode() + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class DocumentEncoder:
    """Encode each text exactly as the tokenizer would without special tokens, then append `end_id`.

    `path` defaults to the byte-level vocabulary in `TOKENIZER_DIR`. Executors do not need a copy of
    the file.

    A byte-level tokenizer never merges across word boundaries, so texts are split into segments there
    and each Python worker keeps a bounded cache of the token ids per segment. Other tokenizers encode
    the texts unsplit.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> None:
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._cuts_at_words = can_split_at_word_boundaries(json.loads(definition))
        # Workers reuse broadcast values across tasks, so the tokenizer and cache stored here are reused too.
        self._worker_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            find_word_boundaries(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        text_offsets = (
            id_offsets[np.searchsorted(segment_offsets, offsets)] // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), text_offsets[1:], self.end_id
        ), text_offsets + np.arange(len(offsets))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        tokenizer, cache = self._loaded()
        texts = segments.view(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = list(map(cache.get, texts))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
            encodings = tokenizer.encode_batch_fast(
                texts[indices].tolist(), add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            packed = to_binary_array(
                id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
            ).to_numpy(zero_copy_only=False)
            for index, text, value in zip(indices, texts[indices], packed):
                ids[index] = value
                if (
                    len(cache) < _MAX_CACHED_SEGMENTS
                    and len(text) <= _MAX_CACHED_SEGMENT_LENGTH
                ):
                    cache[text] = value
        return pa.array(ids, pa.large_binary())

    def _loaded(self) -> tuple[Tokenizer, dict[str, bytes]]:
        state = self._worker_state.value
        if "tokenizer" not in state:
            # Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            state.update(tokenizer=tokenizer, remembered={})
        return state["tokenizer"], state["remembered"]


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level pre-tokenizer always splits, regardless of context."""
    is_letter, is_visible, is_punctuation, is_whitespace, is_word_start = (
        translate(data, table).view(bool)
        for table in (
            _LETTER_MASK,
            _VISIBLE_ASCII_MASK,
            _PUNCTUATION_MASK,
            _WHITESPACE_MASK,
            _WORD_START_MASK,
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & is_punctuation[1:] | is_visible[:-1] & is_whitespace[1:]
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_word_start[1:]
    return is_boundary


def can_split_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer splits only by the byte-level regex and no split can affect an added token."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
    ):
        return False
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or find_word_boundaries(
            np.frombuffer(f" {token['content']}".encode(), np.uint8)
        ).any()
        for token in definition["added_tokens"]
    )
