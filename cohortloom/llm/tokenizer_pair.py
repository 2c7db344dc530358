"""Encode the same text with a byte-level tokenizer from the `tokenizers` library (A) and a SentencePiece model (B)."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortloom.llm.batches import to_binary_array, flatten_bytes
from cohortloom.llm.tokenizer import (
    DEFAULT_VOCABULARY,
    can_split_at_word_boundaries,
    find_word_boundaries,
)
from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
ID_BITS = 24

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Appending this protobuf field to a model disables `normalizer_spec.add_dummy_prefix`: texts already start with a space.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
# A model that leaves this string unchanged neither normalizes characters nor trims whitespace.
_NORMALIZATION_PROBE = (
    "  A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\n "
)
_TOKENIZER_B_FLAG = 1 << ID_BITS
_MAX_CACHED_SEGMENTS = 500_000
_MAX_CACHED_SEGMENT_LENGTH = 40
_SEGMENTS_PER_CALL = 2_000


class Tokens(NamedTuple):
    """Tokens for a batch of texts. Text `i` has `ids[bounds[i]:bounds[i + 1]]`; `ends` are batch-wide end byte offsets."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenizerPair:
    """Encode each text, prefixed with a space, with both tokenizers. Special-token strings are treated as plain text.

    The paths default to files in `TOKENIZER_DIR`; executors do not need copies. Texts are split into
    segments where neither tokenizer can merge the adjacent bytes, and each Python worker keeps a bounded
    cache of the token ids per segment. The result is identical to encoding the unsplit text.
    """

    def __init__(
        self, spark: SparkSession, path_a: str | None = None, path_b: str | None = None
    ) -> None:
        definition = Path(
            path_a or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        model_proto = Path(
            path_b or Path(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL)
        ).read_bytes()
        # Workers reuse broadcast values across tasks, so the tokenizers and cache stored here are reused too.
        self._worker_state = spark.sparkContext.broadcast(
            {"files": (definition, model_proto)}
        )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the tokens from A and B. A text gets no tokens if it is empty or fails to round-trip in either."""
        pair = self._loaded()
        prefixed_texts = pc.utf8_replace_slice(texts, 0, 0, " ").cast(pa.large_binary())
        encodings, is_valid = (
            pair.ids(prefixed_texts),
            pc.binary_length(texts).to_numpy() > 0,
        )
        for (ids, offsets), token_bytes in zip(encodings, pair.spellings):
            data, byte_offsets = flatten_bytes(token_bytes.take(ids))
            is_valid &= pc.equal(
                to_binary_array(data, byte_offsets[offsets]), prefixed_texts
            ).to_numpy(zero_copy_only=False)

        def build_tokens(
            ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array
        ) -> Tokens:
            counts = np.diff(offsets)
            ids = ids[np.repeat(is_valid, counts)]
            ends = np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
            return Tokens(
                ids, ends, np.concatenate([[0], np.cumsum(counts * is_valid)])
            )

        return build_tokens(*encodings[0], pair.spellings[0]), build_tokens(
            *encodings[1], pair.spellings[1]
        )

    def numerals(self) -> pa.Array:
        """Return a lookup table from each token id of either tokenizer to its decimal string, followed by a comma."""
        return self._loaded().numerals

    def _loaded(self) -> _LoadedPair:
        state = self._worker_state.value
        if "loaded" not in state:
            state["loaded"] = _LoadedPair(*state["files"])
        return state["loaded"]


class _LoadedPair:
    def __init__(self, definition: str, model_proto: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(definition)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(
            model_proto=model_proto + _NO_DUMMY_PREFIX_PROTO
        )
        self.spellings = _decode_byte_level_vocab(self._a), _decode_sentencepiece_vocab(
            self._b
        )
        if max(map(len, self.spellings)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} entries")
        preserves_text = self._b.normalize(
            _NORMALIZATION_PROBE
        ) == _NORMALIZATION_PROBE.replace(" ", _SPACE_MARKER)
        self._cuts_at_words = preserves_text and can_split_at_word_boundaries(
            json.loads(definition)
        )
        self._joinable = _build_byte_adjacency(self.spellings[1])
        self._remembered: dict[str, bytes] = {}

    @cached_property
    def numerals(self) -> pa.Array:
        return pa.array(
            [b"%d," % token_id for token_id in range(max(map(len, self.spellings)))],
            pa.large_binary(),
        )

    def ids(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per tokenizer, the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            find_word_boundaries(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        candidates = np.flatnonzero(is_boundary[:-1])
        is_boundary[candidates] = ~self._joinable[
            data[candidates - 1], data[candidates]
        ]
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        id_bytes, id_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        tagged_ids = id_bytes.view(np.int32)
        text_offsets = id_offsets[np.searchsorted(segment_offsets, offsets)] // 4
        indices_by_tokenizer = np.flatnonzero(
            tagged_ids < _TOKENIZER_B_FLAG
        ), np.flatnonzero(tagged_ids >= _TOKENIZER_B_FLAG)
        return [
            (
                tagged_ids[indices] & (_TOKENIZER_B_FLAG - 1),
                np.searchsorted(indices, text_offsets),
            )
            for indices in indices_by_tokenizer
        ]

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids from A, followed by those from B tagged with `_TOKENIZER_B_FLAG`."""
        texts = segments.view(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = list(map(self._remembered.get, texts))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _SEGMENTS_PER_CALL):
            indices = cache_misses[start : start + _SEGMENTS_PER_CALL]
            uncached_texts = texts[indices].tolist()
            encodings_a = self._a.encode_batch_fast(
                uncached_texts, add_special_tokens=False
            )
            encodings_b = self._b.encode(uncached_texts, num_threads=1)
            id_lists = pa.array(
                [
                    token_ids
                    for a, b in zip(encodings_a, encodings_b)
                    for token_ids in (a.ids, b)
                ],
                pa.large_list(pa.int32()),
            )
            offsets = id_lists.offsets.to_numpy()
            flags = np.repeat(
                np.tile(np.int32([0, _TOKENIZER_B_FLAG]), len(uncached_texts)),
                np.diff(offsets),
            )
            packed = to_binary_array(
                id_lists.values.to_numpy() | flags, offsets[::2]
            ).to_numpy(zero_copy_only=False)
            for index, text, value in zip(indices, uncached_texts, packed):
                ids[index] = value
                if (
                    len(self._remembered) < _MAX_CACHED_SEGMENTS
                    and len(text) <= _MAX_CACHED_SEGMENT_LENGTH
                ):
                    self._remembered[text] = value
        return pa.array(ids, pa.large_binary())


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    """Decode each token to bytes. The vocabulary stores printable bytes as is and the rest as characters from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {
        chr(code): bytes([byte])
        for code, byte in [*zip(printable, printable), *enumerate(non_printable, 256)]
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        [b"".join(char_to_byte.get(char, b"") for char in token) for token in tokens],
        pa.large_binary(),
    )


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> pa.Array:
    """Decode each piece to bytes, mapping space markers to spaces and byte-fallback pieces `<0xHH>` to the byte HH."""
    pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in pieces
    ]
    return pa.array(token_bytes, pa.large_binary())


def _build_byte_adjacency(token_bytes: pa.Array) -> np.ndarray:
    """Build a boolean matrix whose entry `[a, b]` is true if byte `b` directly follows byte `a` within any token."""
    data, offsets = flatten_bytes(token_bytes)
    non_initial_indices = np.setdiff1d(np.arange(len(data)), offsets)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[non_initial_indices - 1], data[non_initial_indices]] = True
    return adjacency
