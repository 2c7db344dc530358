from __future__ import annotations

import io
import math
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.llm import jobs
from cohortloom.llm.elias_fano import EliasFano
from cohortloom.llm.token_files import TokenShard, read_token_files, write_token_files
from cohortloom.llm.tokenizer import DocumentEncoder
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS

# Text fragments that exercise edge cases in a byte-level tokenizer's split pattern.
EDGE_CASE_FRAGMENTS = [
    *"aZé東🙂'.,!?-1 \n\t\r  　\u0085\x1c",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def encode_texts(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_splitting_at_word_boundaries_preserves_token_ids(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


def test_other_tokenizer_types_encode_texts_without_splitting(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Some  Words, and more."
    expected = [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        7,
    ]
    assert encode_texts(DocumentEncoder(spark, path, end_id=7), [text, ""]) == [
        expected,
        [7],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1, max_size=900
    ).map(sorted)
)
def test_elias_fano_round_trips_sorted_integers(values):
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert encoded[-1] == values[-1]


def test_elias_fano_encodes_offsets_in_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    encoded = EliasFano.encode(offsets)
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()
    assert 8 * len(encoded.to_bytes()) / len(offsets) < math.log2(1000) + 2.3
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


def expected_documents(tokenizer, rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (doc_id, offset, len(tokens), tokens.tobytes())
        for (doc_id, _), offset, tokens in zip(sorted_rows, offsets, token_ids)
    ]


def test_sample_corpus_round_trips_through_token_files(
    spark, corpus_dir, tokenizer, tmp_path
):
    rows = collect_sorted_rows(
        pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_documents(tokenizer, rows)
    ]
    assert (
        collect_sorted_rows(
            jobs.stored_token_ids(spark, corpus_dir, str(tmp_path / "my tokens"))
        )
        == expected
    )


def test_edge_case_rows_are_stored_in_order_across_shards(
    spark, documents, encoder, tokenizer, configured, tmp_path
):
    output_dir = tmp_path / "tokens"
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with configured(spark_conf):
        write_token_files(
            documents(*EDGE_CASE_ROWS), encoder, str(output_dir), shard_tokens=50
        )
    # Simulate a partially written shard left by a lost executor.
    (output_dir / "shard-unfinished.ids").write_bytes(b"half")
    expected = expected_documents(tokenizer, EDGE_CASE_ROWS)
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == sort_rows(
        expected
    )

    shards = (
        pq.read_table(output_dir / "manifest")
        .sort_by("first_token")["shard"]
        .to_pylist()
    )
    token_stream = np.concatenate(
        [np.fromfile(output_dir / f"{shard}.ids", "<u2") for shard in shards]
    )
    assert len(shards) > 4 and token_stream.astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )
    last_shard = TokenShard(f"file:{output_dir}/{shards[-1]}")
    assert last_shard.document(2**63 - 1).tobytes() == expected[-1][3]
    with pytest.raises(KeyError):
        last_shard.document(9)


def test_shard_supports_32_bit_token_ids_and_extreme_doc_ids(
    spark, documents, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents((2**63 - 1, None), (-(2**63), "")),
        DocumentEncoder(spark, end_id=70_000),
        output_dir,
    )
    eos_bytes = (70_000).to_bytes(4, "little")
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == [
        (-(2**63), 0, 1, eos_bytes),
        (2**63 - 1, 1, 1, eos_bytes),
    ]


def test_empty_input_writes_no_shards_and_existing_directory_is_rejected(
    spark, documents, encoder, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(), encoder, output_dir)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(), encoder, output_dir)
