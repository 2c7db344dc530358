from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from cohortloom.llm.packing import assemble_sequences
from cohortloom.sources.scratch import materialize, new_scratch_folder, scratch_scope
from tests.helpers import sort_rows, local, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS


def test_each_stage_drops_its_target_rows(spark, corpus_dir, documents):
    labelled = pd.read_parquet(f"{corpus_dir}/documents.parquet").merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    benchmark_items = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").text.tolist()
    english = labelled.query(
        "lang == 'en' and quality == 1 and 2000 < n_chars < 4000"
    ).sort_values("doc_id")
    clean = [
        text
        for text in english.query("toxic == 0").text.unique()
        if not any(item in text for item in benchmark_items)
    ]
    toxic = "\n".join(english.query("toxic == 1").text[:3])
    rows = [
        (100, clean[0]),
        (101, clean[1]),
        (101, clean[1]),
        (102, "1 2 3"),
        (103, toxic),
    ]
    rows += [
        (104, clean[0].upper()),
        (105, f"{clean[2]} {benchmark_items[2]}"),
        (106, None),
        (None, clean[3]),
    ]

    docs_df, ids_by_stage = documents(*rows), []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.columns == columns
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert ids_by_stage == [
        [None, 100, 101, 101, 103, 104, 105],
        [None, 100, 101, 101, 104, 105],
        [None, 100, 101, 105],
        [None, 100, 101],
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert collect_sorted_rows(packed_df.where("piece = 0"), "doc_id") == [
        (None,),
        (100,),
        (101,),
    ]


def test_each_stage_retains_expected_edge_case_rows(spark, corpus_dir, documents):
    labelled = pd.read_parquet(f"{corpus_dir}/documents.parquet").merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    benchmark_items = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").text.tolist()
    english = labelled.query(
        "lang == 'en' and quality == 1 and toxic == 0 and n_chars > 2000"
    ).text.unique()
    first, second, third, *rest = (
        text for text in english if not any(item in text for item in benchmark_items)
    )
    blank_rows = [(1, None), (2, ""), (3, " \t\r\n"), (None, None)]
    distinct_rows = [(6, "\n".join(rest * 5)), (8, first), (8, second), (None, third)]
    rows = [*blank_rows, *distinct_rows, (8, first)]
    expected_by_stage = [
        [*distinct_rows, (8, first)],
        rows,
        [(1, None), *distinct_rows],
        rows,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        assert collect_sorted_rows(
            stage(spark, documents(*rows), corpus_dir), "doc_id", "text"
        ) == sort_rows(expected)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, documents(*rows), corpus_dir)
    assert collect_sorted_rows(packed_df.where("piece = 0"), "doc_id") == sort_rows(
        row[:1] for row in rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_and_empty_input(
    spark, sample_dir, documents, rows
):
    for _, stage in corpus_pipeline.STAGES:
        output_ids = collect_sorted_rows(
            stage(spark, documents(*rows), str(sample_dir / "sf0.001")), "doc_id"
        )
        assert set(output_ids) <= {row[:1] for row in rows}


def test_run_stores_token_ids_of_most_clean_documents_without_duplicates(
    spark, corpus_dir, tokenizer
):
    with scratch_scope(spark):
        packed_df = corpus_pipeline.run(spark, corpus_dir)
        pieces = packed_df.toArrow().to_pandas()
        sequences = dict(
            collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
        )
        scratch_files = local(new_scratch_folder(spark, "any")).parent.rglob(
            "*.parquet"
        )
        assert set(scratch_files) == set(map(local, packed_df.inputFiles()))
    docs = pd.read_parquet(f"{corpus_dir}/documents.parquet")
    docs["kept"] = docs.doc_id.isin(pieces.doc_id)
    assert not docs[docs.kept].text.duplicated().any()
    retention_rates = (
        docs.merge(pd.read_parquet(f"{corpus_dir}/labels.parquet"))
        .groupby("toxic")
        .kept.mean()
    )
    assert retention_rates[0] > 0.8 and retention_rates[1] < 0.1

    tokens_by_doc = defaultdict(list)
    for piece in pieces.sort_values("piece").itertuples():
        tokens_by_doc[piece.doc_id].extend(
            np.frombuffer(
                sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
            )
        )
    for row in docs[docs.kept].itertuples():
        assert tokens_by_doc[row.doc_id] == [
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            0,
        ]
