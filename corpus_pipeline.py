"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last are filters that preserve the input's columns and values. Classifiers are trained on
the directory's `documents` and `labels` tables, so a document's score is independent of the other input rows.
Every stage processes texts of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm.decontamination import drop_contaminated
from cohortloom.llm.jobs import configure_text_session, packed_token_ids, read_table
from cohortloom.llm.language import drop_unidentified, fit_language_model
from cohortloom.llm.simhash import drop_near_duplicates
from cohortloom.llm.tokenizer import DocumentEncoder
from cohortloom.llm.toxicity import drop_toxic, fit_toxicity
from cohortloom.sources.scratch import RollingCheckpoint, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or have an ambiguous language, regardless of IDs or duplicates."""
    return drop_unidentified(
        docs, fit_language_model(read_table(spark, sf_dir, "documents"))
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity score >= 0.3, regardless of IDs or duplicates. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Exact duplicates are clustered the same way, and all null and empty texts form a single cluster.
    """
    configure_text_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row whose text contains a benchmark item, regardless of ID. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        shingle_words=5,
        min_containment=0.8,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, regardless of ID, into sequences of up to 2,048 tokens. Null or empty text yields one token."""
    return packed_token_ids(docs, DocumentEncoder(configure_text_session(spark)))


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet in the shared directory.

    A stage's scratch tables and the previous checkpoint are deleted as soon as the stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.pass_on(stage(spark, docs, sf_dir))
    return docs
