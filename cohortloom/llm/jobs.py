"""Jobs that run each operator on its full input table. Each job takes a SparkSession and the data directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text),
each stored as `<table>.parquet`.

Jobs that train a model hold out a fixed fraction of the documents for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.alignment import align_tokenizers
from cohortloom.llm.decontamination import flag_contamination
from cohortloom.llm.katz import fit_katz
from cohortloom.llm.language import fit_language_model, identify_languages
from cohortloom.llm.multi_index import build_index, search
from cohortloom.llm.packing import chunk_documents, pack
from cohortloom.llm.quality import fit_quality, score_quality
from cohortloom.llm.quotations import format_chats, thread_messages
from cohortloom.llm.simhash import find_near_duplicate_groups
from cohortloom.llm.token_files import read_token_files, write_token_files
from cohortloom.llm.tokenizer import DocumentEncoder
from cohortloom.llm.tokenizer_pair import TokenizerPair
from cohortloom.llm.toxicity import fit_toxicity, score_toxicity
from cohortloom.llm.warc import base32_sha1, read_pages, write_pages
from cohortloom.llm.whitening import fit_whitening, identity_error, quantise, whiten
from cohortloom.session import apply_defaults
from cohortloom.sources.scratch import new_scratch_folder

# Limit batch sizes: Python workers and the Parquet reader each keep a full batch in memory, and text rows are large.
_TEXT_SPARK_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the text-processing defaults to any unset Spark configs and return the session."""
    return apply_defaults(apply_defaults(spark), _TEXT_SPARK_DEFAULTS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_text_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens and return each chunk's position."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), DocumentEncoder(spark, tokenizer_path)
    )
    return pack(_with_checksum(chunks)).pieces


def packed_token_ids(documents: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Return packed document chunks with their `ids` and a checksum, in the format `assemble_sequences` expects."""
    return pack(chunk_documents(documents, encoder)).pieces.withColumn(
        "ids_crc32", F.crc32("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 75% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(4, 2)
    return _with_held_out_flag(
        identify_languages(documents, fit_language_model(documents.filter(~held_out))),
        held_out,
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat transcript in reply order, with quoted text removed."""
    return format_chats(thread_messages(read_table(spark, data_dir, "conversations")))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents' token IDs to binary files in `output_dir` and return a listing of their contents."""
    output_dir = output_dir or new_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        DocumentEncoder(spark, tokenizer_path),
        output_dir,
    )
    return _with_checksum(read_token_files(spark, output_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, using a model trained on 75% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(4, 2)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_held_out_flag(score_toxicity(documents, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(5, 0)
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _with_held_out_flag(score_quality(documents, model), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of any benchmark item's five-word shingles."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours, excluding self-matches, of each embedding whose ID is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    ).neighbours


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, order: int = 3
) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model.

    The model is trained on 6/7 of the documents and saved to `output_dir`.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(7, 2)
    model = fit_katz(
        documents.filter(~held_out),
        output_dir or new_scratch_folder(spark, "katz"),
        order,
    )
    train_tokens = F.lit(model.summary.tokens).cast("long").alias("train_tokens")
    scores = model.score(documents).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
    return _with_held_out_flag(scores, held_out)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 32 components, in standard deviations, and include fit quality metrics."""
    vectors = quantise(
        read_table(spark, data_dir, "embeddings"), steps_per_unit=64, offset=1_000_000
    )
    model = fit_whitening(vectors, n_components=32)
    whitened = whiten(vectors, model)
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.lit(model.explained)[F.col("place")].alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `output_dir`, storing duplicates as revisit records, and list the records."""
    output_dir = output_dir or new_scratch_folder(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    pages = read_pages(
        spark,
        output_dir,
        payload_bytes="bigint(length(payload))",
        payload_digest=base32_sha1("payload"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    piece_model_path: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how common its links are in the corpus."""
    tokenizers = TokenizerPair(spark, tokenizer_path, piece_model_path)
    return align_tokenizers(
        read_table(spark, data_dir, "documents"), tokenizers
    ).documents


def _is_in_fold(n_folds: int, fold_index: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold_index


def _with_held_out_flag(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
