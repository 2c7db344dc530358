"""Streaming ingestion of observation files."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.sources import observation_files, schemas
from cohortloom.sources.lines import FILE_NAME
from cohortloom.sources.scratch import materialize
from cohortloom.streaming.runner import StreamJob
from cohortloom.streaming.tables import BatchTable, hash_bucket_expr

_DIGEST_BUCKETS = 64
# Capped because a batch's paths are collected on the driver and passed to the reader as a list.
_DEFAULT_MAX_FILES_PER_BATCH = 10_000
# Below this mean file size, materializing a batch's lines is cheaper than reopening its files.
_SMALL_FILE_BYTES = 32 << 10
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


def read_file_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_name, path, length` of each file moved into a folder, without reading its contents."""
    files_df = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(
        path,
        "binaryFile",
        maxFilesPerTrigger=max_files_per_batch or _DEFAULT_MAX_FILES_PER_BATCH,
    )
    return files_df.selectExpr(FILE_NAME, "path", "length")


@dataclass
class FileLoader(StreamJob):
    """Parses incoming `files`, deduplicating by content so that a copy under another name is skipped.

    `files` is either a stream of whole files (`file_name, text_content`) or the output of `read_file_stream`. In the
    latter case files are read in splits, so large files are parsed in parallel.

    A batch's accepted lines, quarantined lines and file digests are committed atomically, so a failure
    can't mark a file as processed without storing its lines.
    """

    files: DataFrame

    @cached_property
    def table(self) -> BatchTable:
        """The output table. Data lines are partitioned by outcome, and each file's header row by digest bucket."""
        partition_expr = f"if(line_no = 1, string({hash_bucket_expr('digest', _DIGEST_BUCKETS)}), outcome)"
        schema = f"{observation_files.PARSED_SCHEMA}, digest string"
        return BatchTable(
            self.spark, f"{self.folder}/lines", schema, partition=partition_expr
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        if "text_content" in self.files.columns:
            return {
                "lines": self.each_batch(
                    self.files.select("file_name", "text_content"), self._load_texts
                )
            }
        return {"lines": self.each_batch(self.files, self._load_paths)}

    def read(self) -> DataFrame:
        return schemas.conform(
            self.table.read(["accepted"]), observation_files.ACCEPTED_SCHEMA
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, plus the header line of each file without patient IDs."""
        df = self.table.read(["rejected", *map(str, range(_DIGEST_BUCKETS))])
        return df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        )

    def _load_texts(self, batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = self._unseen(
            batch_df.selectExpr(
                "file_name", "sha2(coalesce(text_content, ''), 256) AS digest"
            )
        )
        self.table.write(
            observation_files.parse_files(
                join_lookup(batch_df, new_files_df, "file_name"), keep=["digest"]
            ),
            batch_id,
        )

    def _load_paths(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.coalesce(self.spark.sparkContext.defaultParallelism)
        if file_sizes := dict(batch_df.select("path", "length").collect()):
            # Escape glob metacharacters: Spark lists a batch's files repeatedly if any name looks like a pattern.
            paths = sorted(
                _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path) for path in file_sizes
            )
            is_small_file_batch = sum(file_sizes.values()) < _SMALL_FILE_BYTES * len(
                file_sizes
            )
            lines_df = observation_files.read_folder_lines(
                batch_df.sparkSession, paths, open_once=is_small_file_batch
            )
            digests_df = batch_df.join(
                _compute_line_checksums(lines_df), "file_name"
            ).selectExpr("file_name", "sha2(length || sums, 256)")
            new_lines_df = join_lookup(
                lines_df,
                self._unseen(digests_df.toDF("file_name", "digest")),
                "file_name",
            )
            self.table.write(
                observation_files.parse_lines(new_lines_df, keep=["digest"]), batch_id
            )

    def _unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the first `file_name` per `digest` not seen in an earlier batch, without shuffling file contents."""
        deduped_df = materialize(
            digests_df.groupBy("digest").agg(
                *aliased_exprs(file_name="min(file_name)")
            ),
            "digests",
        )
        buckets = self.table.partitions_of(
            deduped_df.selectExpr("*", "1 AS line_no", "'' AS outcome")
        )
        return deduped_df.join(
            self.table.read(buckets, matching=deduped_df.select("digest")),
            "digest",
            "left_anti",
        )


def _compute_line_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute two checksums per file as `sums`. They depend on line order but not on how the file was split."""
    checksum_exprs = (
        f"sum(cast(xxhash64({seed}, line_no, line) AS decimal(19)))" for seed in (1, 2)
    )
    return lines_df.groupBy("file_name").agg(
        *aliased_exprs(sums=f"concat_ws(' ', '', {', '.join(checksum_exprs)})")
    )
