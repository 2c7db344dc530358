"""Input manifests: fingerprints that change whenever one of an input's files is added, removed or replaced."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortloom.sources.filesystem import FileSystem

_HASH_DIGITS = 15


class Manifest(NamedTuple):
    """An input's fingerprint. `checksum` sums a hash of each file's name, size and mtime, so it is order-independent."""

    n_files: int
    n_bytes: int
    checksum: int


def take_manifest(spark: SparkSession, path: str) -> Manifest | None:
    """Compute the manifest of a file, or of all files Spark would read under a folder; None if the path is missing.

    No files are opened. Spark lists the folder, in parallel if it is large, and only the aggregates are collected.
    File names are relative to the folder, so moving it keeps the same manifest if modification times are preserved.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        return None
    if file_stat := fs.size_and_time(path):
        digest = hashlib.sha256("{} {}".format(*file_stat).encode()).hexdigest()
        return Manifest(1, file_stat[0], int(digest[:_HASH_DIGITS], 16))
    relative_path = f"substr(path, {len(fs.qualified(path)) + 1})"
    digest = f"sha2(concat_ws(' ', {relative_path}, length, unix_millis(modificationTime)), 256)"
    checksum = f"sum(cast(conv(left({digest}, {_HASH_DIGITS}), 16, 10) AS decimal(28)))"
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return Manifest(
        *(
            int(total or 0)
            for total in files_df.selectExpr(
                "count(*)", "sum(length)", checksum
            ).collect()[0]
        )
    )
