"""Sharded timeline storage for training: one sorted Parquet file per shard of subjects, regardless of size.

Shard files are stored under paths such as `train/shard=0`, with the same layout for `tuning` and `held_out`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.codes import TIMELINE_SORT_KEY
from cohortloom.functions.sql import is_in
from cohortloom.session import with_settings
from cohortloom.sources import schemas
from cohortloom.sources.outputs import StoredTable
from cohortloom.sources.schemas import SPLIT_DIRS

_SHARD_KEY = ["split_dir", "shard"]
# Optional index tables stored with a version: each subject's split and shard, and the outlier bounds applied.
_INDEX_SCHEMAS = {
    "subjects": "subject_id bigint, split_dir string, shard int",
    "bounds": schemas.OUTLIER_BOUNDS,
}
_MAX_NAMED_SHARDS = 10_000

_WHOLE_FILE_SETTINGS = {
    # Read exactly one file per task: never split large files or pack small ones together.
    "spark.sql.files.maxPartitionBytes": str(1 << 60),
    "spark.sql.files.openCostInBytes": str(1 << 60),
    "spark.sql.files.maxPartitionNum": None,
    # Allowing concurrent writers stops Spark from sorting by the partition columns before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


class ShardedTable(StoredTable):
    """Events partitioned by `split_dir` and `shard`. Both are encoded in the path rather than stored in the files."""

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write one file per shard, sorted by subject and then by time, with the birth event first."""
        partitioned_df = self._placed(df).repartition(*_SHARD_KEY)
        self._publish(
            partitioned_df.sortWithinPartitions(
                *_SHARD_KEY, "subject_id", F.expr(TIMELINE_SORT_KEY), "code"
            ),
            folder,
        )

    def rewrite_files(
        self,
        source: ShardedTable,
        transform: Callable[[DataFrame], DataFrame],
        folder: str,
    ) -> None:
        """Apply `transform`, which may drop events or change their values, to `source` and write the result.

        A single task streams each shard from its old file to its new one, regardless of size, with no shuffle or
        sort. Rows are repartitioned only if `transform` itself shuffles, e.g. for a join too large to broadcast.
        """
        transformed_df = transform(
            source._scan(
                with_settings(self.spark, _WHOLE_FILE_SETTINGS), source.current()
            )
        )
        if _has_shuffle(transformed_df):
            self.write_files(transform(source.read()), folder)
        else:
            self._publish(self._placed(transformed_df), folder)

    def read_files(self, folder: str) -> DataFrame:
        return self._scan(self.spark, folder)

    def write_index(self, name: str, df: DataFrame, folder: str) -> DataFrame:
        """Write an index table to a version's folder and read it back."""
        path = self._index_path(name, folder)
        self._write_sized(
            schemas.conform(df, _INDEX_SCHEMAS[name]),
            path,
            lambda index_df: index_df.write.parquet(path),
        )
        return self.index(name, folder)

    def has_index(self, name: str) -> bool:
        return self.files.exists(self._index_path(name, self.current()))

    def index(self, name: str, folder: str | None = None) -> DataFrame:
        path = self._index_path(name, folder or self.current())
        return self._sized(
            self.spark.read.schema(_INDEX_SCHEMAS[name]).parquet(path), path
        )

    def read_shards(self, shards_df: DataFrame) -> DataFrame:
        """Read the given `split_dir` and `shard` partitions, falling back to a full scan if there are too many."""
        shard_id_expr = "split_dir || '/' || shard"
        shard_ids = [
            row[0]
            for row in shards_df.selectExpr(shard_id_expr)
            .distinct()
            .limit(_MAX_NAMED_SHARDS + 1)
            .collect()
        ]
        return (
            self.read()
            if len(shard_ids) > _MAX_NAMED_SHARDS
            else self.read().filter(is_in(shard_id_expr, shard_ids))
        )

    def check_schema(self) -> None:
        """Raise `SchemaError` unless the merged schema of the files exactly matches the declared schema."""
        folder = self.current()
        if not self.files.glob(f"{folder}/*/shard=0"):
            return
        try:
            actual_dtypes = self.spark.read.parquet(
                folder, mergeSchema=True, recursiveFileLookup=True
            ).dtypes
        except Exception as error:
            raise schemas.SchemaError(
                f"the shards in {folder} are unreadable or differ in schema"
            ) from error
        if actual_dtypes != list(schemas.column_types(self.schema).items()):
            raise schemas.SchemaError(
                f"the shards in {folder} have the columns {actual_dtypes}, not {self.schema}"
            )

    def _scan(self, spark: SparkSession, folder: str) -> DataFrame:
        def read_split(split_dir: str) -> DataFrame:
            df = spark.read.schema(f"{self.schema}, shard int").parquet(
                f"{folder}/{split_dir}"
            )
            return df.selectExpr(
                f"'{split_dir}' AS split_dir",
                "shard",
                *schemas.column_types(self.schema),
            )

        return reduce(DataFrame.union, map(read_split, SPLIT_DIRS.values()))

    def _placed(self, df: DataFrame) -> DataFrame:
        return schemas.conform(df, f"{self.schema}, split_dir string, shard int")

    def _publish(self, sorted_df: DataFrame, folder: str) -> None:
        sorted_df.write.option("maxRecordsPerFile", 0).parquet(
            folder, "append", _SHARD_KEY, compression="snappy"
        )
        for split_dir in SPLIT_DIRS.values():
            self.files.make_folder(f"{folder}/split_dir={split_dir}")
            self.files.rename(
                f"{folder}/split_dir={split_dir}", f"{folder}/{split_dir}"
            )

    @staticmethod
    def _index_path(name: str, folder: str) -> str:
        # The leading underscore hides the index from readers that scan the whole folder.
        return f"{folder}/_index/{name}"


def _has_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains a non-broadcast exchange."""
    plan_lines = df._jdf.queryExecution().executedPlan().treeString().splitlines()
    return any(line.lstrip(" :+-").startswith("Exchange ") for line in plan_lines)
