"""An exactly-once sink table whose write cost scales with the data each micro-batch affects.

Each batch is committed as a version with the batch ID in its metadata. Writes are idempotent: if a restarted
stream replays a committed batch, the table recognizes the ID and is left unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import last_per_key
from cohortloom.sources import schemas
from cohortloom.sources.outputs import VersionedFolder, version_number
from cohortloom.sources.tables import empty_table

# Maps each partition to its segments, oldest first. Each segment is a [version number, compaction level] pair.
Pieces = Mapping[str, Sequence[Sequence[int]]]


def quarter_partition_expr(date_column: str) -> str:
    """Return an expression that partitions by quarter, for records that mostly arrive soon after their event date."""
    return f"trunc({date_column}, 'quarter')"


def hash_bucket_expr(column: str, num_buckets: int = 64) -> str:
    return f"pmod(xxhash64({column}), {num_buckets})"


class BatchTable(VersionedFolder):
    """An append-only table or, with `keys`, a merge-on-read upsert table that returns the latest row per key.

    `partition` is an expression with bounded cardinality, and must depend only on the keys if there are
    any. A batch adds one segment to each partition it has rows for. Once a partition's last `fold_every`
    segments are at the same compaction level, they are compacted into one, so each row is rewritten only a
    logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        partition: str = "0",
        fold_every: int = 8,
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.keys = keys
        self.partition = partition
        self.fold_every = fold_every
        self._stored = f"{schema}, deleted boolean, batch bigint"
        self._latest = 0, {"batch": -1, "pieces": {}}

    def has_batch(self, batch_id: int) -> bool:
        return self._state()["batch"] >= batch_id

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append or upsert `df`, which must have unique keys. A row with `deleted` set to true deletes its key."""
        if self.has_batch(batch_id):
            # A replayed batch must still be evaluated so that the stream commits its state.
            df.write.format("noop").mode("append").save()
            return
        self._add(df.selectExpr("*", f"{batch_id} AS batch"), batch_id, replacing={})
        while to_compact := self._crowded():
            self._add(
                self._latest_rows(self._scan(to_compact), to_compact),
                batch_id,
                replacing=to_compact,
            )

    def partitions_of(self, df: DataFrame) -> list[str]:
        return [
            row[0]
            for row in df.selectExpr(f"string({self.partition})").distinct().collect()
        ]

    def read(
        self,
        partitions: Iterable[str] | None = None,
        matching: DataFrame | None = None,
        batches: str = "true",
    ) -> DataFrame:
        """Read the given partitions, or all partitions by default.

        Rows are filtered by a semi join with `matching`, which has a subset of the key columns, and by
        `batches`, a SQL predicate on the `batch` column.
        """
        segments = self._state()["pieces"]
        if partitions is not None:
            segments = {name: segments[name] for name in partitions if name in segments}
        df = self._scan(segments).filter(batches)
        if matching is not None and segments:
            df = join_lookup(df, matching, matching.columns, "left_semi")
        return schemas.conform(
            self._latest_rows(df, segments).filter("deleted IS NOT TRUE"), self.schema
        )

    def _state(self) -> dict:
        """Return the latest version's metadata. Versions are listed only if none is cached or a newer one was started."""
        if self.files.exists(self.version(self._latest[0] + 1)) or not self._latest[0]:
            for latest_version in self.versions()[-1:]:
                self._latest = version_number(latest_version), self.note(latest_version)
        return self._latest[1]

    def _crowded(self) -> Pieces:
        candidates = {
            name: entries[-self.fold_every :]
            for name, entries in self._state()["pieces"].items()
        }
        return {
            name: entries
            for name, entries in candidates.items()
            if len(entries) == self.fold_every and entries[0][1] <= entries[-1][1]
        }

    def _add(self, df: DataFrame, batch_id: int, replacing: Pieces) -> None:
        segments = {
            name: entries[: len(entries) - len(replacing.get(name, ()))]
            for name, entries in self._state()["pieces"].items()
        }
        output_df = schemas.conform_leniently(df, self._stored).selectExpr(
            "*", f"string({self.partition}) AS part"
        )
        with self.new_version(
            metadata := {"batch": batch_id, "pieces": segments}
        ) as folder:
            output_df.hint("rebalance", "part").write.parquet(
                folder, partitionBy="part"
            )
            for name in self.files.partition_values(folder, "part"):
                compaction_level = replacing[name][-1][1] + 1 if replacing else 0
                segments.setdefault(name, []).append(
                    [version_number(folder), compaction_level]
                )
        self._latest = version_number(folder), metadata

    def _scan(self, segments: Pieces) -> DataFrame:
        folders = [
            f"{self.version(version)}/part={name}"
            for name, entries in segments.items()
            for version, _ in entries
        ]
        if not folders:
            return empty_table(self.spark, self._stored)
        return self.spark.read.schema(self._stored).parquet(*folders)

    def _latest_rows(self, df: DataFrame, segments: Pieces) -> DataFrame:
        may_have_duplicates = self.keys and any(
            len(entries) > 1 for entries in segments.values()
        )
        return last_per_key(df, self.keys, "batch") if may_have_duplicates else df

    def _needed(self) -> list[str]:
        referenced_versions = {
            version
            for entries in self._state()["pieces"].values()
            for version, _ in entries
        }
        return [*map(self.version, referenced_versions), *self.versions()[-1:]]
