"""Base classes for streaming jobs. Each job stores its checkpoints next to its output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortloom.session import apply_defaults
from cohortloom.sources.outputs import get_schema_ddl
from cohortloom.sources.schemas import conform
from cohortloom.sources.scratch import materialize, scratch_scope
from cohortloom.streaming.tables import BatchTable

# Records can arrive years late and must still be processed, so state never expires and has to be kept off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob:
    """A job that keeps the tables in `folder` up to date. Restarting on the same folder resumes from its checkpoints."""

    spark: SparkSession
    folder: str

    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to start."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        """Return the output written so far."""
        raise NotImplementedError

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as `10 minutes`, or by default process available data and stop."""
        apply_defaults(self.spark, STATE_STORE_DEFAULTS)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/progress/{name}")
            .start()
            for name, writer in self.writers().items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def each_batch(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls `batch_fn` with each micro-batch and its ID, then deletes its scratch tables."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_fn(batch_df, batch_id)

        return df.writeStream.foreachBatch(process_batch)

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer to the Parquet table `name`. The file sink's metadata log ensures exactly-once writes."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def appended(self, name: str, schema: str) -> DataFrame:
        return conform(
            self.spark.read.schema(schema).parquet(f"{self.folder}/{name}"), schema
        )


class UpsertJob(StreamJob):
    """A job that upserts into a table keyed by `KEYS`, with the schema taken from `rows`."""

    KEYS: tuple[str, ...] = ()
    PARTITION = "0"

    def rows(self) -> DataFrame:
        raise NotImplementedError

    @cached_property
    def stream(self) -> DataFrame:
        return self.rows()

    @cached_property
    def table(self) -> BatchTable:
        schema = get_schema_ddl(self.stream.drop("deleted"))
        return BatchTable(
            self.spark, f"{self.folder}/table", schema, self.KEYS, self.PARTITION
        )

    def read(self) -> DataFrame:
        return self.table.read()


class RunningAggregate(UpsertJob):
    """Runs `rows` as a stateful aggregation and writes the rows that each batch updates or marks as `deleted`."""

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "table": self.each_batch(self.stream, self.table.write).outputMode("update")
        }


class IncrementalMergeJob(UpsertJob):
    """Merges each micro-batch of `rows` with the stored rows that have the same `GROUP` key.

    Use this when the result is nearly as large as the input, so streaming state would be a second copy of it.
    """

    GROUP: tuple[str, ...] = ()

    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the rows of each group. Combining partial results must give the same output as a single pass."""
        raise NotImplementedError

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"table": self.each_batch(self.stream, self._merge)}

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.combine(batch_df)
        if self.table.has_batch(0):
            incoming_df = materialize(changes_df, "arrived")
            existing_df = self.table.read(
                self.table.partitions_of(incoming_df),
                matching=incoming_df.select(*self.GROUP),
            )
            existing_df = materialize(existing_df, "touched")
            merged_df = self.combine(existing_df.unionByName(incoming_df)).selectExpr(
                "*", "false AS deleted"
            )
            changes_df = merged_df.join(
                existing_df.select(*self.KEYS), list(self.KEYS), "full"
            ).fillna({"deleted": True})
        self.table.write(changes_df, batch_id)
