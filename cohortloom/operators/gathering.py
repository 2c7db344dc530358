"""Memory-bounded pre-aggregation and repartitioning for high-cardinality grouping keys.

Before the shuffle, partial aggregation buffers every group that a task has read. When few rows share a group, that
is the task's entire input, which spills to disk for almost no benefit. Here a task holds one bounded chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from cohortloom.functions.chunks import iter_chunks
from cohortloom.session import parallelism, register_pickle_by_value

register_pickle_by_value(__name__)


def preaggregate_and_repartition(
    df: DataFrame, keys: Sequence[str], runs_of: str
) -> DataFrame:
    """Repartition `df` by `keys`, so that grouping by any superset of them needs no further shuffle.

    Duplicate rows within a chunk are collapsed into one row with an `n_rows` count, so heavy duplication does not cause
    skew. Each chunk is sorted by the string column `runs_of`, so its repeated values compress well in the shuffle.
    """
    schema = StructType([*df.schema, StructField("n_rows", LongType())]).toNullable()
    preaggregated = df.mapInArrow(partial(_count_duplicates, runs_of), schema)
    # Fix the partition count, or AQE would coalesce partitions by compressed size until they no longer fit in memory.
    return preaggregated.repartition(parallelism(df.sparkSession), *keys)


def _count_duplicates(
    runs_of: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        columns = chunk.column_names
        counts = chunk.group_by(columns, use_threads=False).aggregate(
            [([], "count_all")]
        )
        sort_keys = counts[runs_of].combine_chunks().dictionary_encode()
        sorted_counts = counts.take(
            pc.sort_indices(pc.rank(sort_keys.dictionary).take(sort_keys.indices))
        )
        yield from sorted_counts.select([*columns, "count_all"]).rename_columns(
            [*columns, "n_rows"]
        ).to_batches(10_000)
