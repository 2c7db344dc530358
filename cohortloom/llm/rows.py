"""Helpers for identifying, sampling and numbering rows, without assumptions about their keys."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import join_lookup
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import create_small_dataframe

# Identifies documents even when ids are null or duplicated. Structs with null fields compare equal in a join.
DOCUMENT_KEY = (
    "struct(cast(doc_id AS bigint) AS doc_id, xxhash64(cast(text AS string)) AS digest)"
)

# `monotonically_increasing_id` stores the row offset in this many low bits, with the partition id above them.
_ROW_BITS = 33


def uniform(*columns: str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1), derived from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return documents whose `DOCUMENT_KEY` is ("left_semi") or is not ("left_anti") in the `key` column of `keys`."""
    key_column = unique_column_name(documents, "key")
    keyed = documents.withColumn(key_column, F.expr(DOCUMENT_KEY))
    return join_lookup(
        keyed, keys.select(F.col("key").alias(key_column)), key_column, how
    ).drop(key_column)


def numbered(df: DataFrame, name: str, *order_by: str) -> DataFrame:
    """Add a zero-based row number column, ordered by `order_by`. The ordering must have no ties.

    Rows are range-partitioned evenly, sorted and materialized; only partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id()), "numbered"
    )
    materialized = materialized.withColumn("_range", F.shiftright(name, _ROW_BITS))
    partition_sizes = sorted(materialized.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (partition_id, start - (partition_id << _ROW_BITS))
        for (partition_id, _), start in zip(partition_sizes, starts)
    ]
    with_offsets = materialized.join(
        F.broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, "_range bigint, _shift bigint"
            )
        ),
        "_range",
    )
    return with_offsets.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_range", "_shift"
    )
