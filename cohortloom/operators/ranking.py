"""Deduplication by key, ranks and running totals for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.session import parallelism

_MAX_RANGES = 1024


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return the row with the lowest `order` for each key. `order` must be non-null and have no ties.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    agg_exprs = {
        name: f"min_by(`{name}`, {order})" for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(*aliased_exprs(**agg_exprs))


def last_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` for each key; see `first_per_key`."""
    agg_exprs = {
        name: f"max_by(`{name}`, {order})" for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(*aliased_exprs(**agg_exprs))


def join_first_per_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Full outer join the first row per key of any number of DataFrames in a single shuffle.

    The first row is the one with the lowest `precedence`. A DataFrame without that column must not
    have conflicting rows for a key. All other column names must be unique across the inputs.
    """
    projections, agg_exprs = [], {}
    for index, df in enumerate(dfs):
        value_cols = [name for name in df.columns if name not in (key, "precedence")]
        order = "precedence" if "precedence" in df.columns else "0"
        projections.append(
            df.selectExpr(key, *value_cols, f"{order} AS _order_{index}")
        )
        agg_exprs |= {name: f"min_by({name}, _order_{index})" for name in value_cols}
    return union_all(*projections).groupBy(key).agg(*aliased_exprs(**agg_exprs))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    band: str,
    weight: str = "1",
    **group_sums: str,
) -> DataFrame:
    """Add `running`, the cumulative sum of `weight` within each group, including the current row.

    With the default weight, this is the row number. `total` is the sum over the whole group,
    and `group_sums` names additional expressions to sum per group.

    `band` must be non-decreasing in `order`. It splits each group into buckets that are sorted
    independently, so only one subtotal per bucket is shuffled to a single task.
    """
    partition_cols = ", ".join(keys)
    sum_exprs = {"total": weight, **group_sums}
    bucketed = df.selectExpr("*", f"struct({partition_cols}, {band} AS band) AS _band")
    offsets = (
        bucketed.groupBy("_band")
        .agg(
            *aliased_exprs(**{name: f"sum({expr})" for name, expr in sum_exprs.items()})
        )
        .selectExpr("_band.*", "*")
        .selectExpr(
            "_band",
            f"sum(total) OVER (PARTITION BY {partition_cols} ORDER BY band) - total AS _before",
            *(
                f"sum({name}) OVER (PARTITION BY {partition_cols}) AS {name}"
                for name in sum_exprs
            ),
        )
    )
    bucket_running_total = f"sum({weight}) OVER (PARTITION BY _band ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return (
        bucketed.selectExpr("*", f"{bucket_running_total} AS _within")
        .join(offsets.hint("merge"), "_band")
        .selectExpr(
            "* EXCEPT (_band, _before, _within)", "_before + _within AS running"
        )
    )


def range_bucket_expr(df: DataFrame, column: str) -> str:
    """Build a `band` for `with_running_total` that splits a numeric column into buckets of similar row count."""
    num_buckets = min(parallelism(df.sparkSession), _MAX_RANGES)
    boundaries = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets + 1)], 0.25 / num_buckets
    )
    boundaries_sql = ", ".join(f"{boundary!r}D" for boundary in boundaries or [0.0])
    return f"size(filter(array({boundaries_sql}), cut -> cut < {column}))"
