"""Exact medians and quantiles for groups of any size.

Spark's built-in exact percentile holds a group's values in one task's memory, and a single lab test
can account for a third of all values. This module counts values first, then ranks them in narrow buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.ranking import with_running_total

# 1,024 buckets per power of two. The offset keeps the logarithm of any double positive.
_VALUE_BUCKET_EXPR = (
    "bigint(signum(value) * least(coalesce(log2(abs(value)) + 1100, 0), 2200) * 1024)"
)


def value_counts(df: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Return each group's distinct non-null values as doubles in `value`, with their row count in `weight`."""
    values = df.selectExpr(*keys, f"double({value_expr}) AS value").filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*keys, "value").agg(*aliased_exprs(weight="count(*)"))


def describe(counts: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Compute n, min, max, mean, sample std, median and any extra `aggregates` per group of `value_counts`.

    The median is the middle value or the mean of the middle two; std is null when n is 1.
    """
    ranked = with_running_total(
        counts, keys, "value", _VALUE_BUCKET_EXPR, "weight", value_sum="weight * value"
    )
    sum_of_squares = "sum(weight * pow(value - value_sum / total, 2))"
    return ranked.groupBy(*keys).agg(
        *aliased_exprs(
            n="sum(weight)",
            min="min(value)",
            max="max(value)",
            mean="max(value_sum / total)",
            std=f"sqrt(try_divide(if(count(*) = 1, 0D, {sum_of_squares}), sum(weight) - 1))",
            median=f"({_value_at_rank_expr('(total - 1) DIV 2')} + {_value_at_rank_expr('total DIV 2')}) / 2",
            **aggregates,
        )
    )


def nearest_quantile_expr(quantile: float) -> str:
    """Build an aggregate for `describe` that returns the value nearest to `quantile`, or the higher one on a tie."""
    return _value_at_rank_expr(f"floor((total - 1) * {quantile!r}D + 0.5D)")


def _value_at_rank_expr(rank_expr: str) -> str:
    """Build an aggregate that returns the value at a zero-based rank in ascending order."""
    return f"min(if(running > {rank_expr}, value, NULL))"
