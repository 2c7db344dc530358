"""In-memory table size estimates, used to decide whether a table can be broadcast.

Sizes are collected as observed metrics during the write, so they need no extra job. An upper bound can still be
derived after filtering, selecting columns or adding fixed-width columns.
"""

from __future__ import annotations

import re
import time
from collections import OrderedDict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# The fixed-width slot per value in a Spark row, and the per-row overhead in a hash table.
SLOT_BYTES = 8
ROW_BYTES = 24

_PLAN_NODE_PATTERN = re.compile(r"^[ :+-]*(\S+)", re.MULTILINE)
_REMEMBERED_TABLES = 4096
_METRICS_WAIT_SECONDS = 30


class TableSize(NamedTuple):
    """A table's row count (`rows`) and the bytes each column stores outside its fixed-width slots (`content`)."""

    rows: int
    content: list[int]

    @property
    def bytes(self) -> int:
        return self.rows * (ROW_BYTES + SLOT_BYTES * len(self.content)) + sum(
            self.content
        )


# Keyed by a scan's output attributes, which get new expression IDs on every read.
_sizes: OrderedDict[tuple[str, ...], TableSize] = OrderedDict()


def write_and_measure(
    df: DataFrame, write_fn: Callable[[DataFrame], None]
) -> TableSize | None:
    """Write `df` with `write_fn` and return its size, or None if Spark drops the observed metrics under load."""
    observation = Observation()
    write_fn(df.observe(observation, F.expr(_build_totals_expr(df.schema))))
    metrics_future = observation._jo.future()
    deadline = time.monotonic() + _METRICS_WAIT_SECONDS
    while not metrics_future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.001)
    if not metrics_future.isCompleted() or not observation._jo.getRow().length():
        return None
    return _parse_table_size(observation._jo.getRow().getString(0))


def measure_table_size(df: DataFrame) -> TableSize:
    """Compute the size of a table that was not measured on write. Each task emits only one row of partial sums."""
    return _parse_table_size(
        df.selectExpr(_build_totals_expr(df.schema)).collect()[0][0]
    )


def register_table_size(scan_df: DataFrame, size: TableSize | None) -> DataFrame:
    """Cache the size of a newly read table for use by `get_size_upper_bound`."""
    if size:
        _sizes[_get_output_columns(scan_df._jdf.queryExecution().analyzed())] = size
        if len(_sizes) > _REMEMBERED_TABLES:
            _sizes.popitem(last=False)
    return scan_df


def get_size_upper_bound(df: DataFrame) -> TableSize | None:
    """Return an upper bound on the size of `df`, or None if it cannot be derived from a measured source table."""
    if not get_plan_node_types(df) <= {"Relation", "Project", "Filter"}:
        return None
    plan = df._jdf.queryExecution().analyzed()
    source_columns = _get_output_columns(plan.collectLeaves().head())
    if not (size := _sizes.get(source_columns)):
        return None
    size_by_column = dict(zip(source_columns, size.content))
    content_sizes = [
        size_by_column.get(name, _get_fixed_content_size(field.dataType))
        for name, field in zip(_get_output_columns(plan), df.schema)
    ]
    return None if None in content_sizes else TableSize(size.rows, content_sizes)


def get_plan_node_types(df: DataFrame) -> set[str]:
    """Return the node types in the analyzed logical plan, such as `Filter` or `Join`."""
    return set(
        _PLAN_NODE_PATTERN.findall(df._jdf.queryExecution().analyzed().treeString())
    )


def _get_output_columns(plan) -> tuple[str, ...]:
    return tuple(plan.output().mkString("\0").split("\0"))


def _build_totals_expr(schema: StructType) -> str:
    sum_exprs = (
        f"coalesce(sum({_build_content_size_expr(f'`{field.name.replace("`", "``")}`', field.dataType)}), 0)"
        for field in schema
    )
    return f"concat_ws(' ', {', '.join(['count(*)', *sum_exprs])}) AS totals"


def _parse_table_size(totals: str) -> TableSize:
    row_count, *content_sizes = map(int, totals.split())
    return TableSize(row_count, content_sizes)


def _get_fixed_content_size(kind: DataType) -> int | None:
    if isinstance(kind, StructType):
        field_sizes = [_get_fixed_content_size(field.dataType) for field in kind]
        return (
            None
            if None in field_sizes
            else sum(field_sizes) + SLOT_BYTES * len(field_sizes)
        )
    return (
        None if isinstance(kind, StringType | BinaryType | ArrayType | MapType) else 0
    )


def _build_content_size_expr(value: str, kind: DataType) -> str:
    if (fixed_size := _get_fixed_content_size(kind)) is not None:
        return f"{fixed_size}L"
    if isinstance(kind, StructType):
        return " + ".join(
            f"{SLOT_BYTES} + {_build_content_size_expr(f'{value}.`{field.name}`', field.dataType)}"
            for field in kind
        )
    if isinstance(kind, MapType):
        element_types = {"map_keys": kind.keyType, "map_values": kind.valueType}
        return " + ".join(
            _build_content_size_expr(f"{accessor}({value})", ArrayType(element_type))
            for accessor, element_type in element_types.items()
        )
    if not isinstance(kind, ArrayType):
        return f"coalesce(octet_length({value}), 0L)"
    element_size_expr = (
        f"({SLOT_BYTES} + {_build_content_size_expr('item', kind.elementType)})"
    )
    if _get_fixed_content_size(kind.elementType) is not None:
        return f"coalesce(array_size({value}) * {element_size_expr}, 0L)"
    return f"coalesce(aggregate({value}, 0L, (so_far, item) -> so_far + {element_size_expr}), 0L)"
