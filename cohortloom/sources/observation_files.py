"""Parse tab-separated observation files with schema drift: columns may be reordered or missing in any file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortloom.functions.dates import day_month_year
from cohortloom.functions.numbers import decimal_number, whole_number
from cohortloom.functions.sql import aliased_exprs, quote
from cohortloom.sources import schemas
from cohortloom.sources.lines import (
    field_at,
    position_of,
    read_lines,
    split_lines,
    tab_fields,
)

PATIENT_ID_COLUMNS = ("e_patid",)

# Candidate id columns, in order of preference: patient, practice, consultation.
ALL_ID_COLUMNS = ("e_patid", "e_pracid", "consid")

ACCEPTED_SCHEMA = (
    "file_name string, line_no bigint, id_source string, source_id bigint, time date, medcodeid string, "
    "value double, numunitid bigint"
)
PARSED_SCHEMA = f"{ACCEPTED_SCHEMA}, reason string, line string, outcome string"

_COLUMNS = ("obsdate", "medcodeid", "value", "numunitid")


def parse_files(
    files: DataFrame,
    id_columns: Sequence[str] = PATIENT_ID_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a DataFrame with one `file_name, text_content` row per file; see `parse_folder`."""
    return parse_lines(split_lines(files, _layout(id_columns), keep), keep)


def parse_folder(
    spark: SparkSession, path: str, id_columns: Sequence[str] = PATIENT_ID_COLUMNS
) -> DataFrame:
    """Parse a folder of files into `PARSED_SCHEMA`, with one row per file and one per non-empty data line.

    A file's `outcome` is `loaded`, or `skipped` if its header has none of `id_columns`. A line's is
    `accepted`, or `rejected` with the `reason` and the raw `line`. An invalid date only sets `time` to null.
    """
    return parse_lines(read_folder_lines(spark, path, id_columns))


def read_folder_lines(
    spark: SparkSession,
    path: str | list[str],
    id_columns: Sequence[str] = PATIENT_ID_COLUMNS,
    open_once: bool = False,
) -> DataFrame:
    """Read a folder or list of files in input splits, returning the numbered lines that `parse_lines` expects."""
    return read_lines(spark, path, _layout(id_columns), open_once=open_once)


def _layout(id_columns: Sequence[str]) -> dict[str, str]:
    id_source = (
        f"get(array_intersect(array({', '.join(map(quote, id_columns))}), names), 0)"
    )
    return {
        "n_columns": "size(names)",
        "id_source": id_source,
        "id_at": position_of(id_source),
        **{f"{name}_at": position_of(quote(name)) for name in _COLUMNS},
    }


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the output of `read_folder_lines`, passing through the `keep` columns; see `parse_folder`."""
    fields_df = (
        lines.filter("line_no = 1 OR (line != '' AND id_source IS NOT NULL)")
        .selectExpr("*", f"if(line_no = 1, NULL, {tab_fields('line')}) AS fields")
        .select(
            "*",
            *aliased_exprs(
                **{f"raw_{name}": field_at(f"{name}_at") for name in ("id", *_COLUMNS)}
            ),
        )
    )
    typed_df = fields_df.select(
        "*",
        *aliased_exprs(
            source_id=whole_number("raw_id"),
            time=day_month_year("raw_obsdate"),
            medcodeid="raw_medcodeid",
            value=decimal_number("raw_value"),
            numunitid=whole_number("raw_numunitid"),
        ),
    )
    reason_expr = """CASE
        WHEN id_source IS NULL THEN if(length(line) > 0, 'no_id_column', 'no_header')
        WHEN line_no = 1 THEN NULL
        WHEN size(fields) != n_columns THEN 'field_count'
        WHEN source_id IS NULL THEN 'bad_id'
        WHEN raw_numunitid IS NOT NULL AND numunitid IS NULL THEN 'bad_unit'
        WHEN raw_value IS NOT NULL AND value IS NULL THEN 'bad_value'
    END"""
    return typed_df.selectExpr("*", f"{reason_expr} AS reason").selectExpr(
        *schemas.column_types(ACCEPTED_SCHEMA),
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
        """CASE WHEN line_no = 1 THEN if(reason IS NULL, 'loaded', 'skipped')
                ELSE if(reason IS NULL, 'accepted', 'rejected') END AS outcome""",
        *keep,
    )
