"""Declared schemas of all input and output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

INPUTS = {
    "observations": "e_patid bigint, obsdate string, medcodeid string, value double, numunitid bigint, "
    "enterdate date",
    "drug_issues": "e_patid bigint, issuedate string, prodcodeid string, duration bigint, enterdate date",
    "patients": "row_no bigint, e_patid bigint, e_pracid bigint, gender int, yob int, dobdate timestamp_ntz, "
    "gen_ethnicity string",
    "cancer_registry": "epatid bigint, site string, cancerdate timestamp_ntz",
    "predefined_cases": "row_no bigint, epatid bigint, gender string, cancerdate string, ageatindex double, "
    "ethnicity string, smokingstatus string, imd bigint",
    "subject_log": "subject_id bigint",
    "source_files": "file_name string, kind string, text_content string, binary_content binary",
    "raw_extract": "file_name string, kind string, text_content string, binary_content binary",
    "codelists": "row_no bigint, medicalterm string, medcodes string, readcodelist string, medcodes2 string, "
    "prodcodes string, dmdcodes string",
    "medical_dictionary": "row_no bigint, medcodeid string, cleansedreadcode string, originalreadcode string, "
    "snomedctconceptid string, term string",
    "icd10_map": "row_no bigint, referencedcomponentid string, active int, mapgroup int, mappriority int, "
    "maptarget string",
    "cleaning_rules": "row_no bigint, identifiertype string, identifier string, unitid bigint, "
    "conversionfactor double, conversionbias double, validmin double, validmax double",
    "lookups": "row_no bigint, list_name string, code string, label string",
}

COHORT = "subject_id bigint, is_case int, site string"
SUBJECT_LOG = "subject_id bigint, study string"
SUBJECTS = (
    "subject_id bigint, is_case int, cancerdate date, site string, e_pracid bigint, region string, gender int, "
    "yob int, ethnicity string, imd bigint, smokingstatus string, split string"
)
RECORD_SPANS = "subject_id bigint, medcodeid string, first_time date, last_time date"
EXTRACTED_EVENTS = (
    "e_patid bigint, time date, numunitid bigint, code string, numeric_value double"
)
FULL_HISTORY = (
    "e_patid bigint, time date, code string, numeric_value double, numunitid bigint"
)
EVENTS = (
    "subject_id bigint, time date, code string, numeric_value double, numunitid bigint"
)
CLEANED_SHARD = "subject_id bigint, time timestamp_ntz, code string, numeric_value float, text_value string"
SHARD = f"{CLEANED_SHARD}, numunitid bigint"
DRUG_SHARD = "subject_id bigint, time date, code string, numeric_value double"
CHARTS = (
    "subject_id bigint, source string, time date, raw_code string, description string, numeric_value double, "
    "numunitid bigint, unit_name string, duration bigint"
)
OUTLIER_BOUNDS = "identifier string, n bigint, median double, std double, lower_bound double, upper_bound double"
PROFILE = (
    "identifier string, numunitid bigint, count bigint, min double, max double, mean double, "
    + ", ".join(f"quantile_{percent} double" for percent in range(10, 100, 10))
)
RULES_TEMPLATE = (
    "identifiertype string, identifier string, unitid bigint, unitname string, mean double, targetunit string, "
    "conversionfactor string, validmin string, validmax string, count bigint, min double, max double, "
    "quantile_10 double, quantile_90 double"
)

# Shard folder name for each split.
SPLIT_DIRS = {"train": "train", "val": "tuning", "test": "held_out"}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def column_types(schema: str) -> dict[str, str]:
    """Parse one of the DDL strings above into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(", "))


def require_columns(df: DataFrame, columns: list[str], description: str) -> None:
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SchemaError(f"{description} lacks the column(s) {', '.join(missing)}")


def conform(
    df: DataFrame,
    schema: str,
    description: str = "the table",
    keep_others: bool = False,
) -> DataFrame:
    """Select the schema's columns and cast them to their declared types. Raise `SchemaError` if any is missing."""
    declared_types = column_types(schema)
    require_columns(df, list(declared_types), description)
    if df.dtypes == list(declared_types.items()):
        return df
    extra_columns = [
        f"`{name}`"
        for name in df.columns
        if keep_others and name.lower() not in declared_types
    ]
    return df.selectExpr(
        *(
            f"cast(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in declared_types.items()
        ),
        *extra_columns,
    )


def conform_leniently(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns, using null for missing columns and values that fail to cast."""
    present = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({f'`{name}`' if name in present else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in column_types(schema).items()
        )
    )
