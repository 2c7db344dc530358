"""Case identification, control eligibility and cohort assembly."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cohortloom.functions.dates import day_month_name_year
from cohortloom.functions.sql import quote
from cohortloom.operators.ranking import first_per_key, join_first_per_key
from cohortloom.sources.schemas import require_columns


def deduplicate_patients(patients: DataFrame) -> DataFrame:
    """Deduplicate patients by `subject_id`, keeping the first row in file order."""
    return first_per_key(
        patients.withColumnRenamed("e_patid", "subject_id"), ["subject_id"]
    )


def standardize_registry(registry: DataFrame) -> DataFrame:
    """Return one row per registered tumour, with `cancerdate` cast to a date."""
    return registry.selectExpr(
        "epatid AS subject_id", "site", "date(cancerdate) AS cancerdate"
    )


def discover_cases(tumours: DataFrame, site: str, start_date: date) -> DataFrame:
    """Return diagnoses that match `site` exactly, on or after `start_date`, as input for `screen_patients`."""
    qualifying_tumours = tumours.filter(
        f"site = {quote(site)} AND cancerdate >= date'{start_date}'"
    )
    return qualifying_tumours.selectExpr(
        "subject_id",
        "false AS is_listed",
        "int(NULL) AS listed_gender",
        "int(NULL) AS listed_yob",
    )


def predefined_cases(case_list: DataFrame, cancer_type: str) -> DataFrame:
    """Return the rows flagged for `cancer_type`, with gender and birth year, as input for `screen_patients`.

    Any gender other than exactly `male` is encoded as 2. An invalid date or age gives a null birth year.
    """
    require_columns(case_list, [cancer_type], "the case list")
    return case_list.filter(f"`{cancer_type}` = 1").selectExpr(
        "epatid AS subject_id",
        "row_no AS precedence",
        "true AS is_listed",
        "if(gender = 'male', 1, 2) AS listed_gender",
        f"""CASE WHEN ageatindex BETWEEN 0 AND 150
            THEN int(year({day_month_name_year("cancerdate")}) - ageatindex) END AS listed_yob""",
    )


def screen_patients(
    patients: DataFrame, used_subjects: DataFrame, cases: DataFrame, tumours: DataFrame
) -> DataFrame:
    """Return one row per patient, with their matching variables and the first `role` that applies.

    - `used`: already included in another study. All other patients are available.
    - `case`: present in `cases`. A predefined case takes its gender and birth year from its first case list row.
    - `other_tumour`: has a tumour of any site or date.
    - `pool`: eligible to be sampled as a control.
    """
    joined = join_first_per_key(
        "subject_id",
        patients.selectExpr(
            "e_patid AS subject_id",
            "row_no AS precedence",
            "row_no",
            "e_pracid",
            "gender",
            "yob",
        ),
        used_subjects.selectExpr("subject_id", "true AS is_used"),
        cases,
        tumours.selectExpr("subject_id", "true AS has_tumour"),
    )
    return joined.filter("row_no IS NOT NULL").selectExpr(
        "subject_id",
        "e_pracid",
        "if(is_listed AND is_used IS NULL, listed_gender, gender) AS gender",
        "if(is_listed AND is_used IS NULL, listed_yob, yob) AS yob",
        """CASE WHEN is_used THEN 'used' WHEN is_listed IS NOT NULL THEN 'case'
                WHEN has_tumour THEN 'other_tumour' ELSE 'pool' END AS role""",
    )


def get_eligible_patients(screened_patients: DataFrame) -> DataFrame:
    """Return the cases and the control pool with an `is_case` flag, as input for matching."""
    return screened_patients.filter("role IN ('case', 'pool')").selectExpr(
        "* EXCEPT (role)", "int(role = 'case') AS is_case"
    )


def build_cohort(cases: DataFrame, pairs: DataFrame, site: str) -> DataFrame:
    """Union all cases, matched or not, with the distinct sampled controls."""
    controls = pairs.select("control_id").distinct()
    return cases.selectExpr(
        "subject_id", "1 AS is_case", f"{quote(site)} AS site"
    ).unionByName(
        controls.selectExpr(
            "control_id AS subject_id", "0 AS is_case", "'Control' AS site"
        )
    )
