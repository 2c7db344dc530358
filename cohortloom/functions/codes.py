"""SQL expressions for building and parsing event codes.

A raw observation is coded `medcodeid//<id>`. Mapping turns that into `<kind>//<term>//<source code>`,
where the kind is LAB, MEDICAL, MEASUREMENT or PRESCRIPTION. Terms may contain slashes. The birth
event code has no separators.
"""

from __future__ import annotations

from collections.abc import Iterable

from cohortloom.functions.sql import any_of, is_in, quote

BIRTH_CODE = "MEDS_BIRTH"
OBSERVATION_PREFIX = "medcodeid//"
PRODUCT_PREFIX = "prodcodeid//"

# Integer sort key within a timeline: birth first, then undated events, then dated events by day.
TIMELINE_SORT_KEY = f"""CASE WHEN code = '{BIRTH_CODE}' THEN -2147483647
    WHEN time IS NULL THEN -2147483646 ELSE unix_date(date(time)) END"""

# Codelist terms for lab tests. Spelling must match the codelists exactly.
LAB_TERMS = (
    "MVC",
    "CRP",
    "Hemoglobin",
    "TIBC",
    "HbA1c",
    "plasma_viscosity",
    "ESR",
    "GGT",
    "lymphocyte",
    "platelets",
    "AST",
    "ALP",
    "ferritin",
    "MCH",
    "calcium_serum",
    "neutrophils",
    "h_p_ylori",
    "glucose",
    "cholesterol_triglycerides",
    "bilirubin",
    "anti_ttg",
    "plasma_proteins",
    "BP",
    "amylase",
    "ALT",
    "urea_serum",
    "CA125",
    "creatinine_serum",
    "albumin_serum",
    "WCC",
    "creatinine_urine",
    "iron",
)

# Codelist terms for body measurements, which curators review along with the lab tests.
BODY_TERMS = ("height", "weight", "bmi")

# Drinking and smoking statuses. Any term containing one of these is a lifestyle term.
LIFESTYLE_TERMS = (
    "Non-drinker",
    "Drinker - unspecified",
    "Drinker - within limits",
    "Drinker - excess/disorder",
    "current or ex-smoker",
    "current smoker",
    "ex-smoker",
    "nicotine or tobacco use",
    "non-smoker",
)

# Prefixes of non-clinical Read codes: occupations, administration and local codes.
EXCLUDED_READ_PREFIXES = ("0", "9", "EMI", "^ES")


def diagnosis_term(cancer_type: str) -> str:
    return f"{cancer_type}_cancer"


def diagnosis_code(cancer_type: str) -> str:
    return f"MEDICAL//{diagnosis_term(cancer_type)}//"


def is_recorded(column: str, cancer_type: str) -> str:
    """Return a predicate that excludes the synthetic birth and diagnosis events added by a study."""
    return f"(NOT {is_in(column, [BIRTH_CODE, diagnosis_code(cancer_type)])})"


def raw_code(medcodeid: str) -> str:
    return f"concat('{OBSERVATION_PREFIX}', {medcodeid})"


def extract_medcodeid(column: str) -> str:
    """Extract the medical code ID verbatim from a raw observation code; null for any other code."""
    suffix = f"substr({column}, {len(OBSERVATION_PREFIX) + 1})"
    return f"CASE WHEN startswith({column}, '{OBSERVATION_PREFIX}') THEN {suffix} END"


def event_code(kind: str, term: str, source_code: str) -> str:
    return f"concat({kind}, '//', {term}, '//', {source_code})"


def code_kind(column: str) -> str:
    """Extract the first segment of a code, or the whole code if it has no separator."""
    return f"substring_index({column}, '//', 1)"


def code_term(column: str) -> str:
    """Extract the term between the first and last separators, or the whole code if it has no separator."""
    suffix = f"substr({column}, instr({column}, '//') + 2)"
    return f"""CASE
        WHEN NOT contains({column}, '//') THEN {column}
        WHEN NOT contains({suffix}, '//') THEN {suffix}
        ELSE left({suffix}, length({suffix}) - length(substring_index({column}, '//', -1)) - 2)
    END"""


def term_identifier(column: str) -> str:
    """Strip slashes from a term to get the key used for its value profiles and bounds."""
    return f"replace({column}, '/', '')"


def term_kind(column: str, lab_terms: Iterable[str] = LAB_TERMS) -> str:
    """Classify a codelist term as LAB if it is a lab test and MEDICAL otherwise."""
    return f"if({is_in(column, lab_terms)}, 'LAB', 'MEDICAL')"


def is_lifestyle(column: str, statuses: Iterable[str] = LIFESTYLE_TERMS) -> str:
    return any_of(f"contains({column}, {quote(status)})" for status in statuses)


def is_excluded_read_code(
    column: str, prefixes: Iterable[str] = EXCLUDED_READ_PREFIXES
) -> str:
    return any_of(f"startswith({column}, {quote(prefix)})" for prefix in prefixes)


def read_heading(column: str) -> str:
    """Roll a Read code up to its third-level heading, e.g. `44J3.00` to `44J..00`."""
    return f"concat(left({column}, 3), '..00')"
