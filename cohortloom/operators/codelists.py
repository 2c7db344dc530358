"""Map raw medical codes to readable event codes using curated codelists and the medical dictionary.

A medical code gets its term from the first matching tier:

1. a codelist contains the code in `medcodes`;
2. a codelist contains its Read code in `readcodelist`;
3. a codelist contains the code in `medcodes2`;
4. its Read code is rolled up to a heading, unless it is non-clinical.

Within a tier, the first codelist takes precedence. Tiers are resolved once per code, in tables whose
size is independent of the number of records, so events need only a single join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cohortloom.functions import codes
from cohortloom.functions.sql import aliased_exprs, is_in, quote
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import first_per_key, union_all
from cohortloom.sources.schemas import require_columns

MEDICAL_LISTS = ("medcodes", "readcodelist", "medcodes2")
READ_TIER = 2
ROLLUP_TIER = 4

IS_CONDITION = f"(kind = 'MEDICAL' AND tier < {ROLLUP_TIER})"
IS_LAB_RESULT = "(kind = 'LAB' AND numeric_value IS NOT NULL)"

# Characters to trim from each code in a serialized list such as ['11', "12"].
_LIST_PUNCTUATION = " '\"[]"


def explode_codelists(
    codelists: DataFrame, list_columns: Sequence[str] = MEDICAL_LISTS
) -> DataFrame:
    """Explode `list_columns` into one `row_no, term, tier, code` row per code, with tiers numbered from 1."""
    tier_structs = ", ".join(
        f"struct({tier} AS tier, {column} AS packed)"
        for tier, column in enumerate(list_columns, 1)
    )
    return (
        codelists.filter("medicalterm IS NOT NULL")
        .selectExpr("row_no", "medicalterm AS term", f"inline(array({tier_structs}))")
        .selectExpr("row_no", "term", "tier", "explode(split(packed, ',')) AS piece")
        .selectExpr(
            "row_no",
            "term",
            "tier",
            f"btrim(piece, {quote(_LIST_PUNCTUATION)}) AS code",
        )
        .filter("code != ''")
    )


def expand_codelists(
    codelists: DataFrame, lab_terms: Iterable[str] = codes.LAB_TERMS
) -> DataFrame:
    """Return one row per tier and code, with the first term that lists it and the resulting event code."""
    mapped_code = codes.event_code(codes.term_kind("term", lab_terms), "term", "code")
    return first_per_key(explode_codelists(codelists), ["tier", "code"]).selectExpr(
        "tier", "code", "term", f"{mapped_code} AS mapped_code"
    )


def get_dictionary_field(dictionary: DataFrame, column: str, alias: str) -> DataFrame:
    """Return the first non-null `column` value per `medcodeid`, named `alias`. Codes without one are omitted."""
    non_null_rows = dictionary.filter(f"medcodeid IS NOT NULL AND {column} IS NOT NULL")
    return first_per_key(
        non_null_rows.selectExpr("row_no", "medcodeid", f"{column} AS {alias}"),
        ["medcodeid"],
    ).drop("row_no")


def build_code_map(
    codelists: DataFrame,
    dictionary: DataFrame,
    read_column: str = "cleansedreadcode",
    excluded_prefixes: Iterable[str] = codes.EXCLUDED_READ_PREFIXES,
) -> DataFrame:
    """Build a lookup from each mappable `medcodeid` to its `tier`, `term` and `source_code`.

    The source code is the key that matched, which in tier 2 is the Read code. If the dictionary has
    several Read codes for a medical code, the first is used.
    """
    entries = explode_codelists(codelists).selectExpr(
        "code", "struct(tier, row_no, term, code AS source_code) AS listed"
    )
    rollup_expr = f"""CASE WHEN NOT {codes.is_excluded_read_code("code", excluded_prefixes)} THEN struct(
        {ROLLUP_TIER} AS tier, row_no, {codes.read_heading("code")} AS term, medcodeid AS source_code) END"""
    read_codes = dictionary.selectExpr(
        "row_no", "medcodeid", f"{read_column} AS code"
    ).dropna()
    candidates = union_all(
        entries.filter(f"listed.tier != {READ_TIER}").withColumnRenamed(
            "code", "medcodeid"
        ),
        read_codes.join(
            entries.filter(f"listed.tier = {READ_TIER}"), "code", "left"
        ).selectExpr(
            "medcodeid",
            f"struct(row_no, coalesce(listed, {rollup_expr}) AS claim) AS by_read_code",
        ),
    )
    best_matches = candidates.groupBy("medcodeid").agg(
        *aliased_exprs(best="least(min(listed), min(by_read_code).claim)")
    )
    return best_matches.filter("best IS NOT NULL").selectExpr(
        "medcodeid", "best.tier", "best.term", "best.source_code"
    )


def map_codes(
    events: DataFrame,
    code_map: DataFrame,
    lab_terms: Iterable[str] = codes.LAB_TERMS,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Replace each raw code with its event code, and add that code's `kind`, `term` and `tier`.

    A rolled-up event is a MEASUREMENT if it has a value and MEDICAL otherwise. Unmapped events are
    dropped unless `keep_unmapped` is set, in which case they have nulls in all four columns.
    """
    if "medcodeid" not in events.columns:
        events = events.selectExpr(
            "*", f"{codes.extract_medcodeid('code')} AS medcodeid"
        )
    lookup = code_map.selectExpr("*", f"{is_in('term', lab_terms)} AS is_lab")
    kind_expr = f"if(tier = {ROLLUP_TIER} AND numeric_value IS NOT NULL, 'MEASUREMENT', if(is_lab, 'LAB', 'MEDICAL'))"
    return join_lookup(
        events, lookup, "medcodeid", "left" if keep_unmapped else "inner"
    ).selectExpr(
        "* EXCEPT (medcodeid, code, is_lab, source_code)",
        f"{codes.event_code(kind_expr, 'term', 'source_code')} AS code",
        f"{kind_expr} AS kind",
    )


def with_code_parts(events: DataFrame) -> DataFrame:
    """Add `kind` and `term` by parsing `code`, since stored events have no separate columns for them."""
    return events.selectExpr(
        "*", f"{codes.code_kind('code')} AS kind", f"{codes.code_term('code')} AS term"
    )


def read_vocabulary(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary's clinical headings for the top three Read levels, as `code, term`."""
    require_columns(dictionary, ["cleansedreadcode", "term"], "the medical dictionary")
    headings = dictionary.filter(r"cleansedreadcode RLIKE r'(?s)^[^09]..\.\.00\z'")
    return headings.selectExpr("cleansedreadcode AS code", "term")
