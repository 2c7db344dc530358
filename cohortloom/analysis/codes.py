"""Reports for codelist curators: mapping coverage, unmapped codes and conflicts between codelists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cohortloom.functions.codes import extract_medcodeid
from cohortloom.functions.sql import inline_rows, aliased_exprs, quote, sum_where
from cohortloom.operators import codelists as lists
from cohortloom.operators.components import connected_components
from cohortloom.operators.joins import join_lookup
from cohortloom.sources.scratch import materialize

# Maps each coverage bucket to its tier; a code with a null tier is unmapped.
COVERAGE_BUCKETS = {
    "medcodes": 1,
    "readcodelist": 2,
    "medcodes2": 3,
    "read_code_only": 4,
    "unmapped": "NULL",
}


def distinct_raw_codes(events: DataFrame) -> DataFrame:
    """Return each `medcodeid` in the unmapped events with its `n_events`. Birth events and null codes are dropped."""
    counts = events.groupBy("code").count()
    return counts.selectExpr(
        f"{extract_medcodeid('code')} AS medcodeid", "count AS n_events"
    ).dropna()


def mapping_coverage(
    raw_codes: DataFrame,
    codelists: DataFrame,
    dictionary: DataFrame,
    read_column: str = "originalreadcode",
    excluded_prefixes: Iterable[str] = (),
) -> DataFrame:
    """Count the distinct codes in each of `COVERAGE_BUCKETS`.

    By default, coverage is measured against the original Read codes, including administrative ones.
    To match the behaviour of the mapping step, pass `cleansedreadcode` and `EXCLUDED_READ_PREFIXES`.
    """
    code_map = lists.build_code_map(
        codelists, dictionary, read_column, excluded_prefixes
    )
    count_exprs = {
        bucket: f"count_if(tier <=> {tier})"
        for bucket, tier in COVERAGE_BUCKETS.items()
    }
    totals = raw_codes.join(code_map, "medcodeid", "left").agg(
        *aliased_exprs(total="count(*)", **count_exprs)
    )
    return totals.selectExpr(
        inline_rows(
            {
                "bucket": quote(name),
                "n_codes": name,
                "share": f"try_divide({name}, total)",
            }
            for name in count_exprs
        )
    )


def compute_crosswalk_funnel(raw_codes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count the codes and events remaining after each step of the ICD-10 mapping."""
    step_conditions = {
        "checked": "true",
        "with_concept": "concept IS NOT NULL",
        "with_map_row": "meaningful IS NOT NULL",
        "meaningful": "meaningful",
    }
    count_exprs = {
        step: f"array(count_if({condition}), {sum_where('n_events', condition)})"
        for step, condition in step_conditions.items()
    }
    totals = raw_codes.join(crosswalk, "medcodeid", "left").agg(
        *aliased_exprs(**count_exprs)
    )
    return totals.selectExpr(
        inline_rows(
            {"step": quote(step), "n_codes": f"{step}[0]", "n_events": f"{step}[1]"}
            for step in step_conditions
        )
    )


def rank_unmapped_codes(
    observations: DataFrame,
    code_map: DataFrame,
    dictionary: DataFrame,
    top_n: int = 100,
) -> DataFrame:
    """Return the `top_n` unmapped codes by observation count for each reason that mapping drops a code."""
    coded_observations = observations.filter("medcodeid IS NOT NULL")
    unmapped = join_lookup(
        coded_observations, code_map.select("medcodeid"), "medcodeid", "left_anti"
    )
    usage = unmapped.groupBy("medcodeid").agg(
        *aliased_exprs(n_observations="count(*)", n_subjects="count(DISTINCT e_patid)")
    )
    reasons = dictionary.groupBy("medcodeid").agg(
        *aliased_exprs(
            reason="if(count(cleansedreadcode) = 0, 'no_read_code', 'excluded_prefix')"
        )
    )
    return (
        usage.join(reasons, "medcodeid", "left")
        .fillna({"reason": "not_in_dictionary"})
        .selectExpr(
            "reason",
            "row_number() OVER (PARTITION BY reason ORDER BY n_observations DESC, medcodeid) AS rank",
            *usage.columns,
        )
        .filter(f"rank <= {top_n}")
    )


def codelist_conflicts(
    codelists: DataFrame, dictionary: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the codes listed under multiple terms, with the highest-priority term and the observation count."""
    entries = lists.explode_codelists(codelists)
    read_codes = lists.get_dictionary_field(dictionary, "cleansedreadcode", "code")
    conflicts = (
        entries.filter(f"tier != {lists.READ_TIER}")
        .selectExpr("*", "code AS medcodeid")
        .unionByName(
            read_codes.join(entries.filter(f"tier = {lists.READ_TIER}"), "code")
        )
        .groupBy("medcodeid")
        .agg(
            *aliased_exprs(
                terms="sort_array(collect_set(term))",
                winning_term="min_by(term, struct(tier, row_no))",
            )
        )
        .filter("size(terms) > 1")
    )
    return _with_observation_counts(conflicts, observations)


def compute_revision_impact(
    observations: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Count the observations and patients whose term differs between two code maps. A null term means unmapped."""
    old_terms = old_map.selectExpr("medcodeid", "term AS old_term")
    new_terms = new_map.selectExpr("medcodeid", "term AS new_term")
    changed_codes = materialize(
        old_terms.join(new_terms, "medcodeid", "full").filter(
            "old_term IS DISTINCT FROM new_term"
        ),
        "changes",
    )
    return (
        join_lookup(observations, changed_codes, "medcodeid")
        .groupBy("old_term", "new_term")
        .agg(
            *aliased_exprs(
                n_observations="count(*)", n_subjects="count(DISTINCT e_patid)"
            )
        )
    )


def find_synonym_groups(
    dictionary: DataFrame, codelists: DataFrame, observations: DataFrame
) -> DataFrame:
    """Group dictionary codes into connected components, linked by shared Read codes or SNOMED CT concepts.

    Returns one row per code. A group with `0 < n_listed < group_size` contains synonyms missing from the codelists.
    """
    valid_entries = dictionary.filter("medcodeid IS NOT NULL")
    link_keys = valid_entries.selectExpr(
        "medcodeid",
        "posexplode(array(cleansedreadcode, snomedctconceptid)) AS (system, key)",
    )
    link_keys = link_keys.filter("key != ''")
    # Link each code to the smallest code with the same key, which connects them without generating all pairs.
    min_codes = link_keys.groupBy("system", "key").agg(
        *aliased_exprs(b="min(medcodeid)")
    )
    components = connected_components(
        join_lookup(link_keys, min_codes, ["system", "key"]).selectExpr(
            "medcodeid AS a", "b"
        )
    )

    listed_codes = lists.explode_codelists(codelists).filter(
        f"tier != {lists.READ_TIER}"
    )
    members = (
        _with_observation_counts(
            valid_entries.select("medcodeid").distinct(), observations
        )
        .join(components.withColumnRenamed("node", "medcodeid"), "medcodeid", "left")
        .join(
            listed_codes.selectExpr("code AS medcodeid", "true AS listed").distinct(),
            "medcodeid",
            "left",
        )
        .selectExpr("*", "coalesce(root, medcodeid) AS group_code")
    )
    members = materialize(members, "synonyms")
    groups = members.groupBy("group_code").agg(
        *aliased_exprs(
            group_size="count(*)",
            n_listed="count(listed)",
            n_observations="sum(n_observations)",
        )
    )
    return join_lookup(
        members.select("medcodeid", "group_code"), groups, "group_code"
    ).select("medcodeid", *groups.columns)


def _with_observation_counts(codes: DataFrame, observations: DataFrame) -> DataFrame:
    counts = observations.groupBy("medcodeid").agg(
        *aliased_exprs(n_observations="count(*)")
    )
    return codes.join(counts, "medcodeid", "left").fillna({"n_observations": 0})
