"""Frequent itemset and sequential pattern mining over conditions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.session import parallelism
from cohortloom.sources.scratch import materialize


def frequent_term_sets(
    conditions: DataFrame,
    max_size: int = 4,
    min_patients: int = 10,
    min_percent: int = 1,
) -> DataFrame:
    """Return the sets of 2 to `max_size` terms that meet the minimum support, with their lift over independence."""
    # Sort each patient's terms by name, so that every subset appears exactly once as a subsequence.
    histories = conditions.groupBy("subject_id").agg(
        *aliased_exprs(
            steps="transform(sort_array(collect_set(term)), (term, at) -> struct(at, term))",
            counted="true",
        )
    )
    histories = _repartition_histories(histories)
    n_patients = histories.count()
    singletons, *larger_itemsets = _mine_sequences_by_length(
        histories, max_size, max(min_patients, n_patients * min_percent / 100)
    )
    term_support = singletons.selectExpr(
        "chain[0] AS term", f"n_counted / {max(n_patients, 1)} AS share"
    )
    itemset_terms = reduce(DataFrame.union, larger_itemsets).selectExpr(
        "chain AS terms", "n_counted AS n_patients", "explode(chain) AS term"
    )
    return (
        join_lookup(itemset_terms, term_support, "term")
        .groupBy("terms", "n_patients")
        .agg(
            *aliased_exprs(
                lift=f"n_patients / {max(n_patients, 1)} / exp(sum(ln(share)))"
            )
        )
    )


def mine_frequent_sequences(
    onsets: DataFrame, n_cases: int, min_percent: int = 1
) -> DataFrame:
    """Return the three-term onset sequences that meet the minimum support among cases, with case and control counts."""
    histories = onsets.groupBy("subject_id").agg(
        *aliased_exprs(
            steps="sort_array(collect_list(struct(unix_date(onset) AS at, term)))",
            counted="any(is_case = 1)",
        )
    )
    triples = _mine_sequences_by_length(
        _repartition_histories(histories), 3, max(1, n_cases * min_percent / 100)
    )[-1]
    return triples.selectExpr(
        *(
            f"chain[{index}] AS {name}_term"
            for index, name in enumerate(("first", "second", "third"))
        ),
        "n_counted AS n_cases",
        "n_others AS n_controls",
    )


def _repartition_histories(histories: DataFrame) -> DataFrame:
    num_partitions = parallelism(histories.sparkSession)
    return materialize(
        histories.repartition(num_partitions, "subject_id").drop("subject_id"),
        "histories",
    )


def _mine_sequences_by_length(
    histories: DataFrame, max_length: int, min_support: float
) -> list[DataFrame]:
    """Return, for each length, the term sequences that occur in at least `min_support` `counted` histories.

    A history's `steps` are its distinct terms sorted by `at`, so their number is bounded by the number
    of codelist terms. A history contains a sequence if `at` strictly increases along it. Only frequent
    sequences are extended (Apriori pruning), and counts are partially aggregated before the shuffle, so
    the combinations within a history are never materialised or shuffled.
    """
    frequent_by_length = []
    exploded_steps = histories.selectExpr("*", "posexplode(steps) AS (place, step)")
    later_positions = "explode(sequence(place + 1, size(steps) - 1))"
    candidates = exploded_steps.selectExpr("*", "array(step.term) AS chain")
    for _ in range(max_length):
        counts = candidates.groupBy("chain").agg(
            *aliased_exprs(
                n_counted="count_if(counted)", n_others="count_if(NOT counted)"
            )
        )
        frequent_by_length.append(
            materialize(counts.filter(f"n_counted >= {min_support}"), "chains")
        )
        candidates = (
            join_lookup(
                candidates, frequent_by_length[-1].select("chain"), "chain", "left_semi"
            )
            .filter("place + 1 < size(steps)")
            .selectExpr(
                "counted", "steps", "chain", "step.at", f"{later_positions} AS place"
            )
            .selectExpr("*", "steps[place] AS step")
            .filter("step.at > at")
            .selectExpr(
                "counted",
                "steps",
                "place",
                "step",
                "concat(chain, array(step.term)) AS chain",
            )
        )
    return frequent_by_length
