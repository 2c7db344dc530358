"""Conditional logistic regression for estimating mutually adjusted odds ratios from matched sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.sql import aliased_exprs
from cohortloom.session import register_pickle_by_value
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import create_small_dataframe

register_pickle_by_value(__name__)

_EFFECTS_SCHEMA = "term string, exposed_cases bigint, odds_ratio double"
_STEP_TOLERANCE = 1e-5


def estimate_odds_ratios(
    exposures: DataFrame,
    matched_sets: DataFrame,
    n_cases: int,
    min_percent: int = 5,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Estimate the `odds_ratio` of each term that at least `min_percent` percent of cases are exposed to.

    `exposures` and `matched_sets` come from `analysis.epidemiology`. The coefficients maximise the conditional
    log-likelihood minus `l2_penalty` times half their sum of squares. There is at most one coefficient per term.
    """
    case_counts = exposures.filter("is_case = 1").groupBy("term").count()
    terms = sorted(
        map(
            tuple,
            case_counts.filter(f"count * 100 >= {n_cases * min_percent}").collect(),
        )
    )
    spark = exposures.sparkSession
    if not terms:
        return create_small_dataframe(spark, [], _EFFECTS_SCHEMA)

    term_indices = create_small_dataframe(
        spark,
        [(term, index) for index, (term, _) in enumerate(terms)],
        "term string, place int",
    )
    vectors = (
        exposures.join(F.broadcast(term_indices), "term")
        .groupBy("subject_id")
        .agg(*aliased_exprs(places="collect_list(place)"))
    )
    case_first_expr = "sort_array(collect_list(struct(subject_id != case_id, coalesce(places, array()) AS places))).places"
    members = (
        matched_sets.join(vectors, "subject_id", "left")
        .groupBy("case_id")
        .agg(*aliased_exprs(members=case_first_expr))
    )
    coefficients = _maximise_likelihood(
        materialize(members.select("members"), "sets"), len(terms), l2_penalty
    )
    return create_small_dataframe(
        spark,
        [
            (*term, odds_ratio)
            for term, odds_ratio in zip(terms, np.exp(coefficients).tolist())
        ],
        _EFFECTS_SCHEMA,
    )


def _maximise_likelihood(
    matched_sets: DataFrame, n_terms: int, l2_penalty: float
) -> np.ndarray:
    """Fit the coefficients using Newton's method with step halving. Each evaluation is one pass over the sets."""

    def compute_objective_and_step(beta: np.ndarray) -> tuple[float, np.ndarray]:
        partial_sums = matched_sets.mapInArrow(
            partial(_compute_likelihood_sums, beta), "entry bigint, amount double"
        )
        sums = np.zeros(1 + n_terms + n_terms * n_terms)
        totals = partial_sums.groupBy("entry").sum("amount").toArrow()
        sums[totals[0].to_numpy()] = totals[1].to_numpy()
        information = sums[1 + n_terms :].reshape(
            n_terms, n_terms
        ) + l2_penalty * np.eye(n_terms)
        return sums[0] - l2_penalty * beta @ beta / 2, np.linalg.solve(
            information, sums[1 : 1 + n_terms] - l2_penalty * beta
        )

    coefficients = np.zeros(n_terms)
    objective, step = compute_objective_and_step(coefficients)
    while np.abs(step).max() > _STEP_TOLERANCE:
        next_objective, next_step = compute_objective_and_step(coefficients + step)
        if next_objective >= objective - 1e-12 * abs(objective):
            coefficients = coefficients + step
            objective = next_objective
            step = next_step
        else:
            step = step / 2
    return coefficients + step


def _compute_likelihood_sums(
    coefficients: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's log-likelihood, gradient and information matrix, concatenated into one flat vector."""
    n_terms = len(coefficients)
    sums = np.zeros(1 + n_terms + n_terms * n_terms)
    for batch in filter(len, batches):
        members = batch["members"].flatten()
        set_indices = pc.list_parent_indices(batch["members"]).to_numpy()
        case_indices = np.flatnonzero(np.diff(set_indices, prepend=-1))
        exposures = np.zeros((len(members), n_terms))
        exposures[
            pc.list_parent_indices(members).to_numpy(), members.flatten().to_numpy()
        ] = 1

        log_odds = exposures @ coefficients
        log_probs = (
            log_odds - np.logaddexp.reduceat(log_odds, case_indices)[set_indices]
        )
        weighted = exposures * np.exp(log_probs)[:, None]
        expected = np.add.reduceat(weighted, case_indices)
        information = weighted.T @ exposures - expected.T @ expected
        sums += np.r_[
            log_probs[case_indices].sum(),
            (exposures[case_indices] - expected).sum(axis=0),
            information.ravel(),
        ]
    yield pa.record_batch({"entry": np.arange(len(sums)), "amount": sums})
