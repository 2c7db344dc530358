"""Case-control matching on practice, gender and birth year.

All functions take `patients`, the cases and potential controls from `cohort.get_eligible_patients`.
A control is a candidate for a case with the same practice and gender born within `yob_window` years;
nulls never match. Candidates are sampled in order of a pair hash (the `lot` column), the MD5 of
`<seed>:<case>:<control>`.

The hash depends on both ids, so it must be computed for every candidate pair, but few pairs need to
be kept. Candidates are counted first to derive a hash threshold. The join emits only pairs below
that threshold, so its output scales with the number of patients rather than pairs. Large practices
are split into tiles of bounded size to distribute the work across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.session import parallelism, register_pickle_by_value
from cohortloom.sources.scratch import materialize

register_pickle_by_value(__name__)

STRATUM_KEY = ["e_pracid", "gender"]
CELL_KEY = [*STRATUM_KEY, "yob"]
TILE_SIDE = 500

_STRATUM_WINDOW = f"PARTITION BY {', '.join(STRATUM_KEY)}"

# These set the number of pairs per stratum in each iteration of `match_without_reuse`.
_PAIRS_PER_PERSON = 8
_MIN_BATCH_PAIRS = 50_000


def count_candidates(
    patients: DataFrame, yob_windows: Iterable[int] = (0, 1, 3, 5, 10)
) -> DataFrame:
    """Count each case's candidates as `within_<years>` for every window, without generating pairs."""
    count_exprs = {
        f"within_{years}": _control_count_expr(years) for years in yob_windows
    }
    candidate_counts = _compute_cell_sizes(_filter_matchable(patients)).select(
        *CELL_KEY, *aliased_exprs(**count_exprs)
    )
    return join_lookup(
        patients.filter("is_case = 1"), candidate_counts, CELL_KEY, "left"
    ).selectExpr(
        "subject_id AS case_id",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
    )


def sample_controls(
    patients: DataFrame,
    controls_per_case: int = 5,
    yob_window: int = 3,
    seed: int = 42,
    shortlist: float | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Sample each case's candidates with the lowest hashes, returning `case_id, control_id, draw_rank, yob_gap`.

    A control may be matched to several cases. About `shortlist` candidates per case are ranked. A case
    with too few shortlisted candidates is resampled from all of its candidates, so the result
    depends on neither `shortlist` nor `tile_side`.
    """
    shortlist = shortlist or 3 * controls_per_case + 15
    patients = _filter_matchable(patients)
    cells = _compute_cell_sizes(patients).select(
        *CELL_KEY,
        *aliased_exprs(
            n_candidates=_control_count_expr(yob_window),
            **_tile_count_exprs(yob_window, tile_side),
        ),
    )
    tiled = join_lookup(patients, cells, CELL_KEY)

    def sample_candidates(pool: DataFrame, fraction_expr: str) -> DataFrame:
        pairs = match_candidates(
            pool, yob_window, seed, fraction_expr, carry=["n_candidates"], how="left"
        )
        ranked = pairs.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY case_id ORDER BY lot NULLS LAST) AS draw_rank",
        )
        is_undersampled = f"count(control_id) OVER (PARTITION BY case_id) < least(n_candidates, {controls_per_case})"
        top_pairs = ranked.filter(f"draw_rank <= {controls_per_case}").selectExpr(
            "case_id",
            "control_id",
            "draw_rank",
            "yob_gap",
            f"{is_undersampled} AS is_short",
        )
        return materialize(top_pairs, "draw")

    sampled = sample_candidates(tiled, f"try_divide({shortlist}, n_candidates)")
    undersampled = sampled.filter("is_short")
    if not undersampled.isEmpty():
        retry_cases = tiled.join(
            undersampled.selectExpr("case_id AS subject_id"), "subject_id", "left_semi"
        )
        sampled = sampled.filter("NOT is_short").union(
            sample_candidates(retry_cases.unionByName(tiled.filter("is_case = 0")), "1")
        )
    return sampled.filter("control_id IS NOT NULL").drop("is_short")


def match_candidates(
    tiled: DataFrame,
    yob_window: int,
    seed: int,
    fraction_expr: str,
    carry: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return the candidate pairs whose hash (`lot`) falls in the lowest `fraction_expr` of the hash space.

    `tiled` holds the patients with their stratum's tile counts. `fraction_expr` is a SQL expression over
    the case columns and `yob_gap`, and `carry` lists the case columns to keep. Each case is replicated to
    the control tiles of every birth year in its window, which allows an equi-join. With `how="left"`,
    a tile with no match for a case produces a row with a null control.
    """
    # Encode the fraction as a hex digest prefix; 'g' sorts after every digest.
    hash_threshold = (
        "if(share >= 1, 'g', lpad(lower(hex(floor(share * pow(16, 12)))), 12, '0'))"
    )
    cases = (
        tiled.filter("is_case = 1")
        .selectExpr("*", f"explode(sequence({-yob_window}, {yob_window})) AS yob_gap")
        .selectExpr(
            "*",
            f"double({fraction_expr}) AS share",
            f"{_explode_tiles_expr('control_tiles')} AS control_tile",
        )
        .filter("share > 0")
        .select(
            *dict.fromkeys([*STRATUM_KEY, *carry]),
            "yob_gap",
            "control_tile",
            *aliased_exprs(
                yob="yob + yob_gap",
                case_tile=_tile_id_expr("case_tiles"),
                case_id="subject_id",
                lot_prefix=f"concat('{seed:d}:', subject_id, ':')",
                lot_limit=hash_threshold,
            ),
        )
    )
    controls = tiled.filter("is_case = 0").select(
        *CELL_KEY,
        *aliased_exprs(
            case_tile=_explode_tiles_expr("case_tiles"),
            control_tile=_tile_id_expr("control_tiles"),
            control_id="subject_id",
            control_text="string(subject_id)",
        ),
    )
    join_keys = [*CELL_KEY, "case_tile", "control_tile"]
    num_partitions = parallelism(tiled.sparkSession)
    cases = cases.repartition(num_partitions, *join_keys).alias("cases")
    controls = controls.repartition(num_partitions, *join_keys).alias("controls")
    join_condition = " AND ".join(
        f"cases.{name} = controls.{name}" for name in join_keys
    )
    pair_hash = "md5(concat(lot_prefix, control_text))"
    pairs = cases.join(
        controls.hint("merge"),
        F.expr(f"{join_condition} AND {pair_hash} < lot_limit"),
        how,
    )
    return pairs.selectExpr(
        "case_id",
        "control_id",
        "yob_gap",
        f"{pair_hash} AS lot",
        *(f"cases.{name}" for name in carry),
    )


def match_without_reuse(
    patients: DataFrame,
    controls_per_case: int = 5,
    yob_window: int = 3,
    seed: int = 42,
    pairs_per_task: int = 1_000_000,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Match greedily without replacement, ordering pairs by birth year gap and then by hash.

    Each iteration matches the next batch of every stratum's pairs in that order, up to roughly
    `pairs_per_task`. Used controls and fully matched cases are then removed, so most of the remaining
    pairs are never generated. The result is the same as that of a single pass over all pairs.
    """
    pending = _filter_matchable(patients).selectExpr(
        "*", f"if(is_case = 1, {controls_per_case}, 1) AS places", "0D AS reached"
    )
    match_batches = []
    group_keys = [*STRATUM_KEY, "year"]
    while True:
        cells = materialize(
            _plan_next_batch(pending, yob_window, pairs_per_task, tile_side), "strata"
        )
        # While a batch contains only pairs with the same birth year, each year can be matched independently.
        tiled = join_lookup(pending, cells, CELL_KEY).selectExpr(
            "*", "if(horizon <= 1, yob, 0) AS year"
        )
        batch = match_candidates(
            tiled,
            yob_window,
            seed,
            "horizon - abs(yob_gap)",
            carry=[*group_keys, "places"],
        )
        grouped = batch.repartition(
            parallelism(patients.sparkSession), *group_keys
        ).groupBy(*group_keys)
        accepted = materialize(
            grouped.applyInArrow(_match_greedily, batch.schema), "matches"
        )
        match_batches.append(accepted)
        is_unfinished = f"horizon < {yob_window + 1}"
        if cells.filter(is_unfinished).isEmpty():
            break
        match_counts = (
            accepted.selectExpr("explode(array(case_id, control_id)) AS subject_id")
            .groupBy("subject_id")
            .count()
        )
        remaining = (
            tiled.filter(is_unfinished)
            .join(match_counts, "subject_id", "left")
            .selectExpr(
                "subject_id",
                "is_case",
                *CELL_KEY,
                "int(places - coalesce(count, 0)) AS places",
                "horizon AS reached",
            )
        )
        pending = materialize(remaining.filter("places > 0"), "unmatched")
    return reduce(DataFrame.unionByName, match_batches).selectExpr(
        "control_id",
        "case_id",
        "row_number() OVER (PARTITION BY case_id ORDER BY abs(yob_gap), lot) AS draw_rank",
        "yob_gap",
    )


def _plan_next_batch(
    pending: DataFrame, yob_window: int, pairs_per_task: int, tile_side: int
) -> DataFrame:
    """Return each cell with its stratum's `horizon`, the upper bound on the pair sort key for the next batch.

    A pair's sort key is its birth year gap plus its hash as a fraction. No pending pair sorts before
    `reached`, the previous batch's upper bound, and hashes are uniformly distributed above it.
    """
    gaps = range(yob_window + 1)
    n_patients = f"sum(n_cases + n_controls) OVER ({_STRATUM_WINDOW})"
    cells = _compute_cell_sizes(pending, reached="max(reached)").select(
        "*",
        *aliased_exprs(**{f"within_{gap}": _control_count_expr(gap) for gap in gaps}),
    )
    strata = cells.select(
        *CELL_KEY,
        "reached",
        *aliased_exprs(
            n_candidates=f"within_{yob_window}",
            budget=f"least({pairs_per_task}, greatest({_MIN_BATCH_PAIRS}, {_PAIRS_PER_PERSON} * {n_patients}))",
            **{
                f"pairs_{gap}": f"sum(double(n_cases) * within_{gap}) OVER ({_STRATUM_WINDOW})"
                for gap in gaps
            },
            **_tile_count_exprs(yob_window, tile_side),
        ),
    )

    def build_when_clause(gap: int) -> str:
        start = f"greatest(reached, {gap})"
        n_closer_pairs = f"pairs_{gap - 1}" if gap else "0"
        covered_fraction = (
            f"(budget - {n_closer_pairs}) / (pairs_{gap} - {n_closer_pairs})"
        )
        return f"WHEN pairs_{gap} > budget THEN {start} + ({gap + 1} - {start}) * {covered_fraction}"

    upper_bound = (
        f"CASE {' '.join(map(build_when_clause, gaps))} ELSE {yob_window + 1} END"
    )
    return strata.selectExpr(
        *CELL_KEY,
        "n_candidates",
        "case_tiles",
        "control_tiles",
        f"{upper_bound} AS horizon",
    )


def _match_greedily(pairs: pa.Table) -> pa.Table:
    """Accept a batch's pairs in order, skipping used controls and fully matched cases."""
    distance = pa.array(abs(pairs["yob_gap"].to_numpy()))
    pairs = pairs.combine_chunks().append_column("distance", distance)
    pairs = pairs.sort_by([("distance", "ascending"), ("lot", "ascending")])
    case_ids = pairs["case_id"].to_numpy().tolist()
    control_ids = pairs["control_id"].to_numpy().tolist()
    remaining_capacity = dict(zip(case_ids, pairs["places"].to_numpy().tolist()))
    used_controls, accepted_indices = set(), []
    for index, (case_id, control_id) in enumerate(zip(case_ids, control_ids)):
        if remaining_capacity[case_id] and control_id not in used_controls:
            remaining_capacity[case_id] -= 1
            used_controls.add(control_id)
            accepted_indices.append(index)
    return pairs.drop_columns("distance").take(accepted_indices)


def _filter_matchable(patients: DataFrame) -> DataFrame:
    return patients.dropna(subset=CELL_KEY).selectExpr(
        "subject_id", "is_case", *STRATUM_KEY, "bigint(yob) AS yob"
    )


def _compute_cell_sizes(patients: DataFrame, **extra_aggs: str) -> DataFrame:
    return patients.groupBy(*CELL_KEY).agg(
        *aliased_exprs(
            n_cases="sum(is_case)", n_controls="sum(1 - is_case)", **extra_aggs
        )
    )


def _control_count_expr(years: int) -> str:
    return f"sum(n_controls) OVER ({_STRATUM_WINDOW} ORDER BY yob RANGE BETWEEN {years} PRECEDING AND {years} FOLLOWING)"


def _tile_count_exprs(yob_window: int, tile_side: int) -> dict[str, str]:
    """Build expressions for a stratum's case and control tile counts, targeting `tile_side` of each per tile."""
    return {
        "case_tiles": f"max(n_cases) OVER ({_STRATUM_WINDOW}) * {2 * yob_window + 1} DIV {tile_side} + 1",
        "control_tiles": f"max(n_controls) OVER ({_STRATUM_WINDOW}) DIV {tile_side} + 1",
    }


def _tile_id_expr(tile_count_col: str) -> str:
    return f"pmod(xxhash64(subject_id), {tile_count_col})"


def _explode_tiles_expr(tile_count_col: str) -> str:
    return f"explode(sequence(0L, {tile_count_col} - 1))"
