"""Diffs between two snapshots of a study."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import aliased_exprs
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranking import join_first_per_key, union_all

_TRACKED_COLUMNS = ("cancerdate", "site", "split")


def diff_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the events `added`, `removed` or `revalued` between two releases of the same subjects' shards."""
    event_keys = ["split_dir", "shard", "subject_id", "time", "code"]
    combined = union_all(
        before.selectExpr(*event_keys, "true AS in_old", "numeric_value AS old_value"),
        after.selectExpr(*event_keys, "true AS in_new", "numeric_value AS new_value"),
    )
    change_expr = """CASE WHEN count(in_old) = 0 THEN 'added' WHEN count(in_new) = 0 THEN 'removed'
        WHEN max(old_value) IS DISTINCT FROM max(new_value) THEN 'revalued' END"""
    compared = combined.groupBy(*event_keys).agg(
        *aliased_exprs(
            change=change_expr, old_value="max(old_value)", new_value="max(new_value)"
        )
    )
    return compared.filter("change IS NOT NULL")


def diff_subjects(before: DataFrame, after: DataFrame, events: DataFrame) -> DataFrame:
    """Label each subject of two subject tables as `left`, `joined`, `changed` or `same`, and count their `events`."""
    tracked_struct = f"struct({', '.join(_TRACKED_COLUMNS)})"
    joined = join_first_per_key(
        "subject_id",
        before.selectExpr(
            "subject_id", "is_case AS was_case", f"{tracked_struct} AS old"
        ),
        after.selectExpr("subject_id", "is_case", f"{tracked_struct} AS new"),
        events.groupBy("subject_id").agg(*aliased_exprs(n_events="count(*)")),
    )
    return joined.selectExpr(
        "subject_id",
        "coalesce(is_case, was_case) AS is_case",
        """CASE WHEN new IS NULL THEN 'left' WHEN old IS NULL THEN 'joined'
                WHEN old = new THEN 'same' ELSE 'changed' END AS change""",
        *(
            f"{version}.{name} AS {version}_{name}"
            for name in _TRACKED_COLUMNS
            for version in ("old", "new")
        ),
        "coalesce(n_events, 0) AS n_events",
    )


def count_row_changes(
    snapshots_by_stage: dict[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count the rows removed, added and remaining (`n_removed`, `n_added`, `n_left`) per `stage` and changed subject.

    Duplicate rows count separately, and nulls compare equal. Changed subjects are detected by checksum first, so
    that only their rows are serialised to JSON and shuffled.
    """

    def hash_rows(stage: str, df: DataFrame, sign: int) -> DataFrame:
        df = df.withColumnRenamed("e_patid", "subject_id")
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
        columns = aliased_exprs(
            stage=f"'{stage}'",
            content="to_json(struct(*))",
            digest=f"xxhash64({hash_args})",
            sign=str(sign),
        )
        return df.select("subject_id", *columns)

    keys = ["stage", "subject_id"]
    combined = union_all(
        *(
            hash_rows(stage, df, sign)
            for stage, pair in snapshots_by_stage.items()
            for df, sign in zip(pair, (-1, 1))
        )
    )
    checksum_exprs = aliased_exprs(
        high="sum(sign * (digest >> 32))",
        low="sum(sign * (shiftleft(digest, 32) >> 32))",
    )
    checksum_diffs = combined.groupBy(*keys).agg(*checksum_exprs)
    return (
        join_lookup(
            combined,
            checksum_diffs.filter("high != 0 OR low != 0").select(*keys),
            keys,
            "left_semi",
        )
        .groupBy(*keys, "content")
        .agg(*aliased_exprs(gain="sum(sign)", kept="count_if(sign = 1)"))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                n_removed="sum(greatest(-gain, 0))",
                n_added="sum(greatest(gain, 0))",
                n_left="sum(kept)",
            )
        )
    )
