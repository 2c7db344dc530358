"""Deterministic train, validation and test splits, and shard assignment within each split."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortloom.functions.sql import is_in, seeded_hash
from cohortloom.operators.ranking import range_bucket_expr, with_running_total
from cohortloom.sources.schemas import SPLIT_DIRS


def stratified_split(
    subjects: DataFrame, stratify_by: str = "is_case", seed: int = 42
) -> DataFrame:
    """Add `split`, dividing each stratum 80/10/10 in order of a seeded hash of the subject id.

    The holdout is 20%, rounded up. Its first half, rounded up, is `test` and the remainder is `val`.
    """
    hashed = subjects.selectExpr("*", f"{seeded_hash(seed, 'subject_id')} AS _lot")
    ranked = with_running_total(
        hashed, [stratify_by], order="_lot, subject_id", band="left(_lot, 3)"
    )
    holdout_size = "((total + 4) DIV 5)"
    return ranked.selectExpr(
        *subjects.columns,
        f"""CASE WHEN running <= ({holdout_size} + 1) DIV 2 THEN 'test'
                 WHEN running <= {holdout_size} THEN 'val' ELSE 'train' END AS split""",
    )


def assign_shards(subjects: DataFrame, shard_size: int = 1000) -> DataFrame:
    """Add `split_dir` and `shard`, assigning each split's subjects to zero-based shards by ascending id.

    Subjects with an unknown split are dropped. `subjects` is scanned several times, so pass a materialized table.
    """
    valid_subjects = subjects.filter(is_in("split", SPLIT_DIRS))
    ranked = with_running_total(
        valid_subjects,
        ["split"],
        order="subject_id",
        band=range_bucket_expr(valid_subjects, "subject_id"),
    )
    when_clauses = " ".join(
        f"WHEN '{split}' THEN '{split_dir}'" for split, split_dir in SPLIT_DIRS.items()
    )
    return ranked.selectExpr(
        *subjects.columns,
        f"CASE split {when_clauses} END AS split_dir",
        f"int((running - 1) DIV {shard_size}) AS shard",
    )
