"""Stateful merging of drug supply spells, which are kept in Spark's state store and updated as new issues arrive.

Each state key costs a Python call, so each drug's patients are hashed into a fixed number of buckets. A batch
loads only the buckets it has issues for and, regardless of its size, makes at most one call per bucket.
The state per course is bounded by its date range, since its spells are more than the grace period apart.
In this module a spell or interval is a row of integers: its key columns, start day, end day and issue count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortloom.functions.chunks import iter_chunks
from cohortloom.operators.drugs import GRACE_DAYS
from cohortloom.session import register_pickle_by_value
from cohortloom.streaming.tables import hash_bucket_expr

register_pickle_by_value(__name__)

# State keys depend on the bucket count, so changing it is incompatible with existing checkpoints.
_BUCKETS_PER_DRUG = 512
_NO_SUBJECT_ID = -1
_KEY_COLUMNS = ["drug", "bucket"]
_KEY_SCHEMA = "drug string, bucket bigint"
_SPELL_COLUMNS = ["subject_id", "first", "last", "n_issues"]


def stream_spell_changes(
    intervals_df: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Emit each batch's new and updated spells, and mark spells that were merged into another as `deleted`.

    `intervals_df` is a stream from `build_supply_intervals`. Each task pre-merges its intervals before the shuffle,
    so even a skewed course with a third of all issues is reduced to a few rows. State never expires, because issues
    must be counted no matter how late they arrive.
    """
    encoded_df = intervals_df.selectExpr(
        "drug",
        f"if(subject_id IS NULL, {_NO_SUBJECT_ID}, {hash_bucket_expr('bigint(subject_id)', _BUCKETS_PER_DRUG)}) AS bucket",
        "coalesce(subject_id, 0L) AS subject_id",
        "unix_date(start_date) AS first",
        "unix_date(end_date) AS last",
        "n_issues",
    )
    premerged_df = encoded_df.mapInArrow(
        partial(_premerge_intervals, grace_days), f"{_KEY_SCHEMA}, intervals binary"
    )
    changes_df = premerged_df.groupBy(*_KEY_COLUMNS).applyInPandasWithState(
        partial(_update_spell_state, grace_days),
        outputStructType=", ".join(
            [_KEY_SCHEMA, *(f"{name} bigint" for name in _SPELL_COLUMNS)]
        ),
        stateStructType="spells binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return changes_df.selectExpr(
        f"if(bucket = {_NO_SUBJECT_ID}, NULL, subject_id) AS subject_id",
        "drug",
        "date_from_unix_date(int(first)) AS start_date",
        "date_from_unix_date(int(last)) AS end_date",
        "n_issues",
        "n_issues = 0 AS deleted",
    )


def merge_spells(intervals: np.ndarray, grace_days: int) -> np.ndarray:
    """Merge intervals with the same key that overlap or are at most `grace_days` apart.

    The key consists of all columns except the last three. The result is sorted by key and start day.
    """
    sorted_rows = intervals[np.lexsort(intervals.T[-3::-1])]
    start_days, end_days, n_issues = sorted_rows.T[-3:]
    # Offset each key's days into a disjoint range, so that all keys can be merged in one pass.
    key_offsets = (
        np.append(
            0, np.cumsum((sorted_rows[1:, :-3] != sorted_rows[:-1, :-3]).any(axis=1))
        )
        << 34
    )
    gaps = (start_days + key_offsets)[1:] - np.maximum.accumulate(
        end_days + key_offsets
    )[:-1]
    start_indices = np.flatnonzero(np.append(True, gaps > grace_days))
    return np.column_stack(
        [
            sorted_rows[start_indices, :-2],
            np.maximum.reduceat(end_days, start_indices),
            np.add.reduceat(n_issues, start_indices),
        ]
    )


def _premerge_intervals(
    grace_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        pdf = chunk.to_pandas()
        group_ids = (
            pdf.groupby(_KEY_COLUMNS, sort=False, dropna=False).ngroup().to_numpy()
        )
        spells = merge_spells(
            np.column_stack([group_ids, pdf[_SPELL_COLUMNS].to_numpy(np.int64)]),
            grace_days,
        )
        serialized_groups = [
            group.tobytes()
            for group in np.split(
                spells[:, 1:], np.flatnonzero(np.diff(spells[:, 0])) + 1
            )
        ]
        group_keys = chunk.select(_KEY_COLUMNS).take(
            np.unique(group_ids, return_index=True)[1]
        )
        yield from group_keys.append_column(
            "intervals", pa.array(serialized_groups, pa.binary())
        ).to_batches()


def _update_spell_state(
    grace_days: int, key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    spells = old_spells = _deserialize_spells(state.get[0] if state.exists else b"")
    for pdf in parts:
        spells = merge_spells(
            np.vstack([spells, _deserialize_spells(b"".join(pdf["intervals"].array))]),
            grace_days,
        )
    state.update((spells.tobytes(),))
    changes = _changes(old_spells, spells) if len(old_spells) else spells
    yield pd.DataFrame(
        dict(zip([*_KEY_COLUMNS, *_SPELL_COLUMNS], [*key, *changes.T])), copy=False
    )


def _changes(old_spells: np.ndarray, new_spells: np.ndarray) -> np.ndarray:
    """Return new and updated spells, plus tombstones (issue count 0) for spells that were merged into another."""
    all_spells = np.vstack([old_spells, new_spells])
    # The sort is stable, so the old version of a spell directly precedes its new version.
    sort_order = np.lexsort((all_spells[:, 1], all_spells[:, 0]))
    sorted_rows = all_spells[sort_order]
    equals_next = sorted_rows[1:] == sorted_rows[:-1]
    is_replaced = np.append(equals_next[:, :2].all(axis=1), False)
    is_unchanged = np.append(False, equals_next.all(axis=1))
    sorted_rows[sort_order < len(old_spells), -1] = 0
    return sorted_rows[~is_replaced & ~is_unchanged]


def _deserialize_spells(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, len(_SPELL_COLUMNS))
