"""Join helpers that broadcast a table only when it is known to fit within the broadcast limit.

Larger tables fall back to a regular shuffle join, where adaptive query execution splits
skewed partitions (see `cohortloom.session.RUNTIME_DEFAULTS`).
"""

from __future__ import annotations

from itertools import batched
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.sql import any_of, aliased_exprs
from cohortloom.sources.scratch import is_file_scan, ensure_materialized
from cohortloom.sources.sizes import (
    ROW_BYTES,
    SLOT_BYTES,
    get_size_upper_bound,
    measure_table_size,
)

BROADCAST_LIMIT_SETTING = "spark.cohortloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
MAX_PUSHED_IDS = 1000

# Parquet checks IN lists up to this size against its statistics value by value, and longer lists only by min/max.
_IDS_PER_LIST = 10
_WORDS_PER_BLOCK = 16
_MIN_BLOOM_FILTER_LIMIT = 1 << 20
# At this many subjects per word, the Bloom filter's false positive rate is nearly 50%.
_MAX_BLOOM_FILTER_LOAD = 32

_broadcastable_cache: WeakKeyDictionary[DataFrame, dict[int, bool]] = (
    WeakKeyDictionary()
)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the decoded size of the DataFrame's rows is within the broadcast limit.

    No job runs if the size was recorded at write time. Other stored tables are measured during the scan.
    For a DataFrame that is not yet materialized, each task stops once it has produced more rows than could fit.
    """
    limit = _get_broadcast_limit(df.sparkSession)
    cached_results = _broadcastable_cache.setdefault(df, {})
    if limit not in cached_results:
        size = get_size_upper_bound(df)
        if not size or size.bytes > limit and not is_file_scan(df):
            max_rows = limit // (ROW_BYTES + SLOT_BYTES * len(df.schema))
            size = measure_table_size(
                df if is_file_scan(df) else df.limit(max_rows + 1)
            )
        cached_results[limit] = size.bytes <= limit
    return cached_results[limit]


def prepare_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` if needed, so that it can be both measured and joined without being recomputed."""
    size = get_size_upper_bound(df)
    return (
        df
        if size and size.bytes <= _get_broadcast_limit(df.sparkSession)
        else ensure_materialized(df, purpose)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per join key.

    A computed lookup is materialized first and measured during the write. This also makes both sides plain shuffles,
    which adaptive query execution requires in order to split skewed partitions.
    """
    lookup = prepare_lookup(lookup, "lookup")
    return df.join(F.broadcast(lookup) if is_broadcastable(lookup) else lookup, on, how)


def filter_by_patients(
    df: DataFrame, patients: DataFrame, column: str = "subject_id"
) -> DataFrame:
    """Keep the rows whose `column` matches a `subject_id` in `patients`.

    Up to `MAX_PUSHED_IDS` ids are pushed down as a scan predicate, which prunes nearly all row groups of a table
    clustered by patient. More ids would prune few row groups, so a semi join is used instead.
    """
    ids = prepare_lookup(patients.select("subject_id"), "patients")
    collected_ids = [
        subject_id for (subject_id,) in ids.limit(MAX_PUSHED_IDS + 1).collect()
    ]
    if len(collected_ids) > MAX_PUSHED_IDS:
        return join_lookup(df, ids.toDF(column), column, "left_semi").select(
            *df.columns
        )
    id_batches = batched(sorted(set(collected_ids) - {None}), _IDS_PER_LIST)
    return df.filter(
        any_of(
            f"{column} IN ({', '.join(f'{subject_id}L' for subject_id in batch)})"
            for batch in id_batches
        )
    )


def prefilter_by_subjects(
    events: DataFrame,
    subjects: DataFrame,
    keeping: str | None = None,
    key: str = "subject_id",
) -> DataFrame:
    """Drop events whose `key` is not in `subjects` before a shuffle. An exact filter must follow to remove false positives.

    Rows that satisfy the `keeping` condition are always retained. When it is set, `subjects` must be distinct.

    If the subjects are too large to broadcast, a Bloom filter is used that sets three bits in one word per subject. It is
    sized from the subject count, up to the broadcast limit or 1 MB, whichever is larger. By default, the false positive
    rate is under 0.5% for 16 million subjects. If the filter would be too saturated to help, no rows are dropped.
    """
    ids = prepare_lookup(subjects.select(key), "subjects")
    if is_broadcastable(ids):
        return _apply_prefilter(
            events, ids.toDF("_member"), f"{key} = _member", keeping
        )
    n_subjects = (get_size_upper_bound(ids) or measure_table_size(ids)).rows
    block_bytes = ROW_BYTES + SLOT_BYTES * (2 + _WORDS_PER_BLOCK)
    max_blocks = (
        max(_get_broadcast_limit(events.sparkSession), _MIN_BLOOM_FILTER_LIMIT)
        // block_bytes
    )
    n_blocks = min(4 * n_subjects // _WORDS_PER_BLOCK + 1, max_blocks)
    if n_subjects > _MAX_BLOOM_FILTER_LOAD * _WORDS_PER_BLOCK * n_blocks:
        return events
    key_hash = f"xxhash64({key})"
    block_index = f"pmod({key_hash} >> 24, {n_blocks})"
    word_index = f"int(pmod({key_hash} >> 18, {_WORDS_PER_BLOCK}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    word_aggs = ", ".join(
        f"bit_or(if(word = {i}, bits, 0))" for i in range(_WORDS_PER_BLOCK)
    )
    hashed_ids = ids.select(
        *aliased_exprs(_block=block_index, word=word_index, bits=bitmask)
    )
    bloom_filter = hashed_ids.groupBy("_block").agg(
        *aliased_exprs(_words=f"array({word_aggs})")
    )
    return _apply_prefilter(
        events,
        bloom_filter,
        f"{block_index} = _block AND (~_words[{word_index}] & ({bitmask})) = 0",
        keeping,
    )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _apply_prefilter(
    df: DataFrame, filter_df: DataFrame, join_condition: str, keeping: str | None
) -> DataFrame:
    if not keeping:
        return df.join(F.broadcast(filter_df), F.expr(join_condition), "left_semi")
    joined = df.join(F.broadcast(filter_df), F.expr(join_condition), "left")
    return joined.filter(f"{filter_df.columns[0]} IS NOT NULL OR {keeping}").drop(
        *filter_df.columns
    )
