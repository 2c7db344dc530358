"""Spark session helpers and the configuration that the library depends on."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split partitions skewed by a hot patient or code key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Records compress to a few bytes per row, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A study has several hundred distinct stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("cohortloom").config(
        map={**STARTUP_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> SparkSession:
    """Apply defaults for unset config keys; explicit settings always take precedence."""
    cores = spark.sparkContext.defaultParallelism
    # By default Spark launches one listing task per path, and the task overhead far exceeds the listing cost.
    defaults = {LISTING_TASKS_SETTING: str(max(cores, _MIN_LISTING_TASKS)), **defaults}
    if spark.sparkContext.master.startswith("local"):
        defaults = {"spark.sql.shuffle.partitions": str(cores), **defaults}
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_settings(
    spark: SparkSession, overrides: Mapping[str, str | None]
) -> SparkSession:
    """Return a new session with the config of `spark` plus `overrides`; None unsets a key. Other threads are unaffected."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited, **overrides}.items():
        # Configs that can't be set per session are application-wide, so both sessions already share them.
        with suppress(AnalysisException):
            if value is None:
                session.conf.unset(key)
            else:
                session.conf.set(key, value)
    return session


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up each query's shuffle files when it ends instead of waiting for garbage collection."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-intensive work on small data.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few tasks.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
