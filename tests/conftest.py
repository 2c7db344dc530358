from __future__ import annotations

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from cohortloom.plans.population import Population
from cohortloom.plans.stages import StoredStudy
from cohortloom.plans.study import Study
from cohortloom.session import build_session
from cohortloom.settings import StudyDesign, StudySettings
from cohortloom.sources.tables import create_small_dataframe
from tests.awkward import copy_with_edge_case_rows
from tests.helpers import open_database, get_plans_since


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "5000",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on small tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(sample_dir / "sf0.01", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def database(data_dir):
    return open_database(data_dir)


@pytest.fixture(scope="session")
def study(spark, data_dir) -> Study:
    return Study(Population(spark, data_dir))


@pytest.fixture(scope="session")
def stored_study(spark, data_dir, tmp_path_factory) -> StoredStudy:
    """Return a completed study with several shards per split. Tests must not modify it."""
    settings = StudySettings(
        data_dir, str(tmp_path_factory.mktemp("study")), StudyDesign(shard_size=50)
    )
    completed_study = StoredStudy(spark, settings)
    completed_study.run("all", "4")
    return completed_study


@pytest.fixture
def study_folders(stored_study, tmp_path) -> tuple[Path, Path]:
    """Return copies of the completed study's input and output directories that a test can safely modify."""
    settings = stored_study.settings
    tables_dir = shutil.copytree(settings.data_dir, tmp_path / "tables")
    return tables_dir, shutil.copytree(settings.output_dir, tmp_path / "out")


@pytest.fixture(scope="module")
def start_all(request):
    """Yield a function that submits `job_fn(name)` for each selected test in the module parametrized by `name`.

    It returns the futures keyed by name. Jobs run concurrently because one job on small tables leaves most cores idle.
    """
    items = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(5) as pool:
        yield lambda job_fn: {name: pool.submit(job_fn, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def executed_plans(spark):
    """Return a function that fetches the physical plans of all queries since the test started, including writes."""
    start_time = time.time()
    return lambda: get_plans_since(spark, start_time)
