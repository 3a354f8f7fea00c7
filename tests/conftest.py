import os
from collections.abc import Callable
from functools import cache, partial
from pathlib import Path

import pytest

from slopewise import execution
from slopewise.operators import joins, ordering
from slopewise.session import build_session
from tests.job_runs import JobRun, event_log_settings, run_job
from tests.made_up_tables import generate_tables
from tests.rough_tables import COLUMNS_TO_CORRUPT, write_dirty_tables
from tests.support import load


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on _SUCCESS markers, which clusters often disable.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> str:
    """Write the sf0.001 tables with dirty data injected and return their directory."""
    source_tables = {
        name: load(data_root / "sf0.001", name) for name in COLUMNS_TO_CORRUPT
    }
    return write_dirty_tables(source_tables, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def job_run(spark, tables) -> Callable[[str], JobRun]:
    """Return a function that runs a job on :func:`tables` and caches the result by job name."""
    return cache(partial(run_job, spark, tables))


@pytest.fixture(scope="session")
def made_up(tmp_path_factory) -> str:
    """Write synthetic tables, corrupted like :func:`tables`, and return their directory."""
    return write_dirty_tables(generate_tables(2000), tmp_path_factory.mktemp("made_up"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(execution, "TASKS_PER_BLOCK", 3)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", 0)
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 10)
