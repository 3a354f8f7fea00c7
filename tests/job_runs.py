"""Run a job and capture its output and physical plan operators for reuse across tests."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import SparkSession

from slopewise.catalog import JOBS


class JobRun(NamedTuple):
    result: pa.Table
    steps: set[str]


def event_log_settings(folder: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": (
            "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerStageSubmitted,"
            "SparkListenerStageCompleted,SparkListenerJobStart,"
            "SparkListenerSQLAdaptiveExecutionUpdate"
        ),
    }


def run_job(spark: SparkSession, folder: str, name: str) -> JobRun:
    """Run a job and return its rows and all its physical operators, parsed from the event log."""
    (log_path,) = Path(urlparse(spark.conf.get("spark.eventLog.dir")).path).glob(
        "[!.]*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as events:
        events.seek(log_path.stat().st_size)
        result = JOBS[name](spark, folder).toArrow()
        listener_bus.waitUntilEmpty()
        plans = [
            json.loads(line)["sparkPlanInfo"]
            for line in events
            if b'"sparkPlanInfo"' in line
        ]
    return JobRun(result, {node for plan in plans for node in _iter_plan_nodes(plan)})


def _iter_plan_nodes(plan: dict) -> Iterator[str]:
    yield plan["nodeName"].strip()
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)
