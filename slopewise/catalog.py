"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slopewise.plans import (
    cohorts,
    explanation,
    exploration,
    monitoring,
    people,
    preparation,
    run_reports,
    scoring,
    training,
    validation,
    workflow,
)
from slopewise.streaming import jobs as streams

JOB_MODULES = (
    people,
    cohorts,
    exploration,
    preparation,
    training,
    validation,
    explanation,
    scoring,
    monitoring,
    run_reports,
    workflow,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
