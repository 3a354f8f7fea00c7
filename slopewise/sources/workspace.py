"""Output directory layout for the tables, models and reports that jobs write."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slopewise.execution import run_concurrently, new_scratch_path
from slopewise.sources import paths
from slopewise.sources.csv_folders import write_csv

log = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.slopewise.output.dir"


class Workspace:
    """An output directory at ``root``, defaulting to the :data:`OUTPUT_SETTING` config value.

    If neither is set, a new scratch path in the cluster's shared directory is used, so nothing is
    overwritten and no stream resumes from a checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or spark.conf.get(OUTPUT_SETTING, None)
        if root is None:
            root = new_scratch_path(spark)
            log.info("Outputs go to %s", root)
        self.spark = spark
        self.root = str(root)

    def data(self, name: str) -> str:
        return paths.join(self.root, "data", name)

    def quarantine(self, name: str) -> str:
        return paths.join(self.root, "quarantine", name)

    def model(self, name: str) -> str:
        return paths.join(self.root, "models", name)

    def report(self, name: str) -> str:
        return paths.join(self.root, "reports", name)

    def progress(self, name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return paths.join(self.root, "progress", name)

    def write_reports(self, **reports: DataFrame) -> None:
        """Write each DataFrame as a named CSV report, overwriting any existing one."""
        run_concurrently(
            self.spark,
            [partial(write_csv, df, self.report(name)) for name, df in reports.items()],
        )
