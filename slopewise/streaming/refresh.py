"""Incremental refitting of a linear model without rescanning earlier rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slopewise.execution import create_local_table
from slopewise.functions.numeric import is_finite
from slopewise.ml_stage import is_saved, load_model, save_model
from slopewise.models.linear import LinearModel, LinearRegression
from slopewise.operators.moment_aggregation import compute_moments
from slopewise.operators.moments import Moments
from slopewise.sources import paths

_MOMENTS_SCHEMA = "n_rows BIGINT, mean ARRAY<DOUBLE>, scatter ARRAY<DOUBLE>"


@dataclass(frozen=True)
class ModelRefresher:
    """Saves cumulative moments and the model fitted from them, versioned by batch ID.

    Each batch builds on the previous batch's moments, so replays are idempotent and never count
    rows twice. Readers never see a partially written model.
    """

    spark: SparkSession
    path: str
    estimator: LinearRegression

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the moments and refit the model. Pass to ``foreachBatch``."""
        columns = self.estimator.columns
        moments = self._moments(batch_id - 1) + compute_moments(
            batch_df.filter(is_finite(*columns)), columns
        )
        rows = [
            (moments.count, moments.mean.tolist(), moments.scatter.ravel().tolist())
        ]
        df = create_local_table(self.spark, rows, _MOMENTS_SCHEMA)
        df.write.mode("overwrite").parquet(self._folder(batch_id, "moments"))
        if moments.count:
            save_model(
                self.estimator.fit_moments(moments), self._folder(batch_id, "model")
            )

    def latest(self) -> LinearModel | None:
        """Load the latest fully saved model, or return ``None`` if no complete row has arrived."""
        for batch_id in sorted(
            map(int, paths.children(self.spark, self.path)), reverse=True
        ):
            if is_saved(self.spark, self._folder(batch_id, "model")):
                return load_model(
                    self.spark, LinearModel, self._folder(batch_id, "model")
                )
        return None

    def _moments(self, batch_id: int) -> Moments:
        if batch_id < 0:
            return Moments.empty()
        df = self.spark.read.schema(_MOMENTS_SCHEMA).parquet(
            self._folder(batch_id, "moments")
        )
        return Moments.from_flat(*df.first())

    def _folder(self, batch_id: int, *parts: str) -> str:
        return paths.join(self.path, str(batch_id), *parts)
