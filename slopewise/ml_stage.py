"""Base class and persistence helpers for this library's ``pyspark.ml`` estimators and models."""

from __future__ import annotations

import json
import time
from typing import Any, TypeVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable, MLWriter
from pyspark.sql import SparkSession

from slopewise.errors import MissingInputError, OccupiedOutputError
from slopewise.sources import paths

Loaded = TypeVar("Loaded", bound=MLReadable)


def param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class Stage(Params, MLReadable, MLWritable):
    """A pipeline stage whose params and fitted state are JSON-serializable keyword arguments.

    Subclasses whose state includes DataFrames override :meth:`write_tables` and
    :meth:`read_tables`.
    """

    defaults: dict[str, Any] = {}

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**kwargs)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def write(self) -> MLWriter:
        return StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return StageReader(cls)

    def write_tables(self, path: str) -> None:
        pass

    def read_tables(self, spark: SparkSession, path: str) -> None:
        pass


class StageWriter(MLWriter):
    """Writes standard ``pyspark.ml`` metadata without a Spark job, then the stage's tables."""

    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_cls = type(self.stage)
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": self.stage.uid,
            "paramMap": {
                key.name: value for key, value in self.stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        metadata_path = paths.join(path, "metadata", "part-00000")
        paths.write_text(self.sparkSession, metadata_path, json.dumps(metadata))
        self.stage.write_tables(paths.join(path, "data"))


class StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        stage.read_tables(self.sparkSession, paths.join(path, "data"))
        return stage


def save_model(model: MLWritable, path: str) -> None:
    """Save a fitted model or ``PipelineModel``, refusing to overwrite anything but a model."""
    writer = model.write()
    spark = writer.sparkSession
    if (entries := set(paths.children(spark, path))) and not _is_model_dir(
        spark, path, entries
    ):
        raise OccupiedOutputError(
            f"{path} is not a saved model, so it is not replaced."
        )
    writer.overwrite().save(path)
    paths.commit(spark, path)


def is_saved(spark: SparkSession, path: str) -> bool:
    return paths.is_committed(spark, path)


def load_model(spark: SparkSession, model_cls: type[Loaded], path: str) -> Loaded:
    """Load a model saved by :func:`save_model`; the training data is not needed."""
    if not is_saved(spark, path):
        raise MissingInputError(f"No saved model at {path}.")
    return model_cls.read().session(spark).load(path)


def _is_model_dir(spark: SparkSession, path: str, entries: set[str]) -> bool:
    """Return whether the directory has valid model metadata and no unexpected entries."""
    if {name for name in entries if not name.startswith("_")} - {
        "metadata",
        "data",
        "stages",
    }:
        return False
    metadata_dir = paths.join(path, "metadata")
    part_files = [
        name for name in paths.children(spark, metadata_dir) if name.startswith("part-")
    ]
    try:
        metadata = json.loads(
            "".join(
                paths.read_text(spark, paths.join(metadata_dir, name))
                for name in part_files
            )
        )
    except ValueError:
        return False
    return (
        isinstance(metadata, dict) and {"class", "uid", "paramMap"} <= metadata.keys()
    )
