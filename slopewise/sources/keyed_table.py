"""A Parquet table with one current row per key, upserted by streaming micro-batches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slopewise.execution import create_local_table
from slopewise.sources import paths

MIN_COMPACTION_FOLDERS = 4

_COMMITS = "commits"
_ROWS = "rows"
_BATCH = "_batch"
_PARTITION = "part"


class _Folder(NamedTuple):
    partition: int
    path: str
    n_bytes: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch writes its changes, then commits a list of live folders.

    Reads keep the row with the highest ``precedence`` per key, breaking ties by latest batch, so
    replaying a batch is idempotent. ``partition`` is an integer SQL expression over the keys.
    Within a partition, a folder is compacted with newer ones once their total size reaches its own.

    An instance deletes only the superseded folders that it wrote. Folders from earlier runs are
    left in place; any not listed in the latest commit can be removed by a retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    partition: str | None = None
    _made_here: set[str] = field(default_factory=set, init=False, repr=False)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> set[int]:
        """Upsert rows with unique keys and return their partitions. Usable in ``foreachBatch``."""
        version, existing = self._last_commit()
        added = self._write(
            changes_df.selectExpr(*self.schema.names, f"{batch_id:d}L AS {_BATCH}")
        )
        live, affected_partitions = [*existing, *added], {
            folder.partition for folder in added
        }
        superseded = [
            folder
            for partition in affected_partitions
            for folder in _select_folders_to_compact(live, partition)
        ]
        if superseded:
            compacted = self._write(self._current(superseded))
            live = [folder for folder in live if folder not in superseded] + compacted

        self._made_here.add(commit_path := paths.join(_COMMITS, str(version + 1)))
        paths.write_text_atomic(
            self.spark, paths.join(self.path, commit_path), json.dumps(live)
        )
        stale_paths = {
            paths.join(_COMMITS, str(version)),
            *(folder.path for folder in superseded),
        }
        for path in stale_paths & self._made_here:
            paths.remove(self.spark, paths.join(self.path, path))
        self._made_here.difference_update(stale_paths)
        return affected_partitions

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of ``partitions`` (default: all). Key filters are pushed down."""
        _, live = self._last_commit()
        selected = [
            folder
            for folder in live
            if partitions is None or folder.partition in partitions
        ]
        return self._current(selected).drop(_BATCH)

    def _last_commit(self) -> tuple[int, list[_Folder]]:
        names = paths.children(self.spark, paths.join(self.path, _COMMITS))
        version = max((int(name) for name in names if name.isdigit()), default=0)
        if not version:
            return 0, []
        commit_json = paths.read_text(
            self.spark, paths.join(self.path, _COMMITS, str(version))
        )
        return version, [_Folder(*entry) for entry in json.loads(commit_json)]

    def _write(self, df: DataFrame) -> list[_Folder]:
        df = df.withColumn(_PARTITION, F.expr(self.partition or "0"))
        if self.partition:
            df = df.hint("rebalance", _PARTITION)
        # Sorted files let a filter on the first key skip row groups.
        sorted_df = df.sortWithinPartitions(_PARTITION, self.keys[0])
        relative_path = paths.join(_ROWS, uuid.uuid4().hex)
        sorted_df.write.partitionBy(_PARTITION).parquet(
            location := paths.join(self.path, relative_path)
        )
        folders = [
            _Folder(
                int(name.removeprefix(f"{_PARTITION}=")),
                paths.join(relative_path, name),
                n_bytes,
            )
            for name, n_bytes in paths.get_folder_sizes(self.spark, location).items()
            if name.startswith(_PARTITION)
        ]
        self._made_here.update(folder.path for folder in folders)
        return folders

    def _current(self, folders: Sequence[_Folder]) -> DataFrame:
        file_schema = f"{self.schema.toDDL()}, {_BATCH} BIGINT"
        if not folders:
            return create_local_table(self.spark, [], file_schema)
        locations = [paths.join(self.path, folder.path) for folder in folders]
        versions_df = self.spark.read.schema(file_schema).parquet(
            *locations, recursiveFileLookup=True
        )
        if len(folders) == len({folder.partition for folder in folders}):
            return versions_df
        order_cols = [*self.precedence, _BATCH]
        value_cols = [
            name for name in self.schema.names if name not in (*self.keys, *order_cols)
        ]
        latest_df = versions_df.groupBy(*self.keys).agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*").select(*self.schema.names, _BATCH)


def _select_folders_to_compact(
    live: Iterable[_Folder], partition: int
) -> list[_Folder]:
    """Return a partition's folders, starting at the oldest no larger than all newer ones combined.

    Returns an empty list unless that covers at least ``MIN_COMPACTION_FOLDERS`` folders.
    """
    candidates = [folder for folder in live if folder.partition == partition]
    for start in range(len(candidates) - MIN_COMPACTION_FOLDERS + 1):
        if candidates[start].n_bytes <= sum(
            folder.n_bytes for folder in candidates[start + 1 :]
        ):
            return candidates[start:]
    return []
