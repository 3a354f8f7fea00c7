"""Ordinal and one-hot encoding of categorical columns.

A level is a non-null, non-empty value. Levels are matched exactly and sorted by code point, and
no reference level is dropped. :class:`Vocabulary` stores them in a DataFrame and supports any
cardinality; :class:`OneHotEncoder` adds a named column per level and is meant for low cardinality.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCol, HasOutputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import CELL_BYTES, SizedTable, checkpoint
from slopewise.functions.sql_text import array, quote, text
from slopewise.ml_stage import Stage, param
from slopewise.operators.joins import join_lookup
from slopewise.operators.levels import level_sql, unpivot_levels
from slopewise.operators.ordering import with_row_index
from slopewise.sources.tables import require_columns


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from the levels of one column to zero-based codes."""

    column: str
    codes: SizedTable

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> list[Vocabulary]:
        """Build a vocabulary for each column in a single scan of the input."""
        levels_df = checkpoint(unpivot_levels(df, columns).distinct())
        level_bytes = F.octet_length("level") + 2 * CELL_BYTES
        sizes_df = levels_df.groupBy("position").agg(F.count("*"), F.sum(level_bytes))
        size_by_position = {position: size for position, *size in sizes_df.collect()}
        vocabularies = []
        for position, column in enumerate(columns):
            n_levels, n_bytes = size_by_position.get(position, (0, 0))
            col_levels_df = levels_df.filter(f"position = {position}")
            indexed_df = with_row_index(
                col_levels_df, "_code", ["level"], ["position"], n_levels
            )
            codes = SizedTable(
                indexed_df.selectExpr("level AS _level", "_code"), n_levels, n_bytes
            )
            if not codes.fits_broadcast:
                codes = replace(codes, table=checkpoint(codes.table))
            vocabularies.append(cls(column, codes))
        return vocabularies

    @property
    def size(self) -> int:
        return self.codes.n_rows

    def with_code(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with each row's level code, or null for missing and unseen values."""
        keyed_df = df.withColumn("_level", F.expr(level_sql(self.column)))
        encoded_df = join_lookup(keyed_df, self.codes, ["_level"])
        return encoded_df.drop("_level").withColumnRenamed("_code", output_col)

    def indicator_names(self, beside: Iterable[str]) -> list[str]:
        """Return a ``<column>_<level>`` name per code, avoiding collisions with ``beside``."""
        levels = self.codes.table.toArrow().sort_by("_code")["_level"].to_pylist()
        return _deduplicate_names(
            (f"{self.column}_{level}" for level in levels), beside
        )

    def flags(self, code_col: str) -> Column:
        """One-hot encode a code column as a string with one 0/1 digit per level."""
        index_sql = f"int({quote(code_col)})"
        one_hot_sql = f"repeat('0', {index_sql}) || '1' || repeat('0', {self.size - 1} - {index_sql})"
        return F.expr(f"coalesce({one_hot_sql}, repeat('0', {self.size}))")


class OneHotEncoder(Stage, Estimator, HasInputCol):
    """Learns the levels of one column from the rows passed to ``fit``."""

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        column = self["inputCol"]
        levels_df = unpivot_levels(dataset, [column]).select("level").distinct()
        levels = sorted(level for (level,) in levels_df.collect())
        output_cols = _deduplicate_names(
            (f"{column}_{level}" for level in levels), dataset.columns
        )
        return OneHotEncoderModel(
            inputCol=column, levels=levels, outputCols=output_cols
        )


class OneHotEncoderModel(Stage, Model, HasInputCol, HasOutputCols):
    """Adds a 0/1 column ``<column>_<level>`` per level; missing and unseen values get all zeros."""

    levels = param("levels", "the level behind each output column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [self["inputCol"]])
        indicators = [
            F.expr(f"int(_slot <=> {index})") for index in range(len(self["levels"]))
        ]
        indexed_df = dataset.withColumn("_slot", F.expr(self._slot()))
        return indexed_df.withColumns(dict(zip(self["outputCols"], indicators))).drop(
            "_slot"
        )

    def _slot(self) -> str:
        levels = array(map(text, self["levels"]))
        value = f"string({quote(self['inputCol'])})"
        return f"int(nullifzero(array_position({levels}, {value})) - 1)"


def _deduplicate_names(
    names: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Add numeric suffixes to colliding names, comparing case-insensitively as Spark does."""
    seen = {name.casefold() for name in existing_names}
    unique_names = []
    for base_name in names:
        name, suffix = base_name, 1
        while name.casefold() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names
