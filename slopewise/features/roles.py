"""Column roles for a modelling table: row key, features and target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from slopewise.functions.numeric import is_finite
from slopewise.sources.tables import require_columns


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by role: ``features`` are numeric predictors, ``categories`` categorical."""

    key: str
    features: tuple[str, ...]
    target: str
    categories: tuple[str, ...] = ()

    @classmethod
    def infer(
        cls,
        df: DataFrame,
        key: str,
        target: str,
        ignore: Sequence[str] = (),
        categories: Sequence[str] = (),
    ) -> ColumnRoles:
        """Infer the remaining columns' roles in schema order. Strings, booleans and columns listed
        in ``categories`` are categorical; other numeric columns are features.

        An unknown name in ``ignore`` raises an error, whereas a typo in ``DataFrame.drop`` would
        silently keep the column.
        """
        excluded = [key, target, *ignore]
        require_columns(df, [*excluded, *categories])
        dtypes = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in excluded
        }
        categorical = tuple(
            name
            for name, dtype in dtypes.items()
            if name in categories or isinstance(dtype, (StringType, BooleanType))
        )
        numeric = (
            name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)
        )
        return cls(
            key,
            tuple(name for name in numeric if name not in categorical),
            target,
            categorical,
        )

    @property
    def measures(self) -> list[str]:
        return [*self.features, self.target]

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose features and target are all finite."""
        require_columns(df, [self.key, *self.measures, *self.categories])
        return df.filter(is_finite(*self.measures))
