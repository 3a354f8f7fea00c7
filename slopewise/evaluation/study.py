"""A modelling dataset and the holdout split, folds and fitted models shared by its reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.evaluation.scores import evaluate, evaluate_holdout, with_predictions
from slopewise.execution import Result, run_concurrently, settled
from slopewise.features.roles import ColumnRoles
from slopewise.features.scaling import StandardScaler, StandardScalerModel
from slopewise.functions.metrics import DEFAULT_SCORES, Scores
from slopewise.models.linear import LinearModel, LinearRegression
from slopewise.models.tree import RegressionTree, TreeModel
from slopewise.operators import splits
from slopewise.operators.moment_aggregation import (
    compute_centred_moments,
    moments_from_power_sums,
    build_power_sum_exprs,
)
from slopewise.operators.moments import Moments


class Study:
    """Fits and evaluates models on a table's complete rows, caching shared results on first use."""

    def __init__(
        self,
        table: DataFrame,
        roles: ColumnRoles,
        seed: int = splits.SEED,
        test_size: float = splits.TEST_SIZE,
        n_folds: int = splits.N_FOLDS,
    ):
        self.spark = table.sparkSession
        self.rows = roles.complete_rows(table)
        self.roles = roles
        self.seed = seed
        self.test_size = test_size
        self.n_folds = n_folds
        self._table = table
        self._results: dict[tuple[str, str], Any] = {}

    @cached_property
    def holdout(self) -> splits.Split:
        """The train/test split. One scan finds both its cutoff and the training power sums."""
        sum_exprs = build_power_sum_exprs(self.rows, self.roles.measures)
        return splits.exact_split(
            self.rows,
            self.roles.key,
            self.seed,
            self.test_size,
            self._table_rows,
            sum_exprs,
        )

    @cached_property
    def folds(self) -> splits.Folds:
        return splits.contiguous_folds(self.rows, self.roles.key, self.n_folds)

    def repeats(
        self, seeds: Sequence[int] = splits.SEEDS
    ) -> AbstractContextManager[splits.RepeatedSplits]:
        """Return a context manager that provides one train/test split per seed."""
        return splits.repeated_splits(self.rows, self.roles.key, seeds, self.test_size)

    @cached_property
    def training_moments(self) -> Moments:
        """The moments of the features and target in the holdout split's training set."""
        moments = moments_from_power_sums(self.holdout.train_sums)
        if moments is not None and moments.count:
            return moments
        return compute_centred_moments(self.holdout.train, self.roles.measures)

    def linear(
        self, features: Sequence[str] | None = None, **settings: Any
    ) -> LinearRegression:
        """Create an unfitted linear regression on the given features, or all by default."""
        input_cols = list(self.roles.features if features is None else features)
        return LinearRegression(
            inputCols=input_cols, labelCol=self.roles.target, **settings
        )

    def fit_linear(
        self, features: Sequence[str] | None = None, **settings: Any
    ) -> LinearModel:
        """Fit a linear model on the training set. Only the first fit scans the table."""
        estimator = self.linear(features, **settings)
        return estimator.fit_moments(self._training_moments_of(estimator.columns))

    def fit_scaler(self) -> StandardScalerModel:
        """Fit a standard scaler on the features of the training set."""
        features = list(self.roles.features)
        return StandardScaler(inputCols=features).fit_moments(
            self._training_moments_of(features)
        )

    def fit_tree(self, **settings: Any) -> TreeModel:
        """Fit a regression tree on the training set, caching the model by its settings."""
        settings.setdefault("seed", self.seed)
        features = list(self.roles.features)
        target = self.roles.target
        estimator = RegressionTree(inputCols=features, labelCol=target, **settings)
        return self._once("tree", settings, partial(estimator.fit, self.holdout.train))

    def tested(self, model: Transformer) -> DataFrame:
        """Return the holdout test set with ``observed`` and ``predicted`` columns."""
        return with_predictions(model, self.holdout.test, self.roles.target)

    def fold_scores(self, **settings: Any) -> DataFrame:
        """Score a linear model on each fold, caching the result by its settings."""
        score_folds = partial(
            evaluate, self.linear(**settings), self.folds, self.roles.target
        )
        return self._once("fold_scores", settings, score_folds)

    def repeated_scores(self, **settings: Any) -> DataFrame:
        """Score a linear model on each of the repeated splits."""
        with self.repeats() as repeated_splits:
            return evaluate(self.linear(**settings), repeated_splits, self.roles.target)

    def all_scores(
        self,
        estimator: Estimator,
        scores: Scores = DEFAULT_SCORES,
        seeds: Sequence[int] = splits.SEEDS,
    ) -> DataFrame:
        """Score any estimator per ``method`` (holdout, repeated_split, fold) and ``split``."""
        target = self.roles.target

        def score_holdout() -> DataFrame:
            scores_df = evaluate_holdout(estimator.copy(), self.holdout, target, scores)
            return settled(scores_df.selectExpr(f"bigint({self.seed:d}) AS split", "*"))

        def score_repeats() -> DataFrame:
            with self.repeats(seeds) as repeated_splits:
                return evaluate(estimator, repeated_splits, target, scores)

        def score_folds() -> DataFrame:
            return evaluate(estimator, self.folds, target, scores)

        methods = {
            "holdout": score_holdout,
            "repeated_split": score_repeats,
            "fold": score_folds,
        }
        score_dfs = run_concurrently(self.spark, methods.values())
        labelled_dfs = (
            df.select(F.lit(method).alias("method"), "*")
            for method, df in zip(methods, score_dfs)
        )
        return reduce(DataFrame.union, labelled_dfs)

    def _once(
        self, name: str, settings: Mapping[str, Any], compute: Callable[[], Result]
    ) -> Result:
        cache_key = name, repr(sorted(settings.items()))
        if cache_key not in self._results:
            self._results[cache_key] = compute()
        return self._results[cache_key]

    def _training_moments_of(self, columns: Sequence[str]) -> Moments:
        return self.training_moments.select(
            [self.roles.measures.index(name) for name in columns]
        )

    @cached_property
    def _table_rows(self) -> int:
        """An upper bound on the complete row count. For Parquet, this reads only metadata."""
        return self._table.count()
