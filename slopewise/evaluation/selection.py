"""Model selection: compare variants, ridge penalties, tree depths and feature subsets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.evaluation.scores import score, score_by_label, score_variants
from slopewise.evaluation.study import Study
from slopewise.execution import SizedTable, run_concurrently, create_local_table
from slopewise.functions.sql_text import quote
from slopewise.models.linear import LinearModel
from slopewise.operators.joins import join_lookup
from slopewise.operators.moment_aggregation import moments_by
from slopewise.operators.moments import leave_one_out_moments, merge_moments
from slopewise.operators.splits import contiguous_folds

# Errors within this relative tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9

LINEAR_VARIANTS = {
    "linear_regression_baseline": {},
    "scaled_linear_regression": {"standardize": True},
    "ridge_regression": {"standardize": True, "alpha": 1.0},
}


def compare_variants(study: Study) -> DataFrame:
    """Rank the linear variants and a fully grown tree by holdout MAE, starting at rank 0."""
    test_df = study.holdout.test

    def score_linear_variants() -> list:
        models = {
            name: study.fit_linear(**settings)
            for name, settings in LINEAR_VARIANTS.items()
        }
        return score_variants(test_df, models, study.roles.target).collect()

    def score_tree() -> list:
        predictions_df = study.tested(study.fit_tree())
        return (
            score(predictions_df).withColumn("model", F.lit("decision_tree")).collect()
        )

    linear_rows, tree_rows = run_concurrently(
        study.spark, [score_linear_variants, score_tree]
    )
    ranked = enumerate(
        sorted(linear_rows + tree_rows, key=lambda row: (row.mae, row.model))
    )
    return create_local_table(
        study.spark,
        [(row.model, row.mae, row.r2, rank, row.test_rows) for rank, row in ranked],
        "model STRING, mae DOUBLE, r2 DOUBLE, mae_rank BIGINT, test_rows BIGINT",
    )


def ablate_features(study: Study) -> DataFrame:
    """Score the linear model on the test set with each feature dropped in turn.

    The row where ``dropped`` is 'none' holds the scores of the full model.
    """
    features = study.roles.features
    models = {"none": study.fit_linear()}
    for dropped in features:
        models[dropped] = study.fit_linear(
            [name for name in features if name != dropped]
        )
    scores_df = score_variants(
        study.holdout.test, models, study.roles.target, "dropped"
    )
    return scores_df.drop("test_rows")


def select_forward(study: Study) -> DataFrame:
    """Run forward selection, adding the feature that minimizes training MSE at each step."""
    selected: dict[str, LinearModel] = {}
    while remaining := [name for name in study.roles.features if name not in selected]:
        candidates = {name: study.fit_linear([*selected, name]) for name in remaining}
        best = _get_min_error_keys(
            {name: model["trainMse"] for name, model in candidates.items()}
        )[0]
        selected[best] = candidates[best]
    # Use a running minimum so rounding cannot make an uninformative feature increase the error.
    train_errors = accumulate((model["trainMse"] for model in selected.values()), min)
    steps_df = create_local_table(
        study.spark,
        zip(count(1), selected, train_errors),
        "step BIGINT, feature STRING, train_mse DOUBLE",
    )
    scores_df = score_variants(
        study.holdout.test, selected, study.roles.target, "feature", ["mae"]
    )
    joined_df = join_lookup(
        scores_df, SizedTable.of_numbers(steps_df, len(selected)), ["feature"], "inner"
    )
    return joined_df.selectExpr(*steps_df.columns, "mae AS test_mae")


def search_alpha(study: Study, alphas: Sequence[float]) -> DataFrame:
    """Cross-validate ridge penalties on the training set and test only the best one.

    Ties go to the largest penalty, which gives the simplest model.
    """
    folds = contiguous_folds(study.holdout.train, study.roles.key, study.n_folds)
    fold_moments = moments_by(folds.rows, study.roles.measures, folds.label)
    estimators = {
        float(alpha): study.linear(alpha=alpha, standardize=True) for alpha in alphas
    }
    models = {
        (fold, alpha): estimator.fit_moments(train_moments)
        for fold, train_moments in zip(
            fold_moments, leave_one_out_moments(list(fold_moments.values()))
        )
        for alpha, estimator in estimators.items()
    }
    label_schema = "fold BIGINT, alpha DOUBLE"
    scores_df = score_by_label(
        folds.rows, models, label_schema, study.linear(), ["mae"]
    )
    cv_mae = dict(scores_df.groupBy("alpha").avg("mae").collect())

    best_alpha = max(_get_min_error_keys(cv_mae))
    best_model = estimators[best_alpha].fit_moments(
        merge_moments(fold_moments.values())
    )
    test_mae = score(study.tested(best_model), scores=["mae"]).first().mae
    return create_local_table(
        study.spark,
        [
            (a, cv_mae[a], a == best_alpha, test_mae if a == best_alpha else None)
            for a in estimators
        ],
        "alpha DOUBLE, cv_mae DOUBLE, is_chosen BOOLEAN, test_mae DOUBLE",
    )


def evaluate_tree_depths(study: Study, depths: Sequence[int]) -> DataFrame:
    """Compute the training and test R-squared of a regression tree at each depth.

    Truncating a greedy tree is equivalent to fitting it at that depth, so only the deepest tree
    is fitted and all depths are scored in one pass.
    """
    depth_by_col = {f"_depth_{depth}": depth for depth in depths}
    tree = study.fit_tree(maxDepth=max(depths))
    stack_args = ", ".join(
        f"{depth:d}L, {name}" for name, depth in depth_by_col.items()
    )
    predictions_df = tree.predict_at_depths(
        study.holdout.labelled(), depth_by_col
    ).selectExpr(
        "split",
        f"{quote(study.roles.target)} AS observed",
        f"stack({len(depth_by_col)}, {stack_args}) AS (max_depth, predicted)",
    )
    pivot_exprs = [
        F.expr(f"max({metric}) FILTER (WHERE split = '{split}') AS {split}_{metric}")
        for metric in ("rows", "r2")
        for split in ("train", "test")
    ]
    scores_df = (
        score(predictions_df, ["max_depth", "split"], ["r2"], "rows")
        .groupBy("max_depth")
        .agg(*pivot_exprs)
    )
    return scores_df.withColumn("r2_gap", F.expr("train_r2 - test_r2"))


def _get_min_error_keys(errors: dict) -> list:
    min_error = min(errors.values())
    return [
        key for key, error in errors.items() if error <= min_error * (1 + TIE_TOLERANCE)
    ]
