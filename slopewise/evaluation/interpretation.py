"""Linear model interpretation: coefficients, feature contributions and the claims they support."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.execution import create_local_table
from slopewise.functions.numeric import is_finite
from slopewise.functions.sql_text import array, number, quote, struct, text
from slopewise.models.linear import LinearModel

# A feature has an effect only if its absolute standardized slope exceeds this tolerance.
MIN_EFFECT = 1e-9
N_TOP_FEATURES = 3


def rank_values(values: Sequence[float], descending: bool = False) -> list[int]:
    """Return the zero-based rank of each value, breaking ties by input order."""
    sorted_indices = np.argsort(
        np.negative(values) if descending else values, kind="stable"
    )
    return np.argsort(sorted_indices).tolist()


def _create_feature_table(
    spark: SparkSession, features: Sequence[str], **columns: Sequence
) -> DataFrame:
    """Create one row per feature. ``*_rank`` columns are BIGINT; other value columns are DOUBLE."""
    fields = [
        f"{name} {'BIGINT' if name.endswith('_rank') else 'DOUBLE'}" for name in columns
    ]
    schema = ", ".join(["feature STRING", *fields])
    return create_local_table(spark, zip(features, *columns.values()), schema)


def coefficients(
    spark: SparkSession, model: LinearModel, **extra_columns: Sequence
) -> DataFrame:
    """Return each feature's raw coefficient and rank by magnitude, plus any ``extra_columns``.

    Raw coefficients are not comparable across units, so the standardized rank is also included.
    """
    magnitudes = np.abs(model["slopes"]).tolist()
    return _create_feature_table(
        spark,
        model["inputCols"],
        coefficient=model["slopes"],
        absolute_coefficient=magnitudes,
        coefficient_rank=rank_values(magnitudes, descending=True),
        standardized_rank=rank_values(
            np.abs(model.standardized_slopes()), descending=True
        ),
        **extra_columns,
    )


def standardized_coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return standardized coefficients in ascending order, with the training mean and stddev."""
    slopes = model.standardized_slopes()
    return _create_feature_table(
        spark,
        model["inputCols"],
        train_mean=model["means"],
        train_std=model["stds"],
        coefficient=slopes,
        coefficient_rank=rank_values(slopes),
    ).orderBy("coefficient_rank")


def get_extreme_coefficients(
    model: LinearModel,
) -> tuple[tuple[str, float], tuple[str, float]]:
    """Return the ``(feature, slope)`` pairs with the highest and lowest standardized slopes."""
    feature_slopes = list(zip(model["inputCols"], model.standardized_slopes()))
    return max(feature_slopes, key=itemgetter(1)), min(
        feature_slopes, key=itemgetter(1)
    )


def compare_feature_importance(
    spark: SparkSession, model: LinearModel, importances: Sequence[float]
) -> DataFrame:
    """Compare a linear model's coefficient ranks with a tree model's feature importance ranks."""
    ranks = rank_values(importances, descending=True)
    return coefficients(spark, model, importance=importances, importance_rank=ranks)


def compute_slope_stability(
    spark: SparkSession, models: Iterable[LinearModel]
) -> DataFrame:
    """Summarize how each feature's standardized slope varies in size, sign and rank across fits."""
    rows = []
    for model in models:
        slopes = model.standardized_slopes()
        rows += zip(
            model["inputCols"], slopes, rank_values(np.abs(slopes), descending=True)
        )
    agg_exprs = (
        "avg(slope) AS mean_coefficient",
        "stddev_samp(slope) AS std_coefficient",
        "min(slope) AS min_coefficient",
        "max(slope) AS max_coefficient",
        "count_if(slope > 0) AS times_positive",
        f"count_if(place < {N_TOP_FEATURES}) AS times_top{N_TOP_FEATURES}",
    )
    slopes = create_local_table(spark, rows, "feature STRING, slope DOUBLE, place INT")
    return slopes.groupBy("feature").agg(*map(F.expr, agg_exprs))


def evaluate_feature_claims(
    spark: SparkSession, model: LinearModel, target: str
) -> DataFrame:
    """Assess whether the model supports five increasingly strong claims about each feature."""
    feature_effects = zip(
        model["inputCols"], model["slopes"], model.standardized_slopes()
    )
    rows = []
    for feature, slope, effect in feature_effects:
        direction = (
            ("higher" if slope > 0 else "lower") if abs(effect) > MIN_EFFECT else None
        )
        claims = _build_claims(feature, target, effect, direction)
        for strength, (verdict, claim, reason) in claims.items():
            rows.append((feature, strength, verdict, slope, direction, claim, reason))
    return create_local_table(
        spark,
        rows,
        "feature STRING, claim_strength STRING, supported_by_this_workflow STRING,"
        " coefficient DOUBLE, direction STRING, claim STRING, reason STRING",
    )


def _build_claims(
    feature: str, target: str, effect: float, direction: str | None
) -> dict[str, tuple[str, str, str]]:
    """Map each strength to ``(verdict, claim, reason)``. ``direction=None`` means no effect."""
    effect_description = (
        f"One standard deviation of {feature} moves the prediction by {effect:+.3g}."
    )
    return {
        "descriptive": (
            "yes",
            f"{feature} is one of the model's inputs.",
            "It is a column of the training rows.",
        ),
        "model_based": (
            "yes" if direction else "no",
            f"The model's predictions depend on {feature}.",
            effect_description,
        ),
        "model_based_association": (
            "yes_with_scope_limits" if direction else "no",
            f"Cases with more {feature} get a {direction or 'different'} predicted {target}.",
            f"{effect_description} That holds for this model and data, with the other features fixed.",
        ),
        "causal": (
            "no",
            f"{feature} is a cause of {target}.",
            "A fit to observed records cannot tell a cause from a confounder.",
        ),
        "intervention_effect": (
            "no",
            f"Changing someone's {feature} would change their {target}.",
            "No intervention was made or modelled.",
        ),
    }


def get_top_contributions(
    model: LinearModel, df: DataFrame, key_col: str, n_features: int = N_TOP_FEATURES
) -> DataFrame:
    """Return each complete row's largest feature contributions relative to the mean prediction.

    Contributions are sorted by magnitude in a per-row array, which avoids a shuffle.
    """
    features = model["inputCols"]
    contribution_exprs = [
        f"{number(slope)} * ({quote(name)} - {number(mean)})"
        for name, slope, mean in zip(features, model["slopes"], model["means"])
    ]
    entries = array(
        struct(
            {
                "order": f"-abs({contribution})",
                "position": str(position),
                "move": contribution,
            }
        )
        for position, contribution in enumerate(contribution_exprs)
    )
    return (
        df.filter(is_finite(*features))
        .selectExpr(
            quote(key_col),
            f"{model.formula()} AS predicted",
            f"posexplode(slice(sort_array({entries}), 1, {n_features:d})) AS (place, entry)",
        )
        .selectExpr(
            quote(key_col),
            "bigint(place) AS contribution_rank",
            f"{array(map(text, features))}[entry.position] AS feature",
            "entry.move AS contribution",
            "predicted",
        )
    )
