"""Regression metrics as aggregate expressions over the ``observed`` and ``predicted`` columns.

All metrics support map-side partial aggregation, so they work in a ``groupBy`` of any group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERROR = "(observed - predicted)"
_MSE = f"avg({_ERROR} * {_ERROR})"
_SCORED = "if(predicted IS NULL, NULL, observed)"

# Unlike regr_r2, which is a squared correlation, this penalises bias and can be negative.
_R2 = f"""
    CASE WHEN count({_ERROR}) < 2 THEN NULL
         WHEN min({_SCORED}) = max({_SCORED}) THEN if({_MSE} = 0, 1D, 0D)
         ELSE 1 - try_divide({_MSE}, var_pop({_SCORED})) END"""

SCORES = {
    "mae": f"avg(abs({_ERROR}))",
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "r2": _R2,
    "bias": f"avg({_ERROR})",
    "spread": f"stddev_pop({_ERROR})",
    "worst_error": f"max(abs({_ERROR}))",
}
DEFAULT_SCORES = ("mae", "r2")

Scores = Sequence[str | Column]


def score_columns(scores: Scores = DEFAULT_SCORES) -> list[Column]:
    """Resolve metric names in :data:`SCORES` to aggregates, passing aliased columns through."""
    unknown = [name for name in scores if isinstance(name, str) and name not in SCORES]
    if unknown:
        raise ValueError(f"Unknown scores {unknown}; choose from {sorted(SCORES)}.")
    return [F.expr(f"{SCORES[s]} AS {s}") if isinstance(s, str) else s for s in scores]
