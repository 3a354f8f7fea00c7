"""Check ranking and model fitting under task retries and nondeterministic row order."""

import numpy as np
import pytest
from pyspark import TaskContext

from slopewise.evaluation.study import Study
from slopewise.features.roles import ColumnRoles
from slopewise.operators.ordering import with_row_index
from slopewise.session import build_session
from tests import brute_force
from tests.support import assert_same_rows, make_dataframe


def unreliably(batches):
    for batch in batches:
        yield batch.take(np.random.default_rng().permutation(len(batch)))
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("made-up loss of a task after it has produced its rows")


def main() -> None:
    spark = build_session("local[4,2]", {"spark.sql.shuffle.partitions": "4"})
    spark.sparkContext.setLogLevel("OFF")
    ids, (x, y) = np.arange(400), np.random.default_rng(8).normal(size=(2, 400))
    stable_df = make_dataframe(
        spark, zip(ids, x, y), "id BIGINT, x DOUBLE, y DOUBLE"
    ).coalesce(2)
    flaky_df = stable_df.mapInArrow(unreliably, stable_df.schema)

    ranked = with_row_index(flaky_df, "place", ["x"]).select("id", "place")
    assert_same_rows(ranked, zip(ids, x.argsort().argsort()))

    train_mask = ~np.isin(ids, list(brute_force.get_holdout_keys(ids)))
    _, slopes = brute_force.line(x[train_mask, None], y[train_mask])
    assert Study(flaky_df, ColumnRoles("id", ("x",), "y")).fit_linear()[
        "slopes"
    ] == pytest.approx(slopes)
    spark.stop()


if __name__ == "__main__":
    main()
