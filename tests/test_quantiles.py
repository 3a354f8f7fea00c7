import numpy as np
import pytest

from slopewise.operators import quantiles as module
from slopewise.operators.quantiles import compute_order_statistics, compute_quantiles
from tests.support import INF, NAN, make_dataframe

PROBABILITIES = [0, 0.05, 0.25, 0.5, 0.999, 1]


def make_edge_case_columns(n: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(2)
    return {
        "signed": rng.normal(size=n),
        "offset": 1e9 + rng.random(n) * 1e-3,
        "hot": np.where(rng.random(n) < 0.5, 3.0, 3 + rng.normal(size=n) * 1e-4),
        "vast": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 300, n),
        "zeros": rng.choice([0.0, -0.0, 1.0, NAN, INF, -INF], n),
    }


@pytest.mark.parametrize("cells", [4, module.CELLS_PER_BRACKET])
def test_quantiles_match_numpy(spark, monkeypatch, cells):
    monkeypatch.setattr(module, "CELLS_PER_BRACKET", cells)
    monkeypatch.setattr(module, "MAX_LISTED_VALUES", cells)
    columns = make_edge_case_columns(1000)
    df = make_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} DOUBLE" for name in columns)
    )
    for name, actual in compute_quantiles(df, list(columns), PROBABILITIES).items():
        values = columns[name][np.isfinite(columns[name])]
        assert actual == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15, abs=0
        ), name


def test_approximate_median_is_within_rank_error(spark):
    values = np.sort(np.random.default_rng(3).normal(100, 5, 5001))
    df = make_dataframe(spark, zip(values), "v DOUBLE")
    (median,) = compute_quantiles(df, ["v"], [0.5], rank_error=0.02)["v"]
    assert values[2400] <= median <= values[2600]


def test_quantiles_handle_small_and_all_null_columns(spark):
    rows = [(age, None, 7.0 if age == 22 else None) for age in (22, 35, 47, 51, 29, 43)]
    df = make_dataframe(spark, rows, "age BIGINT, none DOUBLE, one DOUBLE")
    assert compute_quantiles(df, df.columns, [0.25, 0.5, 0.75]) == {
        "age": [30.5, 39, 46],
        "none": [None] * 3,
        "one": [7] * 3,
    }


def test_order_statistics_preserve_bigint_precision(spark):
    ids = [-(2**63), *range(2**62, 2**62 + 100), 2**63 - 1]
    actual = compute_order_statistics(
        make_dataframe(spark, zip(ids), "id BIGINT"), ["id"], lambda n: [0, 40, n - 1]
    )
    assert actual["id"].at_rank == {0: ids[0], 40: ids[40], 101: ids[101]}
