"""Test a custom schema with a string key, mixed numeric types and column names needing quotes."""

from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from slopewise.__main__ import main
from slopewise.evaluation import interpretation, selection
from slopewise.evaluation.study import Study
from slopewise.features.roles import ColumnRoles
from slopewise.operators import profile
from tests import brute_force
from tests.support import make_dataframe

SCHEMA = (
    "`home id` STRING, rooms TINYINT, `area.m2` DECIMAL(8, 2), `owner's age` FLOAT,"
    " tags MAP<STRING, INT>, `sale price` INT"
)


@pytest.fixture(scope="module")
def homes():
    rng = np.random.default_rng(9)
    x = rng.integers(1, 100, (300, 3)).astype(float)
    return (
        [f"H{i}" for i in range(300)],
        x,
        np.round(x @ [3, 20, -1] + rng.normal(0, 50, 300)),
    )


@pytest.fixture(scope="module")
def study(spark, homes):
    rows = [
        (key, int(rooms), Decimal(area), age, [("new", 1)], int(price))
        for key, (rooms, area, age), price in zip(*homes)
    ]
    df = make_dataframe(spark, rows, SCHEMA)
    return Study(df, ColumnRoles.infer(df, key="home id", target="sale price"))


def test_compares_model_variants(study, homes):
    keys, x, y = homes
    test = np.isin(keys, list(brute_force.get_holdout_keys(keys)))
    expected = brute_force.mae(y[test], brute_force.predict_linear(x, y, ~test)[test])
    mae_by_model = {
        row.model: row.mae for row in selection.compare_variants(study).collect()
    }
    assert mae_by_model["linear_regression_baseline"] == pytest.approx(expected)
    assert mae_by_model["decision_tree"] < brute_force.mae(y[test], y[~test].mean())


def test_folds_are_assigned_in_string_key_order(study, homes):
    keys, x, y = homes
    expected = []
    for fold_keys in np.array_split(sorted(keys), 5):
        test = np.isin(keys, fold_keys)
        expected.append(
            brute_force.mae(y[test], brute_force.predict_linear(x, y, ~test)[test])
        )
    assert [row.mae for row in study.fold_scores().collect()] == pytest.approx(expected)


def test_profiles_table_and_explains_predictions(study, homes):
    summary_rows = profile.describe(study.rows, study.roles.features).collect()
    assert [row.p50 for row in summary_rows] == np.median(homes[1], axis=0).tolist()
    contributions_df = interpretation.get_top_contributions(
        study.fit_linear(), study.rows, "home id", 1
    )
    assert contributions_df.filter("feature = 'area.m2'").count() > 250


def test_cli_fits_and_scores_csv_with_categorical_features(spark, homes, tmp_path):
    keys, x, y = homes
    area = x[:, 1]
    districts = np.resize(["north", "old, town", ""], 300)
    codes = ["01", "1"] * 150
    y = y + 400 * (districts == "north")
    lines = [
        f'{k},{a},"{d}",{c},{price}'
        for k, a, d, c, price in zip(keys, area, districts, codes, y)
    ]
    (tmp_path / "homes.csv").write_text(
        "\n".join(["id,area,district,code,price", *lines])
    )
    (tmp_path / "new.csv").write_text(
        "code,district,area\n01,north,50\n9,unseen,50\n1,north,\n"
    )
    common_args = ["--output-dir", str(tmp_path / "out")]
    role_args = ["--key", "id", "--target", "price", "--categories", "code"]
    assert (
        main(["fit_table", str(tmp_path / "homes.csv"), *common_args, *role_args]) == 0
    )
    assert (
        main(
            [
                "score_table",
                str(tmp_path / "new.csv"),
                *common_args,
                "--save",
                f"{tmp_path}/s",
            ]
        )
        == 0
    )

    train = ~np.isin(keys, list(brute_force.get_holdout_keys(keys)))
    one_hot = [
        districts == "north",
        districts == "old, town",
        *(np.array(codes) == [["01"], ["1"]]),
    ]
    design_matrix = np.column_stack([area / area[train].std(), *one_hot])
    intercept, slopes = brute_force.line(design_matrix[train], y[train], alpha=1.0)
    baseline = intercept + slopes[0] * 50 / area[train].std()
    predicted = pq.read_table(tmp_path / "s")["predicted"].to_pylist()
    assert predicted == pytest.approx(
        [baseline + slopes[1] + slopes[3], baseline, None]
    )
    with pytest.raises(SystemExit):
        main(["fit_table", str(tmp_path / "homes.csv"), "--key", "id"])
