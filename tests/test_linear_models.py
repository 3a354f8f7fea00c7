import numpy as np
import pytest
from pyspark.ml import Pipeline, regression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from slopewise.errors import MissingColumnError, MissingInputError, NotEnoughRowsError
from slopewise.evaluation import by_group, score_tables
from slopewise.evaluation.interpretation import evaluate_feature_claims
from slopewise.evaluation.scores import evaluate, with_predictions, score
from slopewise.ml_stage import load_model, save_model
from slopewise.models import indicators, sparse_system
from slopewise.models.linear import LinearModel, LinearRegression
from slopewise.models.propensity import PropensityModel
from slopewise.operators import moment_aggregation
from slopewise.operators.splits import contiguous_folds
from tests import brute_force
from tests.support import INF, NAN, assert_same_rows, make_dataframe, to_row_tuples


def make_regression_data(kind: str) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(4)
    n_rows, n_features = {"wide": (200, 30), "fewer_rows_than_features": (3, 6)}.get(
        kind, (200, 4)
    )
    x = rng.normal(5, 2, (n_rows, n_features))
    y = x @ rng.normal(size=n_features) * 50 + rng.normal(size=n_rows)
    if kind == "collinear":
        x[:, 0] = 1000 * x[:, 1] - 3 * x[:, 2]
    elif kind == "constant_feature":
        x[:, 1] = 0.1
    elif kind == "large_offset":
        x[:, 0] += 1e7
    return x, y


def make_regression_df(spark, x, y, **string_cols):
    features = [f"x{i}" for i in range(x.shape[1])]
    schema = [f"{name} DOUBLE" for name in [*features, "y"]] + [
        f"{name} STRING" for name in string_cols
    ]
    return (
        make_dataframe(spark, zip(*x.T, y, *string_cols.values()), ", ".join(schema)),
        features,
    )


@pytest.mark.parametrize(
    "kind",
    [
        "plain",
        "collinear",
        "constant_feature",
        "large_offset",
        "wide",
        "fewer_rows_than_features",
    ],
)
def test_coefficients_match_numpy(spark, kind):
    x, y = make_regression_data(kind)
    df, features = make_regression_df(spark, x, y)
    moments = moment_aggregation.compute_moments(df, [*features, "y"])
    for alpha in (0.0, 7.0):
        estimator = LinearRegression(inputCols=features, labelCol="y", alpha=alpha)
        model = estimator.fit_moments(moments)
        intercept, slopes = brute_force.line(x, y, alpha)
        assert model["intercept"] == pytest.approx(intercept, rel=1e-7, abs=1e-7)
        assert model["slopes"] == pytest.approx(slopes, rel=1e-7, abs=1e-7)

        scaled_model = estimator.copy({estimator.standardize: True}).fit_moments(
            moments
        )
        _, slopes = brute_force.line(brute_force.standardize(x), y, alpha)
        assert scaled_model.standardized_slopes() == pytest.approx(
            slopes, rel=1e-7, abs=1e-7
        )


def test_constant_target_fits_exactly_and_supports_only_descriptive_claims(spark):
    x, _ = make_regression_data("plain")
    df, features = make_regression_df(spark, x, np.full(len(x), 0.3))
    model = LinearRegression(inputCols=features, labelCol="y").fit(df)
    assert tuple(score(with_predictions(model, df, "y")).first()) == (200, 0, 1)
    supported_df = evaluate_feature_claims(spark, model, "y").filter(
        "supported_by_this_workflow != 'no'"
    )
    assert set(to_row_tuples(supported_df.select("claim_strength", "direction"))) == {
        ("descriptive", None)
    }


def test_fit_skips_incomplete_rows_and_invalid_features_predict_null(spark):
    rows = [
        (0.0, 1.0),
        (1.0, 3.0),
        (2.0, 5.0),
        (NAN, 9.0),
        (INF, 9.0),
        (None, 9.0),
        (3.0, NAN),
    ]
    df = make_dataframe(spark, rows, "`a.b c` DOUBLE, y DOUBLE")
    estimator = LinearRegression(inputCols=["a.b c"], labelCol="y")
    predicted = [row.predicted for row in estimator.fit(df).transform(df).collect()]
    assert predicted == pytest.approx([1, 3, 5, None, None, None, 7])
    with pytest.raises(NotEnoughRowsError):
        estimator.fit(df.filter("y = 9"))


def test_save_and_load_preserves_predictions(spark, tmp_path):
    df, features = make_regression_df(spark, *make_regression_data("plain"))
    path = str(tmp_path / "model")
    with pytest.raises(MissingInputError):
        load_model(spark, LinearModel, path)
    for alpha in (100.0, 0.0):
        model = LinearRegression(inputCols=features, labelCol="y", alpha=alpha).fit(df)
        save_model(model, path)
    loaded = load_model(spark, LinearModel, path)
    assert to_row_tuples(loaded.transform(df)) == to_row_tuples(model.transform(df))
    with pytest.raises(MissingColumnError, match="x2"):
        loaded.transform(df.drop("x2"))


def test_cross_validation_fast_path_matches_mllib_refit(spark):
    df, features = make_regression_df(spark, *make_regression_data("plain"))
    folds = contiguous_folds(df, "x0", 3)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    mllib_pipeline = Pipeline(
        stages=[assembler, regression.LinearRegression(labelCol="y")]
    )
    metrics = ["mae", "r2", F.max("predicted").alias("highest")]
    assert_same_rows(
        evaluate(
            LinearRegression(inputCols=features, labelCol="y"), folds, "y", metrics
        ),
        evaluate(mllib_pipeline, folds, "y", metrics),
    )


def test_fold_summary_uses_population_stddev(spark):
    # MAEs for five folds, with expected summary statistics rounded to six decimals.
    errors = [43.026166, 44.800480, 48.155710, 43.013032, 42.387108]
    scores_df = make_dataframe(
        spark, zip(errors, [0.4, None, 0.5, 0.5, 0.5]), "mae DOUBLE, r2 DOUBLE"
    )
    expected = [
        ("mae", 44.276499, 2.100110, 42.387108, 48.155710),
        ("r2", None, None, None, None),
    ]
    assert_same_rows(score_tables.summarise_scores(scores_df), expected, tolerance=1e-6)


def test_describe_scores_uses_sample_stddev_and_interpolated_quantiles(spark):
    # MAEs for twenty splits, with expected summary statistics rounded to three decimals.
    errors = [
        46.174,
        41.975,
        45.213,
        44.848,
        42.781,
        44.66,
        42.551,
        42.098,
        44.442,
        38.258,
    ]
    errors += [
        42.796,
        45.342,
        45.834,
        45.384,
        44.21,
        44.416,
        44.174,
        45.9,
        47.081,
        45.65,
    ]
    summary_df = score_tables.describe_scores(
        make_dataframe(spark, zip(errors), "mae DOUBLE"), ["mae"]
    )
    expected = [20, 44.189, 1.996, 38.258, 42.792, 44.551, 45.451, 47.081]
    assert [row.mae for row in summary_df.collect()] == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("groups_per_block", [2, by_group.MIN_GROUPS_PER_BLOCK])
def test_held_out_group_does_not_affect_fit(
    spark, monkeypatch, as_if_huge, groups_per_block
):
    monkeypatch.setattr(by_group, "MIN_GROUPS_PER_BLOCK", groups_per_block)
    monkeypatch.setattr(moment_aggregation, "MAX_OPEN_GROUPS", 2)
    x, y = make_regression_data("plain")
    sites = np.array(
        ["wild", *(None if i % 9 == 0 else f"site{i % 9}" for i in range(199))]
    )
    y[0] = 1e15
    df, features = make_regression_df(spark, x, y, site=sites)
    estimator = LinearRegression(inputCols=features, labelCol="y")
    mean_prediction = [F.avg("predicted").alias("mean")]
    expected = []
    for site in set(sites) - {None}:
        in_site = sites == site
        predicted = brute_force.predict_linear(x, y, ~in_site)[in_site]
        expected.append(
            (site, int((~in_site).sum()), int(in_site.sum()), float(predicted.mean()))
        )
    scores_df = by_group.leave_one_group_out(estimator, df, "site", mean_prediction)
    assert_same_rows(scores_df, expected)


def test_leave_one_group_out_is_empty_for_single_group(spark):
    df, features = make_regression_df(
        spark, *make_regression_data("plain"), site=["only"] * 200
    )
    estimator = LinearRegression(inputCols=features, labelCol="y")
    assert by_group.leave_one_group_out(estimator, df, "site").count() == 0


def fit_dense_coefficients(x, y, alpha, **categories) -> list[tuple]:
    terms = ["intercept", *(f"x{i}" for i in range(x.shape[1]))]
    for category, values in categories.items():
        levels = sorted(set(values) - {None, ""})
        terms += [f"{category}_{level}" for level in levels]
        x = np.column_stack([x, *(np.array(values) == level for level in levels)])
    intercept, slopes = brute_force.line(x, y, alpha)
    return list(zip(terms, [intercept, *slopes.tolist()]))


@pytest.mark.parametrize("kind", ["plain", "collinear", "set_by_the_level"])
def test_indicator_fit_returns_minimum_norm_solution(spark, kind):
    x, y = make_regression_data(kind)
    cities = [["A", "a", "a ", "B"][i % 7 % 4] for i in range(len(y))]
    if kind == "set_by_the_level":
        x[:, 3] = [ord(city[0]) / 10 for city in cities]
    df, features = make_regression_df(spark, x, y, city=cities)
    model = indicators.fit_least_squares(df, features, "city", "y")
    assert_same_rows(
        model.terms(), fit_dense_coefficients(x, y, 0.0, city=cities), tolerance=1e-7
    )


def assert_ridge_is_optimal(spark, x, y, alpha, **categories):
    x = brute_force.standardize(x)
    df, features = make_regression_df(spark, x, y, **categories)
    ridge = indicators.IndicatorRidge(
        inputCols=features, categoryCols=[*categories], labelCol="y"
    )
    model = ridge.fit(df, {ridge.alpha: alpha})
    assert_same_rows(model.terms(), fit_dense_coefficients(x, y, alpha, **categories))
    return model


@pytest.mark.parametrize(
    "n_directions, n_values", [(64, 1 << 24), (6, 100)], ids=["once", "restarted"]
)
def test_ridge_converges_with_three_categorical_columns(
    spark, monkeypatch, n_directions, n_values
):
    monkeypatch.setattr(sparse_system, "DIRECTIONS_PER_SCAN", n_directions)
    monkeypatch.setattr(sparse_system, "MAX_BASIS_VALUES", n_values)
    x, y = make_regression_data("plain")
    rng = np.random.default_rng(5)
    cities = rng.choice(["A", "A", "l'B", "", None], len(y)).tolist()
    codes = rng.choice(["01", "01", "01", *"123456789", None], len(y)).tolist()
    kinds = rng.choice(list("abcdefghi"), len(y)).tolist()
    model = assert_ridge_is_optimal(
        spark, x[:, :1], y, 1.5, city=cities, code=codes, kind=kinds
    )
    assert model.levels.filter("level = '01'").first().n_rows == codes.count("01")


def test_ridge_converges_with_high_cardinality_categories(spark):
    rng = np.random.default_rng(7)
    cities, codes = (
        rng.integers(n, size=3000).astype(str).tolist() for n in (520, 700)
    )
    x = rng.normal(size=(3000, 1))
    y = rng.normal(100, 10, 3000)
    assert_ridge_is_optimal(spark, x, y, 1.0, city=cities, code=codes)


@pytest.mark.parametrize(
    "categories", [{}, {"city": [None] * 200, "code": [""] * 200}], ids=len
)
def test_ridge_fits_without_category_levels(spark, categories):
    assert_ridge_is_optimal(spark, *make_regression_data("plain"), 1.0, **categories)


def test_reloaded_propensity_model_preserves_category_effects(spark, tmp_path):
    rows = (
        [(1.0, "even", n % 2) for n in range(400)]
        + [(1.0, "rare", 1)]
        + [(None, "sure", 1)] * 40
    )
    train_df = make_dataframe(spark, rows, "v DOUBLE, city STRING, bought INT")
    save_model(
        PropensityModel.fit(train_df, ["v"], "city", "bought"), str(tmp_path / "model")
    )
    test_df = make_dataframe(
        spark,
        [(None, c) for c in ("even", "new", "rare", "sure")],
        "v DOUBLE, city STRING",
    )
    scored_df = load_model(spark, PropensityModel, str(tmp_path / "model")).transform(
        test_df
    )
    probs = {row.city: row.probability for row in scored_df.collect()}
    assert 0.5 < probs["even"] < probs["new"] < probs["rare"] < probs["sure"] < 0.8
    assert probs["new"] == pytest.approx(241 / 441)
