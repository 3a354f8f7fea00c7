import pytest
from pyspark.ml import Pipeline, PipelineModel

from slopewise.errors import MissingColumnError, OccupiedOutputError
from slopewise.features.encoding import OneHotEncoder, Vocabulary
from slopewise.features.imputation import MedianImputer
from slopewise.features.roles import ColumnRoles
from slopewise.features.scaling import StandardScaler
from slopewise.functions.sql_text import quote_all
from slopewise.ml_stage import load_model, save_model
from slopewise.operators import matrices, profile
from slopewise.plans import stages
from slopewise.sources.csv_folders import read_csv
from slopewise.sources.workspace import Workspace
from tests.support import INF, NAN, assert_same_rows, make_dataframe, to_row_tuples

PEOPLE_SCHEMA = (
    "person_id STRING, age BIGINT, income BIGINT, city STRING, purchased BIGINT"
)


def test_feature_table_matches_expected_values(spark, tmp_path):
    # Six synthetic records and their expected feature values, to six decimal places.
    people = [
        ("P001", 22, 25000, "A", 0),
        ("P002", 35, 48000, "B", 1),
        ("P003", 47, 52000, "A", 1),
        ("P004", 51, 61000, "C", 1),
        ("P005", 29, 39000, "B", 0),
        ("P006", 43, 57000, "C", 1),
    ]
    expected = [
        ("P001", -1.556541, -1.827001, 1, 0, 0, 1136.363636, 0),
        ("P002", -0.278539, 0.083045, 0, 1, 0, 1371.428571, 1),
        ("P003", 0.901155, 0.415227, 1, 0, 0, 1106.382979, 1),
        ("P004", 1.294386, 1.162637, 0, 0, 1, 1196.078431, 1),
        ("P005", -0.868386, -0.664364, 0, 1, 0, 1344.827586, 0),
        ("P006", 0.507924, 0.830455, 0, 0, 1, 1325.581395, 1),
    ]
    workspace = Workspace(spark, tmp_path)
    stages.feature_table(make_dataframe(spark, people, PEOPLE_SCHEMA), workspace)
    written_df = read_csv(spark, workspace.data("model_ready_people"))
    assert " ".join(written_df.columns) == (
        "person_id age_scaled income_scaled city_A city_B city_C income_per_age target_purchased"
    )
    assert_same_rows(written_df, expected, tolerance=1e-6)


def test_feature_table_without_cities_or_incomes(spark, tmp_path):
    people_df = make_dataframe(
        spark, [("P1", 0, None, None, None), ("P2", 0, None, "", 1)], PEOPLE_SCHEMA
    )
    assert_same_rows(
        stages.feature_table(people_df, Workspace(spark, tmp_path)),
        [("P1", 0.0, None, "", None, None), ("P2", 0.0, None, "", None, 1)],
    )


def test_constant_column_is_centred_but_not_scaled(spark):
    model = StandardScaler(inputCols=["v"]).fit(
        make_dataframe(spark, [(0.1,)] * 30 + [(NAN,)], "v DOUBLE")
    )
    scaled_df = model.transform(
        make_dataframe(spark, [(0.1,), (2.1,), (INF,)], "v DOUBLE")
    )
    assert to_row_tuples(scaled_df.select("v_scaled")) == [(0.0,), (2.0,), (None,)]


def test_one_hot_columns_are_unique_for_case_variants_and_special_characters(spark):
    levels = ["A", "a", "a_2", "o'x `b`", "St. Y", "Iz", "İz", "ız", "Ｚ", "𠮷"]
    train_df = make_dataframe(spark, zip([*levels, "", None]), "c STRING")
    model = OneHotEncoder(inputCol="c").fit(train_df)
    assert model["levels"] == sorted(levels)
    assert len({name.lower() for name in model["outputCols"]}) == len(levels)
    encoded_df = model.transform(
        train_df.union(make_dataframe(spark, [["new"]], "c STRING"))
    )
    for value, *indicators in to_row_tuples(
        encoded_df.select("c", *quote_all(model["outputCols"]))
    ):
        assert indicators == [int(value == level) for level in sorted(levels)]


def test_empty_vocabulary(spark):
    df = make_dataframe(spark, [[None], [""]], "c STRING")
    (vocabulary,) = Vocabulary.learn(df, ["c"])
    encoded_df = vocabulary.with_code(df, "code")
    assert (
        to_row_tuples(encoded_df.select("code", vocabulary.flags("code")))
        == [(None, "")] * 2
    )


def test_pipeline_model_save_load_round_trip(spark, tmp_path):
    rows = [(1.0, None, "x"), (4.0, None, "y"), (NAN, None, None)]
    df = make_dataframe(spark, rows, "v DOUBLE, none DOUBLE, c STRING")
    pipeline_stages = [
        MedianImputer(inputCols=["v", "none"]),
        StandardScaler(inputCols=["v"]),
        OneHotEncoder(inputCol="c"),
    ]
    model = Pipeline(stages=pipeline_stages).fit(df)
    save_model(model, str(tmp_path / "unit"))
    transformed = to_row_tuples(
        load_model(spark, PipelineModel, str(tmp_path / "unit")).transform(df)
    )
    assert transformed == to_row_tuples(model.transform(df))
    assert transformed[2] == (2.5, None, None, 1, 0.0, 0, 0)


@pytest.mark.parametrize(
    "foreign", ["data/people/part-0", "metadata/part-00000", "_SUCCESS"]
)
def test_save_model_only_overwrites_model_directories(spark, tmp_path, foreign):
    model = StandardScaler(inputCols=["v"])
    file = tmp_path / "other" / foreign
    file.parent.mkdir(parents=True)
    file.write_text("{}")
    with pytest.raises(OccupiedOutputError):
        save_model(model, str(tmp_path / "other"))
    assert file.exists()
    for _ in range(2):
        save_model(model, str(tmp_path / "model"))


def test_column_roles_are_inferred_and_validated(spark):
    df = make_dataframe(
        spark, [], "id BIGINT, site BIGINT, note STRING, b DOUBLE, a INT, y DOUBLE"
    )
    assert ColumnRoles.infer(df, "id", "y", ignore=["site"]) == ColumnRoles(
        "id", ("b", "a"), "y", ("note",)
    )
    assert ColumnRoles.infer(df, "id", "y", categories=["site"]).categories == (
        "site",
        "note",
    )
    with pytest.raises(MissingColumnError, match="stie"):
        ColumnRoles.infer(df, "id", "y", ignore=["stie"])


def test_array_completeness_and_width_checks(spark):
    arrays = [
        [1, 2],
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [NAN, 1],
        [1, INF],
        [-INF, 1],
    ]
    df = make_dataframe(spark, zip(arrays), "m ARRAY<DOUBLE>")
    assert to_row_tuples(df.filter(matrices.is_complete("m", 2))) == [([1, 2],)]
    assert df.filter(~matrices.has_width("m", 2)).count() == 4


def test_profiling_empty_dataframe_returns_summary_rows(spark):
    empty_df = make_dataframe(spark, [], "a DOUBLE, b DOUBLE, c STRING")
    assert to_row_tuples(profile.shape(empty_df))[2] == (3, "c", 0, 3, 0)
    assert to_row_tuples(profile.describe(empty_df, ["a"])) == [("a", 0, *[None] * 7)]
    assert to_row_tuples(profile.estimate_cardinality(empty_df, ["c"])) == [("c", 0, 0)]
    assert to_row_tuples(profile.compute_correlations(empty_df, ["a", "b"])) == [
        ("a", "b", 0, None)
    ]


def test_correlation_is_null_when_column_is_constant_in_pairwise_complete_rows(spark):
    rows = [(0.1, float(i), 2.0 * i) for i in range(30)] + [(5.0, None, None)]
    assert_same_rows(
        profile.compute_correlations(
            make_dataframe(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE"), ["a", "b", "c"]
        ),
        [("a", "b", 30, None), ("a", "c", 30, None), ("b", "c", 30, 1.0)],
    )
