import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewise.functions import csv_text, numeric, sql_text
from slopewise.functions.formatting import format_fixed_point, format_percentage
from slopewise.functions.metrics import score_columns
from tests.support import INF, NAN, make_dataframe, to_row_tuples


def evaluate_expression(spark, values, data_type, expression) -> list:
    df = make_dataframe(spark, [(value,) for value in values], f"v {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, None, NAN, INF, -INF, -1e308]
    assert evaluate_expression(spark, values, "DOUBLE", numeric.finite("v")) == [
        1.5,
        *[None] * 4,
        -1e308,
    ]
    assert evaluate_expression(spark, [-(2**63)], "BIGINT", numeric.finite("v")) == [
        -(2**63)
    ]


def test_round_half_even_matches_numpy(spark):
    ties = (np.arange(-2500, 2501) / 1000 + 0.0005).tolist()
    round_expr = numeric.round_half_even("v", 3)
    assert (
        evaluate_expression(spark, ties, "DOUBLE", round_expr)
        == np.round(ties, 3).tolist()
    )
    edge_cases = [0.0625, 0.5015, NAN, INF, None, 1e308]
    assert evaluate_expression(spark, edge_cases, "DOUBLE", round_expr) == [
        0.062,
        0.501,
        None,
        None,
        None,
        1e308,
    ]


def test_ratio_is_null_for_a_zero_denominator(spark):
    df = make_dataframe(spark, [(6, 2), (6, -1), (None, 1)], "a BIGINT, b BIGINT")
    assert to_row_tuples(df.select(numeric.ratio("a", "b", offset=1))) == [
        (2.0,),
        (None,),
        (None,),
    ]


def test_upper_bound_falls_in_last_bin(spark):
    rows = [(0.0, 0.0, 10.0), (9.9, 0.0, 10.0), (10.0, 0.0, 10.0), (5.0, 5.0, 5.0)]
    df = make_dataframe(spark, rows, "v DOUBLE, lo DOUBLE, hi DOUBLE")
    bins_df = df.select(numeric.equal_width_bin("v", "lo", "hi", 4))
    assert to_row_tuples(bins_df) == [(0,), (3,), (3,), (0,)]


def test_string_and_numeric_sql_literals_round_trip(spark):
    # Synthetic strings that exercise SQL literal escaping.
    values = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "a\nb",
        "𠮷",
        -1e-320,
        0.1,
        -(2**63),
        INF,
    ]
    literals = [
        sql_text.text(v) if isinstance(v, str) else sql_text.number(v) for v in values
    ]
    assert list(spark.range(1).selectExpr(*literals).first()) == values


def test_formatting_matches_python(spark):
    values = (np.arange(-3000, 3001) / 200).tolist() + [
        -0.0,
        -0.004,
        1e-30,
        1234567.25,
        1e15 + 0.5,
    ]
    formats = {
        ".1f": format_fixed_point(F.col("v"), 1),
        ".0%": format_percentage(F.col("v")),
    }
    for spec, expression in formats.items():
        assert evaluate_expression(spark, values, "DOUBLE", expression) == [
            format(v, spec) for v in values
        ]


@pytest.mark.parametrize(
    "pairs, mae, r2",
    [
        ([(1, 11), (2, 12), (3, 13)], 10, -149),
        ([(0.1, 0.1)] * 30, 0, 1),
        ([(0.1, 1.1)] * 30, 1, 0),
        ([(1, 1), (3, 3), (100, None)], 0, 1),
        ([(1, 2)], 1, None),
        ([], None, None),
    ],
)
def test_regression_metrics(spark, pairs, mae, r2):
    predictions_df = make_dataframe(spark, pairs, "observed DOUBLE, predicted DOUBLE")
    assert tuple(predictions_df.agg(*score_columns()).first()) == pytest.approx(
        (mae, r2)
    )


def test_unknown_metric_error_includes_name():
    with pytest.raises(ValueError, match="accuracy"):
        score_columns(["mae", "accuracy"])


def generate_random_strings(alphabet: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(count)]


def test_fields_match_the_csv_module(spark):
    def parse_fields(line):
        first, *rest = csv.reader([line, "end"])
        return first if rest else None

    lines = generate_random_strings(
        ['"', '"', ",", ",", "a", " ", "\\", "é", "$1"], 3000
    )
    assert evaluate_expression(
        spark, lines, "STRING", csv_text.fields(F.col("v"))
    ) == list(map(parse_fields, lines))


def test_records_match_the_csv_module(spark):
    def parse_records(text):
        return [row for row in csv.reader(io.StringIO(text, newline="")) if row]

    texts = generate_random_strings(['"', ",", "a", "\n", "\r\n", '""'], 3000)
    valid_texts = [
        text for text in texts if parse_records(text + "\nend")[-1] == ["end"]
    ]
    parse_expr = F.transform(csv_text.records(F.col("v")), csv_text.fields)
    assert evaluate_expression(spark, valid_texts, "STRING", parse_expr) == list(
        map(parse_records, valid_texts)
    )


def test_long_quoted_field_does_not_overflow_stack(spark):
    text = 'say "a, b" ' * 50_000
    line = '1,"' + text.replace('"', '""') + '",2'
    parse_expr = F.transform(csv_text.records(F.col("v")), csv_text.fields)
    assert evaluate_expression(spark, [line], "STRING", parse_expr) == [
        [["1", text, "2"]]
    ]


def test_only_finite_decimals_are_parsed(spark):
    valid = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5, "1e+3": 1000, "1E-2": 0.01}
    invalid = [
        "",
        ".",
        "12d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1 mg",
        "1\n",
        "١",
    ]
    actual = evaluate_expression(
        spark, [*valid, *invalid], "STRING", csv_text.parse_finite_decimal(F.col("v"))
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]
