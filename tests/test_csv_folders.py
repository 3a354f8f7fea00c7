import random
from datetime import datetime

import pytest

from slopewise.errors import MissingInputError, OccupiedOutputError
from slopewise.sources.csv_folders import (
    read_csv,
    replace_csv,
    write_csv,
    write_indicator_csv,
)
from tests.support import assert_same_rows, make_dataframe, to_row_tuples


def test_special_characters_round_trip(spark, tmp_path):
    # Generate synthetic text from every character that CSV readers treat specially.
    alphabet = [*'",\\\n\r \t#aé𠮷', "\r\n", "null", "\ufeff", "\x00"]
    rng = random.Random(7)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(4000)]
    rows = [
        *zip(texts, reversed(texts)),
        (None, None),
        ("a", "b"),
        ('x"\n' * 20_000, "007"),
    ]
    df = make_dataframe(spark, [*rows, ("", "")], "a STRING, b STRING")
    assert_same_rows(replace_csv(df, str(tmp_path / "t")), [*rows, (None, None)])


def test_directory_is_overwritten_and_read_with_saved_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(2**63 - 1, 0.1 + 0.2, datetime(2025, 3, 30, 2, 30, 0, 123456), "007")]
    df = make_dataframe(
        spark, rows, "id BIGINT, v DOUBLE, at TIMESTAMP_NTZ, code STRING"
    )
    write_csv(spark.range(5), path)
    write_csv(df, path)
    assert read_csv(spark, path).dtypes == df.dtypes
    assert to_row_tuples(read_csv(spark, path)) == rows


def test_external_csv_schema_is_inferred_or_validated(spark, tmp_path):
    path = tmp_path / "foreign.csv"
    path.write_bytes(b'id,v,note\r\n1,2.5,"a, ""b"""\r\n')
    assert to_row_tuples(read_csv(spark, str(path))) == [(1, 2.5, 'a, "b"')]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(path), "v DOUBLE, id DOUBLE, note STRING").collect()


def test_unrelated_files_are_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OccupiedOutputError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_missing_input_raises(spark, tmp_path):
    path = str(tmp_path / "absent")
    with pytest.raises(MissingInputError, match="absent"):
        read_csv(spark, path)


@pytest.mark.parametrize("names", [[], ["plain", 'a,"b"', "two\nlines", " ${x} "]])
def test_indicator_columns_round_trip_across_part_files(spark, tmp_path, names):
    indices = [*range(len(names)), None]
    pairs = ((' x,"\n', 0.1), (None, None))
    rows = [(key, index, value, value) for key, value in pairs for index in indices]
    df = make_dataframe(
        spark, rows, "key STRING, slot BIGINT, a DOUBLE, b DOUBLE"
    ).repartition(3)
    write_indicator_csv(df, "slot", names, str(tmp_path / "t"))
    written_df = read_csv(spark, str(tmp_path / "t"))
    assert written_df.columns == ["key", *names, "a", "b"]
    expected = [
        (key, *(int(index == n) for n in indices[:-1]), *rest)
        for key, index, *rest in rows
    ]
    assert_same_rows(written_df, expected)
