"""Check deduplication, mixing and packing under task retries and nondeterministic row order."""

from pyspark.sql import functions as F

from slopewise.llm import jaccard, jobs, mixing, packing
from slopewise.session import build_session
from tests.flaky_run import unreliably
from tests.llm.support import DOCUMENT_SCHEMA, prose
from tests.support import assert_same_rows, make_dataframe

CAPACITY = 1500


def main() -> None:
    spark = build_session("local[4,2]", {"spark.sql.shuffle.partitions": "4"})
    spark.sparkContext.setLogLevel("OFF")
    rows = [(n, prose(n // 2, 60 + n), "abc"[n % 3]) for n in range(60)]
    stable_df = make_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(2)
    flaky_df = stable_df.mapInArrow(unreliably, stable_df.schema)

    assert_same_rows(jaccard.drop_near_duplicates(flaky_df), rows[::2])

    actual, expected = (
        mixing.build_mix(df, jobs.CURRICULUM).collect() for df in (flaky_df, stable_df)
    )
    assert actual == expected

    packed_rows = packing.pack(
        flaky_df.withColumn("length", F.length("text")), CAPACITY
    ).collect()
    assert sorted(row[:3] for row in packed_rows) == rows
    sequence_lengths = {}
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + len(row.text)
    assert max(sequence_lengths.values()) <= CAPACITY
    spark.stop()


if __name__ == "__main__":
    main()
