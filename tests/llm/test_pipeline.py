import subprocess
import sys
from collections import Counter
from pathlib import Path

import corpus_pipeline
from slopewise.execution import written
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import make_arrow_table, make_dataframe, write_table

SCHEMA = "doc_id BIGINT, text STRING, source STRING, n_chars BIGINT, kept STRING, position INT"
# Synthetic address for testing.
EMAIL_ADDRESS = "kim.12@mail.example.com"


def test_each_stage_processes_previous_stage_output(spark):
    texts = [f"Subscribe today\n{prose(seed, 100)}" for seed in range(6)]
    texts += [
        f"{prose(0, 100)} again",
        texts[1],
        f"{prose(8, 100)} {EMAIL_ADDRESS}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, None, None, "mine", 7) for doc_id, text in enumerate(texts)]
    docs_df = make_dataframe(spark, [*rows, rows[2]], SCHEMA)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == make_dataframe(spark, [], SCHEMA).dtypes
        docs_df = written(stage(spark, docs_df, ""))
        rows_by_stage[name] = docs_df.collect()
    ids_by_stage = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }

    assert ids_by_stage["quality_rules"] == [0, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert (
        ids_by_stage["near_duplicates"] == ids_by_stage["pii"] == [0, 1, 2, 3, 4, 5, 8]
    )
    for row in rows_by_stage["pii"] + rows_by_stage["mixing"]:
        assert (
            row.text.startswith(prose(row.doc_id, 100))
            and EMAIL_ADDRESS not in row.text
        )
        assert row[3:] == (len(row.text), "mine", 7)
    assert set(Counter(ids_by_stage["mixing"]).values()) == {1, 2} and len(
        ids_by_stage["mixing"]
    ) in (10, 11)
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
    assert len({row.sequence_id for row in rows_by_stage["packing"]}) <= 3


def test_shuffle_stages_recover_from_task_failures():
    """Run in a subprocess because task retries require a different Spark master setting."""
    command = [sys.executable, "-m", "tests.llm.flaky_run"]
    repo_root = Path(__file__).parents[2]
    result = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    input_dir = write_table(tmp_path, "documents", make_arrow_table([], SCHEMA))
    assert corpus_pipeline.run(spark, input_dir).count() == 0


def test_sequences_preserve_file_order_beyond_five_digit_part_numbers(spark, tmp_path):
    part_numbers = [7, 20_000, 99_999, 100_000]
    for part_number in part_numbers:
        row = (part_number, " the" * 1500, None, None, None, None)
        write_table(
            tmp_path, f"part-{part_number:05d}", make_arrow_table([row], SCHEMA)
        )
    packed_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path)), ""
    )
    assert [
        row.doc_id for row in packed_df.orderBy("sequence_id").collect()
    ] == part_numbers
