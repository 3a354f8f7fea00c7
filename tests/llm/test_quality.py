import pytest

from slopewise.llm import jobs, jobs_sql, quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_leading_columns_match,
    documents,
    prose,
)
from tests.support import make_dataframe

COOKIE_NOTICE = "We use cookies, 2024!"


def test_text_statistics_match_reference_sql(spark, corpus):
    assert_leading_columns_match(
        jobs.quality_rules(spark, corpus), corpus, jobs_sql.TEXT_STATISTICS
    )


def test_removes_boilerplate_per_host_ignoring_duplicate_documents(spark):
    legal_notice = prose(999, 80)
    rows = [
        (n, f"{COOKIE_NOTICE}\n{prose(n, 60)}\n---\n{legal_notice}", None)
        for n in range(6)
    ]
    rows += [
        (10, f"WE  USE COOKIES 1999\n{prose(10, 60)}", None),
        (11, f"{legal_notice}\n{prose(11, 20)}", None),
        (12, f"{COOKIE_NOTICE}\n{prose(12, 60)}", "elsewhere"),
    ]
    rows += [(20, prose(20, 60), None)] * 30
    result_rows = quality.evaluate_quality(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).collect()
    actual = {
        row.doc_id: (row.clean_text, row.n_removed_lines, row.kept)
        for row in result_rows
    }
    assert len(result_rows) == len(rows) and not any(
        row.base_failed for row in result_rows
    )
    assert actual[0] == (f"{prose(0, 60)}\n---", 2, False)
    assert actual[10] == (prose(10, 60), 1, True)
    assert actual[11] == (prose(11, 20), 1, False)
    assert actual[12] == (f"{COOKIE_NOTICE}\n{prose(12, 60)}", 0, True)
    assert actual[20] == (prose(20, 60), 0, True)


def test_boilerplate_line_must_exceed_host_share_threshold(spark, as_if_huge):
    texts = [
        f"{'common' if n < 11 else 'rarer' if n < 21 else ''}\n{prose(n, 9)}"
        for n in range(40)
    ]
    result_df = quality.evaluate_quality(
        documents(spark, texts), quality.QualityThresholds(line_share=0.25)
    )
    assert {row.doc_id for row in result_df.collect() if row.n_removed_lines} == set(
        range(11)
    )


@pytest.mark.parametrize("is_shuffled", [False, True])
def test_removes_lines_above_max_frequency_regardless_of_host_size(
    spark, request, is_shuffled
):
    if is_shuffled:
        request.getfixturevalue("as_if_huge")
    footers = ["\ncommon"] * 11 + ["\nrarer"] * 10 + [""] * 2000
    rows = [(n, prose(n, 3) + footer, "large") for n, footer in enumerate(footers)]
    rows += [rows[0], rows[11], (-1, rows[0][1], "elsewhere")]
    result_df = quality.evaluate_quality(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).select("doc_id", "clean_text")
    expected = [(n, prose(n, 3) if n in range(11) else text) for n, text, _ in rows]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_rejects_documents_that_are_mostly_boilerplate_or_too_short_after_cleaning(
    spark,
):
    # Each case is (content word count, boilerplate word count, whether the document is kept).
    cases = [
        (50, 950, False),
        (34, 19, False),
        (60, 61, False),
        (60, 60, True),
        (50, 19, True),
    ]
    cases = [*cases, (50, 0, True)] * 5
    texts = [
        f"{prose(n, n_content)}\n{prose(1000 + n_boilerplate, n_boilerplate)}"
        for n, (n_content, n_boilerplate, _) in enumerate(cases)
    ]
    result_rows = quality.evaluate_quality(documents(spark, texts)).collect()
    assert not any(row.base_failed for row in result_rows)
    actual = {row.doc_id: (row.n_removed_words, row.kept) for row in result_rows}
    assert actual == {n: case[1:] for n, case in enumerate(cases)}


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = f"{prose(1, 50_000)}\n" * 2
    rows = [
        (None, None, None, "mine", "old"),
        (1, "", "a", "mine", "old"),
        (2, long_text, "a", None, None),
    ]
    docs_df = make_dataframe(
        spark, rows, f"{DOCUMENT_SCHEMA}, _host STRING, kept STRING"
    )
    result_df = quality.evaluate_quality(docs_df).select(
        "doc_id", "_host", "kept", "clean_text", "n_repeat_words"
    )
    assert set(map(tuple, result_df.collect())) == {
        (None, "mine", False, None, 0),
        (1, "mine", False, "", 0),
        (2, None, False, long_text, 100_000),
    }
    assert quality.evaluate_quality(documents(spark, [])).count() == 0
