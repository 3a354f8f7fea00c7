import pytest

from slopewise.llm import jobs, jobs_sql, licenses
from slopewise.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import assert_leading_columns_match, documents, prose
from tests.support import make_dataframe, get_query_plan

(BSD,) = (template.wording for template in TEMPLATES if template.label == "bsd")


def matches(spark, texts, *args) -> list[list]:
    scanned_rows = licenses.scan_licenses(documents(spark, texts), *args).collect()
    return [row.matches for row in sorted(scanned_rows)]


def test_license_name_positions_match_reference_sql(spark, corpus):
    result_df = jobs.license_scan(spark, corpus)
    assert_leading_columns_match(result_df, corpus, jobs_sql.LICENSE_NAME_POSITIONS)
    assert "Exchange" not in get_query_plan(result_df)
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_every_template_matches_at_correct_offset(spark):
    matches_by_doc = matches(
        spark,
        [f"{prose(1, 7)} {template.wording} {prose(2, 7)}" for template in TEMPLATES],
    )
    for index, doc_matches in enumerate(matches_by_doc):
        assert [(m.start, m.score) for m in doc_matches if m.template == index] == [
            (7, 1.0)
        ]


def test_matching_tolerates_edits_but_requires_key_phrases(spark):
    edited = BSD.replace("with or without", "whether with or lacking").replace(
        "following ", ""
    )
    negated = BSD.replace("are permitted", "are forbidden")
    reordered = " ".join(sorted(BSD.split()))
    (match,), *other_matches = matches(spark, [edited, negated, reordered])
    assert match.label == "bsd" and 0.6 < match.score < 1
    assert other_matches == [[], []]


def test_reports_all_overlapping_matches(spark):
    (doc_matches,) = matches(spark, ["la la la la"], [LicenseTemplate("song", "la la")])
    assert [match.start for match in doc_matches] == [0, 1, 2]
    with pytest.raises(ValueError, match="two words"):
        matches(spark, [], [LicenseTemplate("short", "la")])


def test_common_words_have_lower_idf(spark):
    idf = licenses.compute_idf(
        documents(spark, ["by mit", "BY by", None]), {"by", "mit"}, "text"
    )
    assert 1 < idf["by"] < idf["mit"]


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "MIT License " * 30_000
    rows = [(None, 1, 2), ("", 1, 2), (long_text, None, 2), (long_text, None, 2)]
    scanned_df = licenses.scan_licenses(
        make_dataframe(spark, rows, "text STRING, matches INT, _record INT")
    )
    actual = scanned_df.selectExpr("n_words", "size(matches)", "_record").collect()
    assert sorted(map(tuple, actual)) == [(0, 0, 2)] * 2 + [(60_000, 30_000, 2)] * 2
    assert matches(spark, []) == []
