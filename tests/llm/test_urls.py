from pyspark.sql import functions as F

from slopewise.llm import jobs, jobs_sql, urls
from tests.llm.support import assert_leading_columns_match, prose
from tests.support import make_dataframe

PAGE_SCHEMA = "url STRING, is_bad BOOLEAN"


def test_verdicts_match_reference_sql(spark, corpus):
    result_df = jobs.url_filter(spark, corpus)
    assert_leading_columns_match(result_df, corpus, jobs_sql.URL_VERDICTS)
    verdicts_by_rule = {
        rule.host + rule.path: {rule.verdict} for rule in jobs.URL_RULES
    }
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, {"allow", "block"})
        for row in result_df.collect()
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    # Synthetic site where only the tag and user pages are labelled bad.
    sections = {"tag": True, "user": True, "news": False, "docs": False}
    rows = [
        (f"https://a.test/{section}/{prose(n, 1)}/{n}", is_bad)
        for section, is_bad in sections.items()
        for n in range(12)
    ]
    rows += [(f"https://a.test/shop/{n}", None) for n in range(5)]
    rows += [("https://c.test/once", True)]
    expected = {
        "https://a.test/tag/fresh/77": ("/{tag..user}/*/{n}", "block"),
        "https://a.test/user/fresh/77?page=2": ("/{tag..user}/*/{n}", "block"),
        "https://a.test/user/staff/1": ("/{tag..user}/*/{n}", "allow"),
        "https://a.test/news/fresh/77": ("/{docs..news}/*/{n}", "allow"),
        "https://a.test/shop/0": ("/shop/{n}", "allow"),
        "https://b.test/tag/fresh/77": ("/*/*/*", "allow"),
        "https://c.test/once": ("/*", "allow"),
    }
    pages_df = make_dataframe(
        spark, rows + [(url, None) for url in expected], PAGE_SCHEMA
    )
    classified_df = urls.classify_urls(
        pages_df, F.col("is_bad"), [urls.Rule(urls.ALLOW, "test", "/user/staff")]
    )
    actual = {row.url: (row.template, row.verdict) for row in classified_df.collect()}
    assert {url: actual[url] for url in expected} == expected


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_url = "https://a.test" + "/x" * 50_000
    rows = [
        (None, None, "old", 1),
        ("no scheme", False, "old", 1),
        *[(long_url, True, None, 1)] * 9,
    ]
    pages_df = make_dataframe(spark, rows, f"{PAGE_SCHEMA}, host STRING, _shape INT")
    classified_df = urls.classify_urls(
        pages_df, F.col("is_bad"), settings=urls.TreeSettings(max_depth=2)
    )
    actual = sorted(
        map(
            tuple,
            classified_df.select(
                "host", F.length("path"), "verdict", "_shape"
            ).collect(),
        )
    )
    assert actual == [("", 0, "allow", 1)] * 2 + [("a.test", 100_000, "block", 1)] * 9
    assert (
        urls.classify_urls(
            make_dataframe(spark, [], PAGE_SCHEMA), F.col("is_bad")
        ).count()
        == 0
    )
