"""Filter URLs using explicit rules and a tree of path templates learned from labels.

Each host's paths form a tree. Variable segments (numbers, ids, rare names) become wildcards, and
sibling branches with similar label distributions are merged, so a few labelled pages generalize to
a whole site section. A template is rejected if its purity (smoothed bad-label rate) is high.

The tree is built level by level by aggregating over distinct normalized paths ("shapes"). It uses
only built-in Spark operations and never collects all of a host's URLs into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewise.execution import checkpoint, measure
from slopewise.llm.expressions import (
    ascii_lower,
    column,
    find_all,
    let,
    null_to_empty,
    unique_column_name,
)
from slopewise.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
# Keywords that indicate gambling, drug, adult, spam and advertising URLs.
SUSPECT_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and rejecting templates.

    A branch is merged into its parent's wildcard if it has fewer than ``min_urls`` URLs, or if its
    bad-label rate is within ``z_score`` standard errors of the parent's. Outlier branches are
    bucketed into ``n_bands`` bands by bad-label rate and merged within each band. Segments beyond
    ``max_depth`` stay unsplit in the last level. Purity is smoothed with ``prior_labels``
    pseudo-counts at the overall bad-label rate.
    """

    min_urls: int = 3
    z_score: float = 2.0
    n_bands: int = 5
    max_depth: int = 6
    prior_labels: float = 2.0
    reject_purity: float = 0.75


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def match_longest_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Ties go to the first."""

    def match_rules(url_parts: Column) -> Column:
        host = F.concat(F.lit("."), url_parts["host"])
        path = url_parts["path"]
        matches = [
            F.when(
                host.endswith(f".{rule.host}") & path.startswith(rule.path),
                F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        return F.coalesce(*matches, F.lit(None)).cast(
            "struct<rule: string, verdict: string>"
        )

    return let(
        F.struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
        match_rules,
    )


def weak_label(
    url: Column, rules: Sequence[Rule], keywords: Sequence[str] = SUSPECT_WORDS
) -> Column:
    """Return a heuristic ``is_bad`` label for pages that have not been manually reviewed.

    A matching rule takes precedence. Otherwise, true if the URL has a suspect keyword, else null.
    """
    tokens = find_all(
        ascii_lower(F.concat(extract_host(url), extract_path(url))), "[a-z]+"
    )
    is_suspect = F.arrays_overlap(tokens, F.lit(list(keywords)).cast("array<string>"))
    return F.coalesce(
        match_longest_rule(url, rules)["verdict"] == BLOCK, F.when(is_suspect, True)
    )


def learn_templates(
    pages: DataFrame,
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each ``host`` and path ``shape``.

    ``is_bad`` is the label: true, false, or null for an unlabelled page.
    """
    shapes = pages.groupBy(
        extract_host(column(url_col)).alias("host"),
        _shape(extract_path(column(url_col))).alias("shape"),
    ).agg(
        F.count("*").alias("n_urls"),
        F.count(is_bad).alias("n_labelled"),
        F.count_if(is_bad).alias("n_bad"),
    )
    segments = F.split("shape", "/", settings.max_depth)
    shapes = checkpoint(shapes.withColumn("template", F.lit("")))
    depth, bad_rate = shapes.agg(
        F.max(F.size(segments)), (F.sum("n_bad") + 1) / (F.sum("n_labelled") + 2)
    ).first()
    for level in range(depth or 0):
        shapes = checkpoint(_extend_templates(shapes, F.get(segments, level), settings))

    # Cap the prior at 0.5 so that a template is never rejected without bad labels.
    prior_bad = settings.prior_labels * min(bad_rate or 0.0, 0.5)
    purity = F.try_divide(
        F.sum("n_bad") + prior_bad, F.sum("n_labelled") + settings.prior_labels
    )
    template_purity = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    return join_lookup(
        shapes.drop(*_COUNT_COLUMNS), measure(template_purity), ["host", "template"]
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    The verdict comes from the longest matching rule, falling back to the template's purity. A URL
    that is null or lacks ``://`` has an empty host and path. Duplicate rows are each counted and
    get the same verdict. Existing columns with these names are overwritten, and empty input returns
    an empty DataFrame.
    """
    host_col, shape_col, template_col, purity_col = (
        unique_column_name(pages, name)
        for name in ("host", "shape", "template", "purity")
    )
    templates = learn_templates(pages, is_bad, settings, url_col)
    lookup = templates.select("host", "shape", "template", "purity").toDF(
        host_col, shape_col, template_col, purity_col
    )
    url = column(url_col)
    keyed_pages = pages.withColumns(
        {host_col: extract_host(url), shape_col: _shape(extract_path(url))}
    )
    rule_match = match_longest_rule(url, rules)
    template_verdict = F.when(
        F.col(purity_col) >= settings.reject_purity, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "host": F.col(host_col),
        "path": extract_path(url),
        "rule": rule_match["rule"],
        "verdict": F.coalesce(rule_match["verdict"], template_verdict),
        "template": F.col(template_col),
        "purity": F.col(purity_col),
    }
    classified = join_lookup(
        keyed_pages, measure(lookup), [host_col, shape_col]
    ).withColumns(output_columns)
    return classified.drop(host_col, shape_col, template_col, purity_col)


def _shape(path: Column) -> Column:
    """Drop empty path segments and mask long hex ids as ``{id}`` and numbers as ``{n}``."""
    normalized = F.array_join(find_all(path, "[^/]+"), "/")
    id_pattern = (
        r"\b(?:\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,})\b"
    )
    return F.regexp_replace(
        F.regexp_replace(normalized, id_pattern, "{id}"), r"\d+", "{n}"
    )


def _extend_templates(
    shapes: DataFrame, segment: Column, settings: TreeSettings
) -> DataFrame:
    """Extend every template by one level, leaving shapes with no more segments unchanged."""
    parent_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", segment)
    branches = checkpoint(
        shapes.filter("segment IS NOT NULL")
        .groupBy(*parent_keys, "segment")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    parent_stats = branches.groupBy(*parent_keys).agg(
        F.try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("parent_share"),
        F.sum("n_labelled").alias("parent_labelled"),
    )
    pooled = join_lookup(branches, measure(parent_stats), parent_keys).withColumn(
        "pool", _branch_merge_key(settings)
    )

    min_segment = F.min("segment")
    max_segment = F.max("segment")
    is_literal = (min_segment == max_segment) & (F.sum("n_urls") >= settings.min_urls)
    pool_name = (
        F.when(is_literal, min_segment)
        .when(F.col("pool") == WILDCARD, WILDCARD)
        .otherwise(F.format_string("{%s..%s}", min_segment, max_segment))
    )
    pool_names = pooled.groupBy(*parent_keys, "pool").agg(pool_name.alias("name"))
    segment_names = join_lookup(
        pooled, measure(pool_names), [*parent_keys, "pool"]
    ).select(*parent_keys, "segment", "name")
    joined = join_lookup(shapes, measure(segment_names), [*parent_keys, "segment"])
    extended = joined.withColumn("template", F.concat_ws("/", "template", "name"))
    return extended.drop("segment", "name")


def _branch_merge_key(settings: TreeSettings) -> Column:
    """Return the grouping key shared by sibling branches that should be merged."""
    n_labelled = F.col("n_labelled")
    n_bad = F.col("n_bad")
    parent_rate = F.col("parent_share")
    # Variance of a branch's bad-label count when sampled from its parent without replacement.
    variance = (
        n_labelled
        * parent_rate
        * (1 - parent_rate)
        * (1 - n_labelled / F.col("parent_labelled"))
    )
    is_outlier = F.abs(n_bad - n_labelled * parent_rate) > settings.z_score * F.sqrt(
        variance
    )
    band = F.least(
        F.floor(n_bad / n_labelled * settings.n_bands), F.lit(settings.n_bands - 1)
    )
    return (
        F.when(F.col("n_urls") < settings.min_urls, WILDCARD)
        .when(n_labelled == 0, F.concat(F.lit("unlabelled "), "segment"))
        .when((variance > 0) & is_outlier, F.concat(F.lit("band "), band))
        .otherwise(WILDCARD)
    )
