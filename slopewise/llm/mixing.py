"""Curriculum-based data mixing, with source weights that change over the course of training.

The integral of a source's weight schedule sets its target word count, and the cumulative integral
gives the words required up to each point in training. Each source's documents are shuffled with a
seed, and each is scheduled at the time when that cumulative count reaches its midpoint. Sorting by
this position interleaves the sources according to their schedules. Uses only Spark built-ins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate as running_sums
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopewise.execution import SizedTable, checkpoint, measure, shuffle_partitions
from slopewise.llm.expressions import (
    column,
    count_matches,
    null_safe_key,
    let,
    unique_column_name,
)
from slopewise.operators.joins import join_lookup
from slopewise.operators.ordering import Running, with_running_totals, with_row_index

# Weights at evenly spaced points from the start to the end of training, linearly interpolated.
Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Weight schedules and sampling limits for the sources in a training mix.

    ``schedules`` are assigned round-robin to sources in code point order (nulls last), unless
    overridden in ``by_source``. A total of ``budget`` times the corpus word count is allocated in
    proportion to mean weight. Each source is capped at ``max_epochs`` times its own word count, and
    the excess is redistributed to the other sources by weight.
    """

    schedules: Sequence[Schedule]
    by_source: Mapping[str, Schedule] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        lengths = {len(schedule) for schedule in self.all_schedules}
        if not self.schedules or len(lengths) != 1 or min(lengths) < 2:
            raise ValueError(
                "All schedules need the same number of weights, two or more."
            )
        if (
            min(map(min, self.all_schedules)) < 0
            or self.budget < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "Weights and budget cannot be negative, nor max_epochs below 1."
            )

    @property
    def all_schedules(self) -> list[list[float]]:
        return [
            list(map(float, schedule))
            for schedule in (*self.schedules, *self.by_source.values())
        ]


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how often and where each row appears in the mix, without shuffling any text.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, the source's ``target``, ``taken``
    (words sampled) and ``positions`` (the approximate word offset of each occurrence in the mix).
    Documents are never split, so a source misses its target by at most half a document.

    Null or empty text has size 0 and is never sampled. Null is treated as a regular source, and keys
    may be null or duplicated. Rows with the same key, source and text are sampled together, at the
    same positions. The result is independent of row order, and empty input gives empty output.
    """
    plan_df = _place(docs, curriculum, key, text, source)
    return _expand_to_input_rows(
        plan_df, (F.col("size") * F.size("positions")).alias("taken"), "positions"
    )


def build_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the mix from :func:`plan_mix`: one row per occurrence, range-sorted by ``position``.

    Adds the ``position`` column, replacing any existing column with that name.
    """
    shuffle_key_col = unique_column_name(docs, "ticket")
    keyed_docs = docs.withColumn(
        shuffle_key_col, _shuffle_key(curriculum, key, text, source)
    )
    return _interleave(
        keyed_docs, _place(docs, curriculum, key, text, source), shuffle_key_col
    ).drop(shuffle_key_col)


def audit_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the same mix as :func:`build_mix` and report how each input row was sampled.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words sampled). A row's
    first and last occurrences are at ``first_position`` and ``last_position``, with zero-based row
    indices ``first_rank`` and ``last_rank``. These four columns are null for rows that were not
    sampled. Edge cases are handled as in :func:`plan_mix`.
    """
    plan_df = checkpoint(_place(docs, curriculum, key, text, source))
    shuffle_key_col = unique_column_name(docs, "ticket")
    keyed_docs = docs.withColumn(
        shuffle_key_col, _shuffle_key(curriculum, key, text, source)
    )
    mixed = _interleave(keyed_docs, plan_df, shuffle_key_col)
    ordered = mixed.select(shuffle_key_col, "position", F.monotonically_increasing_id())
    occurrences = measure(ordered.toDF("ticket", "position", "place"))
    ranked = with_row_index(
        occurrences.table, "rank", ["place"], max_group_rows=occurrences.n_rows
    )
    range_aggs = {
        f"{prefix}_{name}": agg_fn(name)
        for name in ("position", "rank")
        for prefix, agg_fn in (("first", F.min), ("last", F.max))
    }
    usage_stats = ranked.groupBy("ticket").agg(
        F.count("*").alias("n_uses"),
        *(expr.alias(name) for name, expr in range_aggs.items()),
    )
    sampled_words = F.expr("size * (coalesce(n_uses, 0) DIV n_rows) AS taken")
    return _expand_to_input_rows(
        plan_df.join(usage_stats, "ticket", "left"), sampled_words, *range_aggs
    )


def _expand_to_input_rows(plan_df: DataFrame, *columns: Column | str) -> DataFrame:
    expanded = plan_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    return expanded.select("doc_id", "size", "source_size", "target", *columns)


def _interleave(
    keyed_docs: DataFrame, plan_df: DataFrame, shuffle_key_col: str
) -> DataFrame:
    """Explode to one row per planned occurrence and sort all sources into one training order."""
    positions_col = unique_column_name(keyed_docs, "positions")
    sampled = plan_df.filter("size(positions) > 0")
    lookup = measure(
        sampled.select("ticket", "positions").toDF(shuffle_key_col, positions_col)
    )
    mixed = join_lookup(keyed_docs, lookup, [shuffle_key_col], "inner").withColumn(
        "position", F.explode(positions_col)
    )
    return mixed.orderBy("position", shuffle_key_col).drop(positions_col)


def _shuffle_key(curriculum: Curriculum, key: str, text: str, source: str) -> Column:
    """Return a seeded 128-bit hash that identifies a row and orders it within its source."""
    parts = (
        F.lit(curriculum.seed),
        column(key),
        column(source),
        F.xxhash64(column(text)),
    )
    return F.unhex(F.md5(F.to_json(F.array(*(part.cast("string") for part in parts)))))


def _place(
    docs: DataFrame, curriculum: Curriculum, key: str, text: str, source: str
) -> DataFrame:
    doc_sizes = docs.select(
        _shuffle_key(curriculum, key, text, source).alias("ticket"),
        column(key).alias("doc_id"),
        null_safe_key(column(source)).alias("source"),
        count_matches(column(text)).alias("size"),
    )
    deduplicated = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    n_words = F.col("size") * F.col("n_rows")
    source_sizes = deduplicated.groupBy("source").agg(
        F.sum(n_words).alias("source_size")
    )
    targets = _compute_source_targets(measure(source_sizes), curriculum)
    offsets_df = _with_word_offsets(deduplicated, n_words)

    schedules = curriculum.all_schedules
    weights = F.array(*map(F.lit, schedules))[F.col("schedule")]
    areas = F.array(*(F.lit(_cumulative_areas(schedule)) for schedule in schedules))[
        F.col("schedule")
    ]
    combined_schedule = _combine_schedules(targets.table, schedules)

    def to_position(midpoint: Column) -> Column:
        progress = _inverse_schedule_integral(
            midpoint / F.col("target") * F.col("weight"), weights, areas
        )
        return F.floor(
            let(progress, lambda t: _schedule_integral(combined_schedule, t))
        )

    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(curriculum.max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("ahead") + n_words / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint <= F.col("target")) & (n_words > 0)
    )
    return join_lookup(offsets_df, targets, ["source"]).withColumn(
        "positions", F.transform(sampled_midpoints, to_position)
    )


def _with_word_offsets(df: DataFrame, n_words: Column) -> DataFrame:
    """Add each row's word offset within its source, in shuffle key order.

    Shuffle keys are uniform, so their leading bits split even the largest source into equal buckets.
    """

    def exclusive_prefix_sum(
        value: Column, order_col: str, *partition_cols: str
    ) -> Column:
        return (
            F.sum(value).over(Window.partitionBy(*partition_cols).orderBy(order_col))
            - value
        )

    leading_bits = F.conv(F.hex(F.substring("ticket", 1, 4)), 16, 10).cast("bigint")
    bucket = F.shiftright(leading_bits * shuffle_partitions(df.sparkSession), 32)
    bucketed = df.withColumn("lane", bucket)
    bucket_sizes = bucketed.groupBy("source", "lane").agg(
        F.sum(n_words).alias("opening")
    )
    bucket_offsets = bucket_sizes.withColumn(
        "opening", exclusive_prefix_sum(F.col("opening"), "lane", "source")
    )
    word_offset = F.col("opening") + exclusive_prefix_sum(
        n_words, "ticket", "source", "lane"
    )
    return bucketed.join(bucket_offsets, ["source", "lane"]).withColumn(
        "ahead", word_offset
    )


def _compute_source_targets(sources: SizedTable, curriculum: Curriculum) -> SizedTable:
    """Compute each source's ``schedule``, mean ``weight`` and ``target``: min(cap, scale * weight)."""
    schedule_index = F.col("rank") % len(curriculum.schedules)
    for index, name in enumerate(curriculum.by_source, len(curriculum.schedules)):
        schedule_index = F.when(
            F.col("source") == null_safe_key(F.lit(name)), index
        ).otherwise(schedule_index)
    mean_weights = F.lit(
        [_cumulative_areas(schedule)[-1] for schedule in curriculum.all_schedules]
    )
    weight = F.col("weight")
    cap = F.col("source_size") * curriculum.max_epochs
    weighted = (
        with_row_index(sources.table, "rank", ["source"], max_group_rows=sources.n_rows)
        .select("source", "source_size", schedule_index.cast("int").alias("schedule"))
        .withColumn("weight", mean_weights[F.col("schedule")])
    )
    n_words, total_weight = weighted.agg(F.sum("source_size"), F.sum(weight)).first()

    # Water-filling: sources reach their caps in order of cap / weight. Capping too few or too many
    # underestimates the scale for the rest, so the correct scale is the maximum over all prefixes.
    prefixes = with_running_totals(
        weighted.filter(weight > 0).withColumn("full_at", cap / weight),
        {"capped_words": Running(F.sum, cap), "capped_weight": Running(F.sum, weight)},
        ["full_at", "source"],
        max_group_rows=sources.n_rows,
    ).fillna(0, ["capped_words", "capped_weight"])
    remaining_words = curriculum.budget * (n_words or 0) - F.col("capped_words")
    remaining_weight = (total_weight or 0.0) - F.col("capped_weight")
    scale = (
        prefixes.agg(F.max(F.try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return measure(
        weighted.withColumn("target", F.least(cap.cast("double"), scale * weight))
    )


def _combine_schedules(targets: DataFrame, schedules: list[list[float]]) -> list[float]:
    """Sum the schedules of all sources, scaled so that the integral is a word count."""
    by_schedule = (
        targets.filter("target > 0").groupBy("schedule").agg(F.sum(F.ceil("target")))
    )
    combined = [0.0] * len(schedules[0])
    for index, n_words in sorted(by_schedule.collect()):
        scale = n_words / _cumulative_areas(schedules[index])[-1]
        combined = [
            acc + scale * weight for acc, weight in zip(combined, schedules[index])
        ]
    return combined


def _cumulative_areas(schedule: Schedule) -> list[float]:
    """Integrate a schedule from time 0 to each of its points, the last of which is at time 1."""
    segment_areas = (
        (left + right) / 2 / (len(schedule) - 1) for left, right in pairwise(schedule)
    )
    return list(running_sums(segment_areas, initial=0.0))


def _schedule_integral(schedule: list[float], progress: Column) -> Column:
    n_segments = len(schedule) - 1
    weights = F.lit(schedule)
    segment = F.least(F.floor(progress * n_segments), F.lit(n_segments - 1)).cast("int")
    fraction = progress * n_segments - segment
    mean_weight = (
        weights[segment] + (weights[segment + 1] - weights[segment]) * fraction / 2
    )
    return (
        F.lit(_cumulative_areas(schedule))[segment]
        + mean_weight * fraction / n_segments
    )


def _inverse_schedule_integral(area: Column, weights: Column, areas: Column) -> Column:
    """Return the earliest time at which a schedule's integral reaches a positive ``area``."""
    n_segments = F.size(weights) - 1

    def solve_in_segment(segment: Column) -> Column:
        residual = (area - areas[segment]) * n_segments
        left = weights[segment]
        right = weights[segment + 1]
        interpolated_weight = F.sqrt(
            F.greatest(left * left + 2 * (right - left) * residual, F.lit(0.0))
        )
        return (segment + 2 * residual / (left + interpolated_weight)) / n_segments

    n_points_below = F.size(
        F.filter(areas, lambda cumulative_area: cumulative_area < area)
    )
    return let(F.least(n_points_below, n_segments) - 1, solve_in_segment)
