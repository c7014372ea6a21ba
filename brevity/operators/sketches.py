"""Bounded-memory summaries of tag streams: distinct counts, windowed top-k and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brevity.functions.tags import time_unit, unit_start
from brevity.operators import trends

# HyperLogLog register count 2^12: about 1.6 % standard error per window.
HLL_LG_K = 12
# Tags tracked by a top-k summary. Its estimates are off by at most 3.5 / 2^14 of the
# occurrences it has seen, which is about 0.0002 of a window's.
TRACKED_TAGS = 10_000


def approx_distinct_tags(
    posts: DataFrame,
    window_seconds: int = trends.WINDOW_SECONDS,
    slide_seconds: int = trends.SLIDE_SECONDS,
    lg_k: int = HLL_LG_K,
) -> DataFrame:
    """Estimated distinct tags per sliding window, ``(window_end, n_tags_est)``.

    One HyperLogLog sketch per pane; each window merges the sketches of its
    panes, so a window's state is a fixed number of registers however many
    tags it holds.
    """
    occ = trends.tag_occurrences(posts)
    panes = occ.groupBy(time_unit("ts", slide_seconds).alias("pane")).agg(
        F.hll_sketch_agg("tag", lg_k).alias("sketch")
    )
    per_window = window_seconds // slide_seconds
    expanded = panes.select("pane", "sketch", F.explode(F.sequence(F.lit(1), F.lit(per_window))).alias("j"))
    merged = expanded.groupBy((F.col("pane") + F.col("j")).alias("end_unit")).agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return merged.select(
        unit_start("end_unit", slide_seconds).alias("window_end"),
        F.hll_sketch_estimate("sketch").cast("long").alias("n_tags_est"),
    )


def approx_top_k(
    posts: DataFrame,
    k: int = trends.TOP_K,
    window_seconds: int = trends.WINDOW_SECONDS,
    slide_seconds: int = trends.SLIDE_SECONDS,
    tracked: int = TRACKED_TAGS,
) -> DataFrame:
    """Top ``k`` per window from mergeable summaries: ``(window_end, rank, tag, n_est)``.

    Occurrences go straight into one frequent-items summary per pane, so no count per tag is
    ever built, and a window merges the summaries of its panes. A summary has a fixed largest
    size however many tags there are.
    """
    panes = (
        trends.tag_occurrences(posts)
        .groupBy(time_unit("ts", slide_seconds).alias("pane"))
        .agg(F.call_function("approx_top_k_accumulate", F.col("tag"), F.lit(tracked)).alias("summary"))
    )
    ends = F.sequence(F.col("pane") + 1, F.col("pane") + window_seconds // slide_seconds)
    windows = (
        panes.select("summary", F.explode(ends).alias("end_unit"))
        .groupBy("end_unit")
        .agg(F.call_function("approx_top_k_combine", F.col("summary"), F.lit(tracked)).alias("summary"))
    )
    # A few more than needed are read, since a summary lists ties in no fixed order.
    leaders = F.call_function("approx_top_k_estimate", F.col("summary"), F.lit(min(10 * k, tracked)))
    counts = windows.select(unit_start("end_unit", slide_seconds).alias("window_end"), F.inline(leaders).alias("tag", "n"))
    return trends.top_k(counts, k).select("window_end", "rank", "tag", F.col("n").alias("n_est"))


def heavy_hitters(posts: DataFrame, share: float = 0.001) -> DataFrame:
    """Tags making up at least ``share`` of all occurrences, ``(tag, n_est)``.

    Counts are combined map-side before the shuffle, so a hot tag costs one
    row per task. The total is one number, computed first; the counts are
    kept on disk and in memory between the two passes.
    """
    counts = trends.tag_occurrences(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n_est")).persist()
    total = counts.agg(F.sum("n_est")).first()[0] or 0
    return counts.where(F.col("n_est") >= F.lit(float(total) * share)).select("tag", "n_est")
