"""Trending hashtags over sliding time windows.

A window ``[end - length, end)`` ends on a multiple of ``slide`` seconds since
the epoch, so every row falls into ``length / slide`` windows. Expanding each
occurrence into all of its windows would multiply the data by that factor
(75 for 600 s sliding by 8 s). Instead occurrences are first counted per
``slide``-long pane and tag. The pane counts are then dealt out by tag and time
block, a pane near the edge of a block going to both sides. There a running sum
takes up each pane's count at the first window that contains it and drops it after
the last, so the expanded rows need neither a shuffle nor memory to be summed.

Ranking within a window uses ``row_number`` with a filter, which Catalyst
plans as a ``WindowGroupLimit`` on both sides of the shuffle, so only the
first ``k`` rows of every window and partition cross the network. Leaderboards
also need the number of all tags of a window and take both from groups of tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brevity.functions.tags import hashtags, space_pieces, time_unit, unit_start

WINDOW_SECONDS = 600
SLIDE_SECONDS = 8
TOP_K = 10
# Length of a time block in windows. Longer blocks copy fewer panes, shorter ones spread a tag wider.
BLOCK_WINDOWS = 4
# Posts whose window counts one task sorts: some 4 million rows.
PART_POSTS = 40_000
# Groups in which the tags of a window are ranked before they meet.
TAG_GROUPS = 16


def tag_occurrences(posts: DataFrame, time_col: str = "received_at") -> DataFrame:
    """One row ``(ts, tag)`` per hashtag occurrence; copies and repeats all count."""
    return posts.select(F.col(time_col).alias("ts"), F.explode(hashtags("text")).alias("tag"))


def hashtag_positions(posts: DataFrame) -> DataFrame:
    """One row ``(post_id, pos, tag)`` per occurrence, ``pos`` counting empty pieces from 0."""
    return (
        posts.select("post_id", F.posexplode(space_pieces("text")).alias("pos", "tag"))
        .where(F.col("tag").startswith("#"))
        .select("post_id", F.col("pos").cast("int").alias("pos"), "tag")
    )


def tag_totals(posts: DataFrame) -> DataFrame:
    """Whole-feed totals per tag: occurrences and distinct posts.

    Counted in two exact stages: occurrences per (tag, post_id) first, then
    per tag. A hot tag's rows are spread over the first stage by post id, and
    every stage combines map-side, so no task sees a tag's raw rows at once.
    """
    per_post = (
        posts.select("post_id", F.explode(hashtags("text")).alias("tag"))
        .groupBy("tag", "post_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return per_post.groupBy("tag").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_posts"))


def related_tags(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every tag the ``k`` others used most often in the same posts: ``(tag, rank, other, n, n_both, similarity)``.

    A post uses a tag once, however often it was delivered or repeats it. ``similarity`` is the
    share of the posts with either tag that have both. Pairs are built within a post and counted
    map-side, so a hot tag sends one row per partner and task.
    """
    uses = posts.select("post_id", F.explode(F.array_distinct(hashtags("text"))).alias("tag")).distinct()
    per_post = uses.groupBy("post_id").agg(F.sort_array(F.collect_list("tag")).alias("tags")).where(F.size("tags") > 1)
    # Each pair is counted once, in the order of its tags, and then read both ways.
    first = per_post.select("tags", F.posexplode("tags").alias("at", "tag"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = first.select("tag", F.explode(later).alias("other")).groupBy("tag", "other").agg(F.count(F.lit(1)).alias("n_both"))
    both_ways = F.array(F.struct("tag", "other"), F.struct(F.col("other").alias("tag"), F.col("tag").alias("other")))
    totals = uses.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    tied = (
        pairs.select("n_both", F.inline(both_ways))
        .join(totals, "tag")
        .join(totals.select(F.col("tag").alias("other"), F.col("n").alias("n_other")), "other")
        .withColumn("similarity", F.col("n_both") / (F.col("n") + F.col("n_other") - F.col("n_both")))
    )
    order = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.asc("other"))
    ranked = tied.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("tag", "rank", "other", "n", "n_both", "similarity")


def tag_topics(classified: DataFrame) -> DataFrame:
    """What tags are about, from rows ``(text, topic)``: ``(tag, topic, n, n_tag, lift)``.

    ``lift`` compares a topic's share of the tag's rows with its share of all rows.
    """
    sizes = classified.groupBy("topic").agg(F.count(F.lit(1)).alias("n_topic"))
    # One row per topic.
    shares = sizes.select("topic", (F.col("n_topic") / F.sum("n_topic").over(Window.partitionBy(F.lit(1)))).alias("share"))
    counts = (
        classified.select("topic", F.explode(F.array_distinct(hashtags("text"))).alias("tag"))
        .groupBy("tag", "topic")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n_tag", F.sum("n").over(Window.partitionBy("tag")))
    )
    lift = F.col("n") / F.col("n_tag") / F.col("share")
    return counts.join(F.broadcast(shares), "topic").select("tag", "topic", "n", "n_tag", lift.alias("lift"))


def pane_counts(occurrences: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Occurrences per pane (``slide``-second interval number) and tag."""
    return occurrences.groupBy(time_unit("ts", slide_seconds).alias("pane"), "tag").agg(
        F.count(F.lit(1)).alias("c")
    )


def parts_for(posts: DataFrame) -> int:
    """Partitions over which the window counts of ``posts`` are spread, so that none outgrows a task's memory."""
    least = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-posts.count() // PART_POSTS))


def spread(frame: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over ``parts`` partitions, or as many as a shuffle has by default."""
    return frame.repartition(parts, *keys) if parts else frame.repartition(*keys)


def horizons_from_panes(
    panes: DataFrame, horizons: Sequence[int], slide_seconds: int = SLIDE_SECONDS, parts: int | None = None
) -> DataFrame:
    """Sliding-window counts ``(horizon_s, window_end, tag, n)`` for several window lengths at once.

    Pane ``p`` covers ``[p*slide, (p+1)*slide)`` and lies in the windows ending
    at ``(p + j) * slide`` for ``j = 1 .. window/slide``. Rows may carry a
    ``first_j`` column (default 1) to leave out the earliest windows of a pane,
    which is how lateness limits are applied.
    """
    if any(h % slide_seconds for h in horizons):
        raise ValueError("the window length must be a multiple of the slide")
    block = BLOCK_WINDOWS * max(horizons) // slide_seconds
    first_j = F.col("first_j") if "first_j" in panes.columns else F.lit(1)
    lengths = F.array(*[F.struct(F.lit(h).alias("horizon_s"), F.lit(h // slide_seconds).alias("last_j")) for h in horizons])
    spans = (
        panes.select("pane", "tag", "c", first_j.alias("first_j"), F.inline(lengths))
        .where("first_j <= last_j")
        .select("horizon_s", "tag", "c", (F.col("pane") + F.col("first_j")).alias("first"), (F.col("pane") + F.col("last_j")).alias("last"))
    )
    blocks = F.sequence(F.floor(F.col("first") / block), F.floor(F.col("last") / block))
    dealt = spread(spans.withColumn("block", F.explode(blocks)), parts, "tag", "block")
    # A pane's count comes in at the first of its windows and goes out after the last.
    comes = F.struct(F.greatest("first", F.col("block") * block).alias("unit"), F.col("c").alias("change"))
    goes = F.struct((F.least("last", F.col("block") * block + (block - 1)) + 1).alias("unit"), (-F.col("c")).alias("change"))
    changes = (
        dealt.select("horizon_s", "tag", "block", F.inline(F.array(comes, goes)))
        .groupBy("horizon_s", "tag", "block", "unit")
        .agg(F.sum("change").alias("change"))
    )
    order = Window.partitionBy("horizon_s", "tag", "block").orderBy("unit")
    levels = changes.select(
        "horizon_s", "tag", "unit",
        F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.lead("unit").over(order).alias("until"),
    ).where("n > 0")
    ends = F.explode(F.sequence(F.col("unit"), F.col("until") - 1)).alias("end_unit")
    return levels.select("horizon_s", "tag", "n", ends).select(
        "horizon_s", unit_start("end_unit", slide_seconds).alias("window_end"), "tag", "n"
    )


def windows_from_panes(
    panes: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    parts: int | None = None,
) -> DataFrame:
    """Sliding-window counts ``(window_end, tag, n)`` from pane counts ``(pane, tag, c)``."""
    return horizons_from_panes(panes, [window_seconds], slide_seconds, parts).drop("horizon_s")


def sliding_tag_counts(
    posts: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    time_col: str = "received_at",
    parts: int | None = None,
) -> DataFrame:
    """Occurrences of every tag in every sliding window, ``(window_end, tag, n)``."""
    panes = pane_counts(tag_occurrences(posts, time_col), slide_seconds)
    return windows_from_panes(panes, window_seconds, slide_seconds, parts)


def rank_tags(counts: DataFrame, by: Sequence[str] = ("window_end",)) -> DataFrame:
    """Adds ``rank``: position by ``n`` descending, then tag in code-point order."""
    order = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc("tag"))
    return counts.withColumn("rank", F.row_number().over(order))


def top_k(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The first ``k`` tags of every window, ``(window_end, rank, tag, n)``."""
    return rank_tags(counts).where(F.col("rank") <= k).select("window_end", "rank", "tag", "n")


def window_totals(counts: DataFrame) -> DataFrame:
    """Distinct tags and occurrences per window: ``(window_end, n_tags, n_occurrences)``."""
    return counts.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("n_tags"), F.sum("n").alias("n_occurrences")
    )


def leaderboards(
    counts: DataFrame, k: int = TOP_K, by: Sequence[str] = ("window_end",), parts: int | None = None
) -> DataFrame:
    """Top ``k`` per window with the window's distinct-tag ``total``.

    Tags are ranked and counted within groups first, and only the first ``k`` of each group
    meet in their window, so no task receives all tags of a window.
    """
    grouped = counts.withColumn("_group", F.pmod(F.hash("tag"), F.lit(TAG_GROUPS)))
    if parts:
        grouped = grouped.repartition(parts, *by, "_group")
    within = Window.partitionBy(*by, "_group")
    leaders = (
        grouped.withColumn("_place", F.row_number().over(within.orderBy(F.desc("n"), F.asc("tag"))))
        .withColumn("_tags", F.count(F.lit(1)).over(within))
        .where(F.col("_place") <= k)
    )
    # Each group's first tag carries the number of its tags.
    total = F.sum(F.when(F.col("_place") == 1, F.col("_tags")).otherwise(0)).over(Window.partitionBy(*by))
    ranked = rank_tags(leaders, by).withColumn("total", total)
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "tag", "n", "total")


def window_growth(
    panes: DataFrame, window_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS
) -> DataFrame:
    """Counts of every window next to those of the window before it: ``(window_end, tag, n, n_before)``.

    A pane adds to ``n`` in the windows that contain it and to ``n_before`` in as many later
    ones, so both come from one pass over the pane counts ``(pane, tag, c)``. As with single
    windows, panes are dealt out by tag and time block before they are spread over windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    per_window = window_seconds // slide_seconds
    block = BLOCK_WINDOWS * per_window
    first, last = F.col("pane") + 1, F.col("pane") + 2 * per_window
    blocks = F.sequence(F.floor(first / block), F.floor(last / block))
    dealt = panes.select("pane", "tag", "c", F.explode(blocks).alias("block")).repartition("tag", "block")
    ends = F.sequence(F.greatest(first, F.col("block") * block), F.least(last, F.col("block") * block + (block - 1)))
    inside = F.col("end_unit") - F.col("pane") <= per_window
    return (
        dealt.select("pane", "tag", "block", "c", F.explode(ends).alias("end_unit"))
        .groupBy("tag", "block", "end_unit")
        .agg(
            F.sum(F.when(inside, F.col("c")).otherwise(0)).alias("n"),
            F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("n_before"),
        )
        .select(unit_start("end_unit", slide_seconds).alias("window_end"), "tag", "n", "n_before")
    )


def rising(growth: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` tags of every window that grew most: ``(window_end, rank, tag, n, n_before)``.

    Only tags used more often than in the window before are ranked, by how much more.
    """
    order = Window.partitionBy("window_end").orderBy(F.desc(F.col("n") - F.col("n_before")), F.asc("tag"))
    ranked = growth.where(F.col("n") > F.col("n_before")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("window_end", "rank", "tag", "n", "n_before")


def report_lines(board: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The printed report as rows ``(window_end, line_no, line)``.

    Line 0 is the header with the distinct-tag total; line ``r`` is the tag of
    rank ``r`` with its count.
    """
    title = F.format_string(f"Popular topics in last {window_seconds} seconds (%d total):", F.col("total"))
    header = F.struct(F.lit(0).alias("line_no"), title.alias("line"))
    body = F.struct(
        F.col("rank").alias("line_no"), F.format_string("%s (%d tweets)", F.col("tag"), F.col("n")).alias("line")
    )
    lines = F.when(F.col("rank") == 1, F.array(header, body)).otherwise(F.array(body))
    return board.select("window_end", F.inline(lines))


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines as text, in order of windows and lines, each after its window's end."""
    end = F.date_format("window_end", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    ordered = lines.orderBy("window_end", "line_no")
    ordered.select(F.concat_ws("\t", end, "line").alias("value")).write.mode("overwrite").text(path)


def multi_horizon_leaderboards(
    posts: DataFrame,
    horizons: tuple[int, ...] = (60, 10),
    slide_seconds: int = 2,
    k: int = TOP_K,
    time_col: str = "received_at",
) -> DataFrame:
    """Independent leaderboards for several window lengths sharing one slide."""
    panes = pane_counts(tag_occurrences(posts, time_col), slide_seconds)
    return leaderboards(horizons_from_panes(panes, horizons, slide_seconds), k, ["horizon_s", "window_end"])


def late_limited_panes(
    posts: DataFrame,
    lateness_seconds: int = 600,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Pane counts on posting time where a row only counts in windows it reached in time.

    A row counts in the window ending at ``end`` only if it was received
    before ``end + lateness``. For a row in pane ``p`` that is every
    ``j >= first_j`` with ``first_j = max(1, floor((received - lateness) / slide) - p + 1)``;
    rows are counted per ``(pane, tag, first_j)``, almost always with ``first_j = 1``.
    """
    per_window = window_seconds // slide_seconds
    occ = posts.select(
        time_unit("created_at", slide_seconds).alias("pane"),
        time_unit(
            F.col("received_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds)),
            slide_seconds,
        ).alias("late_unit"),
        F.explode(hashtags("text")).alias("tag"),
    )
    first_j = F.greatest(F.lit(1), F.col("late_unit") - F.col("pane") + 1)
    return (
        occ.where(first_j <= per_window)
        .groupBy("pane", "tag", first_j.cast("int").alias("first_j"))
        .agg(F.count(F.lit(1)).alias("c"))
    )


# Reference SQL (DuckDB) for the trending queries, over a view ``posts``.
_OCCURRENCES_SQL = """
WITH occ AS (
  SELECT post_id, received_at, created_at, piece AS tag
  FROM (SELECT post_id, received_at, created_at, unnest(string_split(text, ' ')) AS piece FROM posts)
  WHERE starts_with(piece, '#')
)"""

EXTRACT_HASHTAGS_SQL = """
SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, piece AS tag
FROM (SELECT post_id, unnest(string_split(text, ' ')) AS piece,
             unnest(range(1, len(string_split(text, ' ')) + 1)) AS i FROM posts)
WHERE starts_with(piece, '#')
"""

TAG_TOTALS_SQL = _OCCURRENCES_SQL + """
SELECT tag, count(*) AS n, count(DISTINCT post_id) AS n_posts FROM occ GROUP BY tag
"""

_SLIDING_SQL = _OCCURRENCES_SQL + """,
counts AS (
  SELECT to_timestamp((epoch_us(received_at) // 8000000 + j) * 8) AS window_end, tag, count(*) AS n
  FROM occ CROSS JOIN range(1, 76) AS r(j)
  GROUP BY ALL
)"""

SLIDING_TAG_COUNTS_SQL = _SLIDING_SQL + """
SELECT window_end, tag, n FROM counts
"""

DISTINCT_TAGS_PER_WINDOW_SQL = _SLIDING_SQL + """
SELECT window_end, count(*) AS n_tags, CAST(sum(n) AS BIGINT) AS n_occurrences FROM counts GROUP BY window_end
"""

RANK_TAGS_SQL = _SLIDING_SQL + """
SELECT window_end, tag, n, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank
FROM counts
"""

TRENDING_TOP_K_SQL = _SLIDING_SQL + """
SELECT window_end, rank, tag, n FROM (
  SELECT window_end, tag, n, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""

_BOARDS_SQL = _SLIDING_SQL + """,
boards AS (
  SELECT window_end, rank, tag, n, total FROM (
    SELECT window_end, tag, n,
           CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank,
           count(*) OVER (PARTITION BY window_end) AS total
    FROM counts) WHERE rank <= 10
)"""

TRENDING_HASHTAGS_SQL = _BOARDS_SQL + """
SELECT window_end, rank, tag, n, total FROM boards
"""

TREND_REPORT_SQL = _BOARDS_SQL + """
SELECT window_end, 0 AS line_no, printf('Popular topics in last 600 seconds (%d total):', total) AS line
FROM boards WHERE rank = 1
UNION ALL
SELECT window_end, rank AS line_no, printf('%s (%d tweets)', tag, n) AS line FROM boards
"""

MULTI_HORIZON_TRENDS_SQL = _OCCURRENCES_SQL + """,
counts AS (
  SELECT h.horizon_s, to_timestamp((epoch_us(received_at) // 2000000 + j) * 2) AS window_end, tag, count(*) AS n
  FROM occ CROSS JOIN (VALUES (60), (10)) AS h(horizon_s) CROSS JOIN range(1, 31) AS r(j)
  WHERE j <= h.horizon_s / 2
  GROUP BY ALL
)
SELECT CAST(horizon_s AS INTEGER) AS horizon_s, window_end, rank, tag, n, total FROM (
  SELECT horizon_s, window_end, tag, n,
         CAST(row_number() OVER (PARTITION BY horizon_s, window_end ORDER BY n DESC, tag) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY horizon_s, window_end) AS total
  FROM counts) WHERE rank <= 10
"""

_EVENT_TIME_SQL = _OCCURRENCES_SQL + """,
counts AS (
  SELECT to_timestamp((epoch_us(created_at) // 8000000 + j) * 8) AS window_end, tag, count(*) AS n
  FROM occ CROSS JOIN range(1, 76) AS r(j)
  WHERE epoch_us(received_at) < (epoch_us(created_at) // 8000000 + j) * 8000000 + 600000000
  GROUP BY ALL
)"""

EVENT_TIME_TAG_COUNTS_SQL = _EVENT_TIME_SQL + """
SELECT window_end, tag, n FROM counts
"""

EVENT_TIME_TRENDING_TOP_K_SQL = _EVENT_TIME_SQL + """
SELECT window_end, rank, tag, n, total FROM (
  SELECT window_end, tag, n,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY window_end) AS total
  FROM counts) WHERE rank <= 10
"""

RISING_HASHTAGS_SQL = _OCCURRENCES_SQL + """,
counts AS (
  SELECT (epoch_us(received_at) // 8000000 + j) * 8 AS end_s, tag,
         count(*) FILTER (WHERE j <= 75) AS n, count(*) FILTER (WHERE j > 75) AS n_before
  FROM occ CROSS JOIN range(1, 151) AS r(j)
  GROUP BY ALL
)
SELECT to_timestamp(end_s) AS window_end, rank, tag, n, n_before FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY end_s ORDER BY n - n_before DESC, tag) AS INTEGER) AS rank
  FROM counts WHERE n > n_before) WHERE rank <= 10
"""

RELATED_HASHTAGS_SQL = _OCCURRENCES_SQL + """,
uses AS (SELECT DISTINCT post_id, tag FROM occ),
totals AS (SELECT tag, count(*) AS n FROM uses GROUP BY tag),
pairs AS (
  SELECT a.tag, b.tag AS other, count(*) AS n_both FROM uses a JOIN uses b ON a.post_id = b.post_id AND a.tag <> b.tag
  GROUP BY ALL
),
tied AS (
  SELECT p.tag, p.other, t.n, p.n_both, p.n_both / (t.n + o.n - p.n_both) AS similarity
  FROM pairs p JOIN totals t ON t.tag = p.tag JOIN totals o ON o.tag = p.other
)
SELECT tag, rank, other, n, n_both, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, other) AS INTEGER) AS rank FROM tied)
WHERE rank <= 10
"""
