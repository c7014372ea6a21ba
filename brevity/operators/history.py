"""History of the leaderboards: how long each tag stayed among the leaders, how high it rose, and who drove it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brevity.functions.tags import hashtags, time_unit, unit_start
from brevity.operators import trends

#: Length in panes of the time blocks by which stays and uses of a tag meet.
BLOCK = trends.BLOCK_WINDOWS * trends.WINDOW_SECONDS // trends.SLIDE_SECONDS


def stays(board: DataFrame, slide_seconds: int = trends.SLIDE_SECONDS) -> DataFrame:
    """Unbroken runs of windows whose leaders hold a tag: ``(tag, first, last, windows, best_rank, peak)``.

    ``board`` has ``(window_end, rank, tag, n)``; ``first`` and ``last`` are the numbers of window ends.
    In a run, the number of the end and the entry's place in the tag's own list grow together.
    """
    entries = board.withColumn("end", time_unit("window_end", slide_seconds))
    place = F.row_number().over(Window.partitionBy("tag").orderBy("end"))
    return (
        entries.withColumn("run", F.col("end") - place)
        .groupBy("tag", "run")
        .agg(
            F.min("end").alias("first"), F.max("end").alias("last"), F.count(F.lit(1)).alias("windows"),
            F.min("rank").alias("best_rank"), F.max("n").alias("peak"),
        )
        .drop("run")
    )


def trend_history(
    posts: DataFrame,
    board: DataFrame,
    window_seconds: int = trends.WINDOW_SECONDS,
    slide_seconds: int = trends.SLIDE_SECONDS,
) -> DataFrame:
    """One row per stay of a tag on the leaderboards, with the accounts that used it in those windows.

    Returns ``(tag, first_end, last_end, windows, best_rank, peak, n_users, top_share)``.
    ``top_share`` is the most active account's share of the uses.

    Uses are counted per tag, account and pane before they meet the stays, and both meet by tag
    and time block, so neither a long stay nor a tag that most posts carry ends up in one task.
    """
    runs = stays(board, slide_seconds).withColumn("from", F.col("first") - window_seconds // slide_seconds)
    dealt = runs.select(
        "tag", "first", "from", "last", F.explode(F.sequence(F.floor(F.col("from") / BLOCK), F.floor((F.col("last") - 1) / BLOCK))).alias("block")
    )
    uses = (
        posts.select("user_id", time_unit("received_at", slide_seconds).alias("pane"), F.explode(hashtags("text")).alias("tag"))
        .groupBy("tag", "user_id", "pane")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("block", F.floor(F.col("pane") / BLOCK))
    )
    within = (F.col("pane") >= F.col("from")) & (F.col("pane") < F.col("last"))
    per_user = uses.join(dealt, ["tag", "block"]).where(within).groupBy("tag", "first", "user_id").agg(F.sum("c").alias("c"))
    drivers = per_user.groupBy("tag", "first").agg(
        F.count(F.lit(1)).alias("n_users"), (F.max("c") / F.sum("c")).alias("top_share")
    )
    return runs.join(drivers, ["tag", "first"]).select(
        "tag",
        unit_start("first", slide_seconds).alias("first_end"),
        unit_start("last", slide_seconds).alias("last_end"),
        "windows", "best_rank", "peak", "n_users", "top_share",
    )


# Reference SQL (DuckDB) over a view ``posts``.
TREND_HISTORY_SQL = """
WITH occ AS (
  SELECT user_id, epoch_us(received_at) AS us, piece AS tag
  FROM (SELECT user_id, received_at, unnest(string_split(text, ' ')) AS piece FROM posts)
  WHERE starts_with(piece, '#')
),
counts AS (
  SELECT (us // 8000000 + j) * 8 AS end_s, tag, count(*) AS n FROM occ CROSS JOIN range(1, 76) AS r(j) GROUP BY ALL
),
boards AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY end_s ORDER BY n DESC, tag) AS INTEGER) AS rank FROM counts)
  WHERE rank <= 10
),
marked AS (
  SELECT *, CASE WHEN end_s - lag(end_s) OVER (PARTITION BY tag ORDER BY end_s) = 8 THEN 0 ELSE 1 END AS starts FROM boards
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY tag ORDER BY end_s) AS stay FROM marked),
runs AS (
  SELECT tag, min(end_s) AS first_s, max(end_s) AS last_s, count(*) AS windows, min(rank) AS best_rank, max(n) AS peak
  FROM numbered GROUP BY tag, stay
),
per_user AS (
  SELECT r.tag, r.first_s, o.user_id, count(*) AS c
  FROM runs r JOIN occ o ON o.tag = r.tag AND o.us >= (r.first_s - 600) * 1000000 AND o.us < r.last_s * 1000000
  GROUP BY ALL
),
drivers AS (SELECT tag, first_s, count(*) AS n_users, max(c) / sum(c) AS top_share FROM per_user GROUP BY ALL)
SELECT tag, to_timestamp(first_s) AS first_end, to_timestamp(last_s) AS last_end, windows, best_rank, peak, n_users, top_share
FROM runs JOIN drivers USING (tag, first_s)
"""
