"""The collector's batch logic: 3-second arrival batches of English posts up to a quota.

A batch is kept whole; collection stops after the first batch whose running
total of kept rows exceeds the quota (strictly). The running total is a prefix
sum over batches, computed in two levels so that no single task has to order
every batch of a long feed: totals per block of batches are summed in a small
global window, and each block then adds its own running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brevity.functions.tags import time_unit, unit_start

BATCH_SECONDS = 3
QUOTA = 10_000
# Batches per block of the two-level prefix sum (one day of 3-second batches).
BLOCK_BATCHES = 28_800


def english_rows(posts: DataFrame, lang: str = "en", batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """``(batch_id, post_id, text)`` for rows whose language is exactly ``lang``."""
    return posts.where(F.col("lang") == F.lit(lang)).select(
        time_unit("received_at", batch_seconds).alias("batch_id"), "post_id", "text"
    )


def running_totals(batch_counts: DataFrame, block: int = BLOCK_BATCHES) -> DataFrame:
    """Adds ``running_total`` (inclusive prefix sum of ``n_posts`` in ``batch_id`` order)."""
    with_block = batch_counts.withColumn("_block", F.floor(F.col("batch_id") / block))
    block_sums = with_block.groupBy("_block").agg(F.sum("n_posts").alias("_block_total"))
    offsets = block_sums.withColumn(
        "_offset",
        F.sum("_block_total").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_block", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_block").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        with_block.join(offsets, "_block")
        .withColumn("running_total", (F.col("_offset") + F.sum("n_posts").over(within)).cast("long"))
        .drop("_block", "_offset")
    )


def batch_manifest(posts: DataFrame, quota: int = QUOTA, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """``(batch_id, batch_start, n_posts, running_total)`` up to the batch that passes the quota."""
    counts = english_rows(posts, batch_seconds=batch_seconds).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    totals = running_totals(counts)
    kept = totals.where(F.col("running_total") - F.col("n_posts") <= F.lit(quota))
    return kept.select(
        "batch_id", unit_start("batch_id", batch_seconds).alias("batch_start"), "n_posts", "running_total"
    )


def archived_rows(posts: DataFrame, quota: int = QUOTA, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Every English row of a kept batch, ``(batch_id, post_id, text)``.

    The last kept batch is found first (one number); rows are then selected
    with a plain range predicate on the batch id.
    """
    manifest = batch_manifest(posts, quota, batch_seconds)
    last = manifest.agg(F.max("batch_id")).first()[0]
    if last is None:
        return english_rows(posts, batch_seconds=batch_seconds).where(F.lit(False))
    # The bound on received_at is a literal, so the Parquet scan skips later row groups.
    bounded = posts.where(F.col("received_at") < unit_start(F.lit(last + 1), batch_seconds))
    return english_rows(bounded, batch_seconds=batch_seconds)


def archive_lines(rows: DataFrame) -> DataFrame:
    """The archive as it reads back: ``(batch_id, line)``, one row per text line.

    Each text is written followed by a line end; reading splits at ``\\n``,
    ``\\r\\n`` or a lone ``\\r``. Splitting the text plus its line end and
    dropping the final empty piece gives exactly those lines.
    """
    pieces = F.split(F.concat(F.col("text"), F.lit("\n")), "\r\n|\n|\r", -1)
    lines = F.slice(pieces, 1, F.size(pieces) - 1)
    return rows.select("batch_id", F.explode(lines).alias("line"))


# Reference SQL (DuckDB) for the collector with the default quota, over a view ``posts``.
_BATCHES_SQL = """
WITH b AS (
  SELECT epoch_us(received_at) // 3000000 AS batch_id, count(*) AS n_posts FROM posts WHERE lang = 'en' GROUP BY 1
),
t AS (SELECT batch_id, n_posts, sum(n_posts) OVER (ORDER BY batch_id) AS running_total FROM b),
kept AS (SELECT * FROM t WHERE running_total - n_posts <= 10000)"""

COLLECTOR_BATCH_MANIFEST_SQL = _BATCHES_SQL + """
SELECT batch_id, to_timestamp(batch_id * 3) AS batch_start, n_posts, CAST(running_total AS BIGINT) AS running_total
FROM kept
"""

COLLECT_ENGLISH_POSTS_SQL = _BATCHES_SQL + """
SELECT epoch_us(received_at) // 3000000 AS batch_id, post_id, text FROM posts
WHERE lang = 'en' AND epoch_us(received_at) // 3000000 <= (SELECT max(batch_id) FROM kept)
"""
