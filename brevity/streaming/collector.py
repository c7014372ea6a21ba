"""The collector job on a stream: archive English posts by 3-second batch until a quota is passed.

Batches are 3-second arrival intervals (``floor(received_at / 3 s)``). Every
micro-batch:

- keeps the English rows, counts them per interval and records the counts in
  the manifest (``manifest/mb=<id>``, replaced on replay);
- finds the quota interval: the first interval, in order, whose running total
  of kept rows exceeds the quota. Once found it never moves, because earlier
  intervals are complete;
- archives the rows of every interval up to and including the quota interval
  as text, one folder per interval (``archive/batch_id=<id>/mb=<id>``, at most
  ``files_per_batch`` files each), so an interval that straddles two
  micro-batches is still archived whole;
- asks the controlling thread to stop once the arrival watermark has passed
  the end of the quota interval. Micro-batches after that write nothing.

The output root must be new or hold this job's own checkpoint, so that the
archive of another run is never mixed in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brevity import session as sess
from brevity.functions.tags import unit_start
from brevity.operators import collector as batches
from brevity.streaming.feed import claim_output, overwrite_partitions, run_to_end


@dataclass
class CollectorStream:
    spark: SparkSession
    root: str
    quota: int = batches.QUOTA
    lang: str = "en"
    batch_seconds: int = batches.BATCH_SECONDS
    files_per_batch: int = 10

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    def _manifest(self, before_mb: int) -> DataFrame | None:
        if not sess.has_data(self.spark, self.manifest_path):
            return None
        m = self.spark.read.parquet(self.manifest_path).where(F.col("mb") < before_mb)
        return m.groupBy("batch_id").agg(F.sum("n_posts").alias("n_posts"))

    def quota_batch(self, counts: DataFrame) -> int | None:
        """The first interval whose running total exceeds the quota, or None (counts are small)."""
        totals = batches.running_totals(counts)
        first = totals.where(F.col("running_total") > self.quota).agg(F.min("batch_id")).first()[0]
        return None if first is None else int(first)

    def process(self, batch: DataFrame, mb: int) -> None:
        english = batches.english_rows(batch, self.lang, self.batch_seconds).persist()
        earlier = self._manifest(mb)
        cutoff = self.quota_batch(earlier) if earlier is not None else None
        if cutoff is not None:
            done_at = (cutoff + 1) * self.batch_seconds * 1_000_000
            seen = self._seen_until(mb)
            if seen is not None and seen >= done_at:
                english.unpersist()
                return
        counts = english.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_posts"))
        if cutoff is None:
            combined = counts if earlier is None else earlier.unionByName(counts).groupBy("batch_id").agg(
                F.sum("n_posts").alias("n_posts")
            )
            cutoff = self.quota_batch(combined)
        kept = english if cutoff is None else english.where(F.col("batch_id") <= cutoff)
        kept_counts = counts if cutoff is None else counts.where(F.col("batch_id") <= cutoff)
        overwrite_partitions(kept_counts.withColumn("mb", F.lit(mb)), self.manifest_path, ["mb"])
        overwrite_partitions(kept.withColumn("mb", F.lit(mb)), f"{self.root}/rows", ["mb"])
        archive = kept.select("batch_id", F.col("text").alias("value")).withColumn("mb", F.lit(mb))
        overwrite_partitions(archive.repartition(self.files_per_batch), self.archive_path, ["batch_id", "mb"], "text")
        seen = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        prev = self._seen_until(mb)
        mark = max(x for x in (seen, prev) if x is not None) if (seen is not None or prev is not None) else None
        if mark is not None:
            sess.write_text_file(self.spark, f"{self.root}/marks/{mb:012d}", str(mark))
        if cutoff is not None and mark is not None and mark >= (cutoff + 1) * self.batch_seconds * 1_000_000:
            sess.write_text_file(self.spark, f"{self.root}/_quota_reached", str(cutoff))
        english.unpersist()

    def _seen_until(self, mb: int) -> int | None:
        names = [n for n in sess.list_names(self.spark, f"{self.root}/marks") if n.isdigit() and int(n) < mb]
        if not names:
            return None
        return int(sess.read_text_file(self.spark, f"{self.root}/marks/{max(names)}"))

    def run(self, stream: DataFrame, trigger: dict | None = None):
        """Run until the quota batch is complete or, with the default trigger, the feed is drained."""
        claim_output(self.spark, self.root, "collector")
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
        while query.isActive:
            if sess.path_exists(self.spark, f"{self.root}/_quota_reached"):
                query.stop()
                return query
            query.awaitTermination(1)
        run_to_end(query)
        return query

    def manifest(self) -> DataFrame:
        """``(batch_id, batch_start, n_posts, running_total)`` of the archived intervals."""
        counts = self.spark.read.parquet(self.manifest_path).groupBy("batch_id").agg(F.sum("n_posts").alias("n_posts"))
        totals = batches.running_totals(counts)
        return totals.select(
            "batch_id", unit_start("batch_id", self.batch_seconds).alias("batch_start"), "n_posts", "running_total"
        )

    def archived_rows(self) -> DataFrame:
        """The archived rows with their keys: ``(batch_id, post_id, text)``."""
        return self.spark.read.parquet(f"{self.root}/rows").select("batch_id", "post_id", "text")

    def archived_lines(self) -> DataFrame:
        """The archive read back as text: ``(batch_id, line)``."""
        return self.spark.read.text(self.archive_path).select(F.col("batch_id").cast("long"), F.col("value").alias("line"))
