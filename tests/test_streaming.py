"""Streams against batch: several micro-batches, a stop and restart, the collector's quota."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

from pyspark.sql import functions as F
from brevity.session import scratch_dir
from brevity.sources.tables import POST_SCHEMA
from brevity.streaming.collector import CollectorStream


def _landing(spark, posts, name, n_parts=6):
    """Write the posts as several arrival-ordered files, one after another."""
    folder = scratch_dir(spark, name)
    bounds = posts.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // n_parts + 1
    for i in range(n_parts):
        part = posts.where((F.unix_micros("received_at") >= lo + i * step) & (F.unix_micros("received_at") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")
        time.sleep(1.1)
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(POST_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_collector_quota_example(spark):
    # Made-up posts: 3-second batches with 6000, 0, 4000, 5 and 9 English rows (plus French rows).
    base = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    sizes = [6000, 0, 4000, 5, 9]
    rows = []
    pid = 0
    for b, n in enumerate(sizes):
        t = base + dt.timedelta(seconds=3 * b)
        for _ in range(n):
            pid += 1
            rows.append((pid, 1, t, t, "en", f"post {pid}"))
        pid += 1
        rows.append((pid, 2, t, t, "fr", "bonjour"))
    posts = spark.createDataFrame(rows, POST_SCHEMA)
    folder = _landing(spark, posts, "landing-collector", n_parts=3)
    job = CollectorStream(spark, scratch_dir(spark, "collector-test"), quota=10_000)
    job.run(_stream(spark, folder))
    manifest = sorted((r.n_posts, r.running_total) for r in job.manifest().collect())
    assert manifest == [(5, 10005), (4000, 10000), (6000, 6000)]
    assert job.archived_rows().count() == 10005
    assert job.archived_lines().count() == 10005
    names = os.listdir(job.archive_path.replace("file:", ""))
    assert len([n for n in names if n.startswith("batch_id=")]) == 3
