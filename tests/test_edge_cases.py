"""Rows and tables at the edges: blank phrases, folder tables, batches without matches, lines without content."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brevity import queries as q
from brevity.operators import filters
from brevity.session import scratch_dir
from brevity.sources import tables
from brevity.sources.tables import POST_SCHEMA

TIME = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("extra", [0, 198, 199, 500])
def test_any_number_of_phrases_matches_alike(spark, extra):
    texts = ["Am Morgen in İstanbul", "train-delay today", "#Train", "", "night  market"]
    posts = spark.createDataFrame([(i, 1, TIME, TIME, "en", t) for i, t in enumerate(texts)], POST_SCHEMA)
    phrases = [(2, " Delay   TRAIN "), (1, "İstanbul"), *[(100 + i, f"absent{i}") for i in range(extra)]]
    table = spark.createDataFrame(phrases, "phrase_id int, phrase string")
    got = {r["post_id"]: r["matched"] for r in filters.keyword_filter(posts, table).collect()}
    assert got == {0: [1], 1: [2]}
    streamed = posts.where(filters.phrase_match_column(table)).select("post_id").collect()
    assert {r["post_id"] for r in streamed} == {0, 1}
    blank = table.unionByName(spark.createDataFrame([(3, "  ")], "phrase_id int, phrase string"))
    got = {r["post_id"]: r["matched"] for r in filters.keyword_filter(posts, blank).collect()}
    assert got == {0: [1, 3], 1: [2, 3], 2: [3], 3: [3], 4: [3]}


def test_lines_of_stop_words_get_a_trained_label(spark, sf0001):
    folder = scratch_dir(spark, "corpus")
    lines = spark.read.parquet(f"{sf0001}/topic_lines.parquet")
    stops = spark.createDataFrame([(10_000_000 + i, "Business:the of and") for i in range(12)], lines.schema)
    lines.unionByName(stops).write.parquet(f"{folder}/topic_lines.parquet")
    for name in ("slang_terms", "stop_terms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    predicted = q.logreg_classify(spark, folder)
    assert predicted.where("line_no >= 10000000").count() == 12
    assert predicted.where("prediction < 1").count() == 0


def test_preview_shows_the_counts_of_the_first_lines(spark, sf0001):
    rows = q.hashed_points_preview(spark, sf0001).collect()
    assert len(rows) == 4
    counts = q.hashing_tf(spark, sf0001)
    key, bucket, n = counts.columns[0], "bucket", [c for c in counts.columns if c in ("tf", "count", "n")][0]
    for r in rows:
        long = {x[bucket]: x[n] for x in counts.where(F.col(key) == r["line_no"]).collect()}
        assert dict(zip(r["buckets"], r["counts"])) == long
