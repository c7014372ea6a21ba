"""Plan checks: filters reach the scan, text and trend paths stay in the JVM."""

from __future__ import annotations

import re

import pytest

from brevity import queries as q
from brevity import session as sess
from brevity.operators import trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(q.language_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan


def test_trend_and_text_paths_have_no_python(spark, sf001):
    for df in (q.trending_leaderboards(spark, sf001), q.remove_stopwords(spark, sf001), q.stem_corpus(spark, sf001),
               q.hashing_tf_murmur3(spark, sf001), q.keyword_filter(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = q.trending_top_k(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.tag_totals(spark, sf001))
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan


def test_leaderboards_read_the_feed_once(spark, sf001):
    boards = q.trending_leaderboards(spark, sf001)
    for df in (boards, trends.report_lines(boards), q.multi_horizon_trends(spark, sf001)):
        plan = _plan(df)
        assert plan.count("FileScan") == 1
        # From the last shuffle to the first: leaders of a window, tags of a window by group, panes by tag and
        # time block, panes. The rows of all windows are summed before they move.
        shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
        assert len(shuffles) == 4
        assert "window_end" in shuffles[0] and "_group" not in shuffles[0]
        assert "window_end" in shuffles[1] and "_group" in shuffles[1]
        # No task receives all tags of a window: only each group's leaders meet there.
        below = plan[plan.index("Exchange hashpartitioning") :]
        assert re.search(r"Filter \(_place#\d+ <= 10\)", below[: below.index("Exchange", 10)])


@pytest.mark.parametrize("query", [q.rank_tags, q.trend_history, q.trend_report])
def test_larger_feeds_are_ranked_in_more_parts(spark, sf0001, monkeypatch, query):
    """Tasks keep their size as the feed grows, however few partitions a shuffle has by default."""
    posts = spark.read.parquet(f"{sf0001}/posts.parquet").count()
    monkeypatch.setattr(trends, "PART_POSTS", posts // 23)
    plans, stage = [], sess.stage
    monkeypatch.setattr(sess, "stage", lambda df, name: plans.append(_plan(df)) or stage(df, name))
    plans.append(_plan(query(spark, sf0001)))
    dealt = re.findall(r"Exchange hashpartitioning\(tag#\d+, block#\d+L?, (\d+)\)", "".join(plans))
    assert dealt and all(int(parts) >= 23 for parts in dealt)
