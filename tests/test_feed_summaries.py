"""Phrase lookup, approximate boards and tag topics against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brevity import queries as q
from brevity.operators import filters, sketches, trends
from brevity.sources import tables


def test_phrases_are_found_by_any_of_their_words(spark, sf0001):
    posts = tables.posts(spark, sf0001)
    texts = [(r["post_id"], {w.lower() for w in re.findall(r"[^\W_]+", r["text"])}) for r in posts.collect() if r["text"].isascii()]
    common = [w for w, _ in Counter(w for _, words in texts for w in words).most_common(40)]
    # Made-up phrases: pairs that share words, one repeated word, one that no post has, and a blank one.
    phrases = [f"{a} {b.upper()}" for a, b in zip(common, common[1:])] + [f"{common[0]}  {common[0]}", "neverseen", " "]
    table = spark.createDataFrame(list(enumerate(phrases)), "phrase_id int, phrase string")
    found = {r["post_id"]: r["matched"] for r in filters.keyword_filter(posts, table).collect()}
    wanted = [set(phrase.lower().split()) for phrase in phrases]
    for post_id, words in texts:
        assert found[post_id] == [i for i, phrase in enumerate(wanted) if phrase <= words]


def test_approximate_boards_stay_within_their_error(spark, sf0001):
    posts = tables.posts(spark, sf0001)
    # Far fewer tags are tracked than there are, so that the summaries have to forget some.
    tracked = 192
    exact, found = defaultdict(dict), defaultdict(dict)
    for r in trends.sliding_tag_counts(posts, 86_400, 21_600).collect():
        exact[r["window_end"]][r["tag"]] = r["n"]
    for r in sketches.approx_top_k(posts, 10, 86_400, 21_600, tracked).collect():
        found[r["window_end"]][r["tag"]] = r["n_est"]
    assert set(found) == set(exact) and max(map(len, exact.values())) > tracked
    for end, counts in exact.items():
        error = 3.5 / 256 * sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[:10][-1]
        assert all(abs(n - counts[tag]) <= error for tag, n in found[end].items())
        assert all(tag in found[end] for tag, n in counts.items() if n > tenth + 2 * error)


def test_tag_topics_add_up(spark, sf0001):
    found = q.hashtag_topics(spark, sf0001)
    sums = found.groupBy("tag").agg(F.sum("n").alias("n"), F.max("n_tag").alias("n_tag"))
    assert not sums.isEmpty() and sums.where("n != n_tag").isEmpty()
    rows = [("#a x", "one"), ("#a #a", "two"), ("#b", "one"), ("none", "two")]
    lifts = {(r["tag"], r["topic"]): r["lift"] for r in trends.tag_topics(spark.createDataFrame(rows, "text string, topic string")).collect()}
    assert lifts == {("#a", "one"): 1.0, ("#a", "two"): 1.0, ("#b", "one"): 2.0}
