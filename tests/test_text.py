"""Worked examples for tags, parsing, tokens, stems and hashes."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brevity.functions import hashing, stemmer, tokens
from brevity.functions.tags import hashtags
from brevity.operators import collector, corpus
from brevity.plans import topics


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


def test_hashtags_are_space_delimited_pieces(spark):
    assert _one(spark, hashtags, "#A #a #a, # x#y #A z\n#b") == ["#A", "#a", "#a,", "#", "#A"]
    assert _one(spark, hashtags, "##x #a#b\t#c  #") == ["##x", "#a#b\t#c", "#"]


def test_parse_and_reject(spark):
    rows = [(1, "Sports:cup final"), (2, "health:see http://x"), (3, "health:"), (4, "no colon"),
            (5, "travel:rome"), (6, "health::x"), (7, " sports:x"), (8, "Health::"), (9, "")]
    df = spark.createDataFrame(rows, "line_no long, value string")
    parsed = {r.line_no: (r.label, r.text) for r in corpus.parse_labeled(df).collect()}
    assert parsed == {1: (8.0, "cup final"), 2: (6.0, "see http"), 6: (6.0, "")}
    rejected = {r.line_no: r.reason for r in corpus.reject_labeled(df).collect()}
    assert rejected == {3: "no_text", 4: "unknown_topic", 5: "unknown_topic", 7: "unknown_topic",
                        8: "no_text", 9: "unknown_topic"}


def test_relabel(spark):
    rows = [(1, "cup final sports"), (2, "words Health "), (3, ""), (4, "Label"), (5, "a b Sports\r")]
    df = spark.createDataFrame(rows, "line_no long, value string")
    got = {r.line_no: r.value for r in corpus.relabel(df).collect()}
    assert got == {1: "sports:cup final ", 2: ":words Health ", 3: ":", 4: "Label:", 5: "Sports\r:a b "}


def test_tokenizer_examples(spark, sf001):
    slang = tokens.slang_map(spark.read.parquet(os.path.join(sf001, "slang_terms.parquet")))
    stops = tokens.stop_words(spark.read.parquet(os.path.join(sf001, "stop_terms.parquet")))

    def tok(t):
        return _one(spark, lambda c: tokens.tokenize(c, slang, stops), t)

    assert tok("btw The cat, lol") == ["way", "cat,", "laughing", "loud"]
    assert tok("LOL u") == ["LOL"]
    assert tok("idk") == ["don't", "know"]
    assert tok("Can't stop; the:") == ["Can't", "stop;", "the:"]
    assert tok("cat  - dog ") == ["cat", "", "-", "dog"]
    assert tok("") == [""] and tok("  ") == []
    assert _one(spark, tokens.split_tokens, " a  b  ") == ["", "a", "", "b"]
    assert _one(spark, tokens.whitespace_tokenize, "A  b\tcafé ") == ["a", "", "b", "café"]
    assert _one(spark, tokens.regex_tokenize, "A  b\tcafé ") == ["a", "b", "caf"]


STEMS = {
    "skies": "sky", "dying": "die", "news": "news", "is": "is", "Skies": "Ski", "caresses": "caress",
    "ponies": "poni", "flies": "fli", "dies": "die", "cats": "cat", "died": "die", "studied": "studi",
    "feed": "feed", "agreed": "agre", "meetings": "meet", "running": "run", "falling": "fall",
    "hoping": "hope", "happy": "happi", "play": "play", "relational": "relat", "conditional": "condit",
    "radically": "radic", "analogy": "analog", "hopefulness": "hope", "electrical": "electr",
    "organization": "organ", "controlling": "control", "crying": "crying", "freeness": "free",
    "seeing": "se", "use": "us", "snowing": "snowe", "gazing": "gaz", "sensitivity": "sensitiv",
    "computer": "computer", "replacement": "replacem", "Running": "Run", "RUNNING": "RUNNING",
}


def test_stems_in_arrays_and_columns(spark):
    words = list(STEMS)
    df = spark.createDataFrame([(w,) for w in words], "w string")
    as_column = {r.w: r.s for r in stemmer.stem_column(df, "w", "s").collect()}
    as_array = spark.createDataFrame([(words,)], "a array<string>").select(stemmer.stem_tokens("a")).first()[0]
    assert as_column == STEMS
    assert dict(zip(words, as_array)) == STEMS


def _jdk_hash(s: str) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hash_agrees_with_the_jdk(spark):
    # Odd terms made up for the test: empty, accented, emoji (outside the BMP), CJK, a negative JDK hash.
    words = ["spark", "a", "", "running", "é", "\U0001F600", "polygenelubricants", "abcd", "abcde", "東京", "#café", "b2k\tx"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = df.select("w", hashing.java_bucket("w").alias("j")).collect()
    for r in got:
        assert r.j == _jdk_hash(r.w) % 10000
    assert {r.w: r.j for r in got}["spark"] == 8365


@pytest.mark.parametrize(("hash_name", "bucket"), [("java", 8365), ("murmur3", 3286)])
def test_term_counts_of_long_and_empty_lines(spark, hash_name, bucket):
    # Made-up lines: one of 20,000 tokens, one of a single token, one without text.
    words = [f"w{i % 7000}" for i in range(20_000)]
    lines = spark.createDataFrame([(1, "train", 1.0, " ".join(words)), (2, "test", 2.0, "spark spark"), (3, "test", 2.0, "the")],
                                  "line_no long, split string, label double, text string")
    feat = topics.Featurizer(F.create_map(F.lit("u"), F.array(F.lit("you"))), ["the"], stem=False, hash_name=hash_name)
    rows = topics.term_frequencies(feat.featurize(lines)).collect()
    assert [(r.bucket, r.tf) for r in rows if r.line_no == 2] == [(bucket, 2.0)]
    assert not [r for r in rows if r.line_no == 3]
    counts = {r.bucket: r.tf for r in rows if r.line_no == 1}
    assert sum(counts.values()) == 20_000 and len(counts) == sum(r.line_no == 1 for r in rows)
    if hash_name == "java":
        assert counts == Counter(_jdk_hash(w) % 10000 for w in words)


def test_archive_lines_split_like_a_text_reader(spark):
    rows = [(1, 10, "a\nb"), (1, 11, ""), (2, 12, "x\r\ny\r"), (2, 13, "end\n")]
    df = spark.createDataFrame(rows, "batch_id long, post_id long, text string")
    got = sorted((r.batch_id, r.line) for r in collector.archive_lines(df).collect())
    assert got == sorted([(1, "a"), (1, "b"), (1, ""), (2, "x"), (2, "y"), (2, "end"), (2, "")])


def test_batched_java_buckets_equal_the_expression(spark, sf001):
    from brevity.sources import tables

    # Odd terms made up for the test, plus every token of the small corpus.
    extra = spark.createDataFrame([(["", "é", "\U0001F600", "x\U0001F600y", "polygenelubricants"],), ([],)], "t array<string>")
    corpus_tokens = tables.topic_lines(spark, sf001).select(tokens.split_tokens("value").alias("t"))
    df = extra.unionByName(corpus_tokens)
    got = df.select(
        hashing.java_bucket_arrays("t").alias("a"),
        F.transform("t", lambda w: hashing.java_bucket(w)).alias("b"),
    )
    assert got.where(F.col("a") != F.col("b")).count() == 0
