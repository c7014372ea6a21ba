"""Cross-validation, top terms and saved models against plain versions and a second process."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from brevity import queries as q
from brevity.plans import topics, validation
from brevity.session import scratch_dir
from brevity.sources import tables

from conftest import assert_same, spark_rows


def jdk_bucket(word: str, buckets: int) -> int:
    units = np.frombuffer(word.encode("utf-16-be"), ">u2")
    value = 0
    for unit in units.tolist():
        value = (31 * value + unit) & 0xFFFFFFFF
    return (value - (1 << 32) if value >= 1 << 31 else value) % buckets


@pytest.fixture(scope="module")
def corpus(spark, sf0001):
    slang, stop = tables.slang_terms(spark, sf0001), tables.stop_terms(spark, sf0001)
    feat = topics.Featurizer.from_tables(slang, stop, stem=False, num_buckets=500)
    return feat, topics.featurized_corpus(tables.topic_lines(spark, sf0001), feat)


def test_folds_match_separate_fits(corpus):
    feat, featurized = corpus
    lines = featurized.withColumn("fold", validation.fold_of("line_no", 3)).select("line_no", "fold", "label", "tf_vec")
    models = validation.naive_bayes_by_fold(lines, 3, 500)
    scored = validation.score_naive_bayes(lines, models)
    for fold in (1, 2, 3):
        others = lines.where(F.col("fold") != fold)
        idf = topics.fit_idf(others)
        assert np.allclose(idf.idf.toArray(), models.idf[fold - 1])
        fitted = NaiveBayes(smoothing=1.0, featuresCol="features").fit(idf.transform(others))
        model = topics.TopicModel(feat, idf, fitted, topics.training_labels(others))
        assert np.allclose(fitted.theta.toArray(), models.theta[fold - 1])
        want = model.score(lines.where(F.col("fold") == fold)).select("fold", "label", "prediction")
        assert_same(spark_rows(scored.where(F.col("fold") == fold)), spark_rows(want), f"fold {fold}")


def test_cross_validation_covers_every_line_with_both_models(corpus):
    _, featurized = corpus
    found = validation.cross_validate(featurized, 500, folds=3).collect()
    lines = featurized.count()
    for model in ("naive_bayes", "logistic_regression"):
        rows = {r["fold"]: r for r in found if r["model"] == model}
        assert set(rows) == {1, 2, 3} and sum(r["n"] for r in rows.values()) == lines
        assert all(r["accuracy"] == r["correct"] / r["n"] for r in rows.values())


def test_top_terms_match_a_plain_version(corpus):
    feat, featurized = corpus
    model = topics.fit_topic_model(featurized, feat)
    words = defaultdict(set)
    for row in featurized.where("split = 'train'").select("tokens").collect():
        for word in row["tokens"]:
            words[jdk_bucket(word, 500)].add(word)
    want = set()
    for label, theta in zip(model.labels, model.classifier.theta.toArray()):
        left = sorted(words)
        for rank in range(1, 13):
            best = max(theta[b] for b in left)
            bucket = min(b for b in left if best - theta[b] <= abs(best) * 1e-9)
            left.remove(bucket)
            want.add((label, rank, bucket, tuple(sorted(words[bucket]))))
    found = topics.topic_top_terms(featurized, model, k=12).collect()
    assert {(r["label"], r["rank"], r["bucket"], tuple(r["terms"])) for r in found} == want
    assert len(found) == len(want)


def test_another_process_loads_the_model_and_predicts_the_same(spark, sf0001):
    path, out = scratch_dir(spark, "model-for-others"), scratch_dir(spark, "their-predictions")
    q.publish_topic_model(spark, sf0001, path, stem=False)
    script = f"""
        from brevity import queries
        from brevity.session import build_session
        spark = build_session("local[2]", shuffle_partitions=2)
        queries.score_test_lines(spark, {sf0001!r}, {path!r}).write.parquet({out!r})
        spark.stop()
    """
    root = str(Path(__file__).resolve().parents[1])
    subprocess.run([sys.executable, "-c", textwrap.dedent(script)], check=True, env={**os.environ, "PYTHONPATH": root}, timeout=300)
    want = q.nb_predict(spark, sf0001).where("split = 'test'").select("line_no", "prediction")
    assert_same(spark_rows(spark.read.parquet(out)), spark_rows(want), "predictions of another process")


def test_report_per_label_counts_both_sides(spark):
    rows = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (3.0, 1.0), (2.0, 4.0)]
    found = topics.per_class_report(spark.createDataFrame(rows, "label double, prediction double")).collect()
    assert sorted(map(tuple, found)) == [(1.0, 2, 2, 1, 0.5, 0.5), (2.0, 2, 2, 1, 0.5, 0.5), (3.0, 1, 0, 0, 0.0, 0.0)]


def test_stop_words_before_and_after_stemming(spark, sf0001):
    found = q.stop_word_stems(spark, sf0001).limit(300).collect()
    assert any(r["stems"] != r["stems_first"] for r in found)
    for r in found:
        counts = [defaultdict(int), defaultdict(int)]
        for side, words in zip(counts, (r["stems"], r["stems_first"])):
            for word in words:
                side[jdk_bucket(word, 10_000)] += 1
        filled = set(counts[0]) | set(counts[1])
        assert (r["n_buckets"], r["n_changed"]) == (len(filled), sum(counts[0][b] != counts[1][b] for b in filled))
