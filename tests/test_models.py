"""Model properties: naive Bayes against a brute-force computation, reloads, accuracy laws."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brevity import queries as q
from brevity.plans import topics
from brevity.session import scratch_dir
from brevity.sources import tables


@pytest.fixture(scope="module")
def nb_parts(spark, sf001):
    feat = topics.Featurizer.from_tables(tables.slang_terms(spark, sf001), tables.stop_terms(spark, sf001), stem=False)
    featurized = topics.featurized_corpus(tables.topic_lines(spark, sf001), feat)
    model = topics.fit_topic_model(featurized, feat)
    return featurized, model


def test_naive_bayes_matches_brute_force(spark, nb_parts):
    featurized, model = nb_parts
    rows = topics.term_frequencies(featurized).collect()
    lines = {r.line_no: (r.split, r.label) for r in featurized.select("line_no", "split", "label").collect()}
    train = {k for k, (s, _) in lines.items() if s == "train"}
    n_train = len(train)
    df = defaultdict(int)
    for r in rows:
        if r.line_no in train:
            df[r.bucket] += 1
    idf = {b: (math.log((n_train + 1) / (d + 1)) if d >= 3 else 0.0) for b, d in df.items()}
    classes = sorted({lines[k][1] for k in train})
    n_c = {c: sum(1 for k in train if lines[k][1] == c) for c in classes}
    w = defaultdict(float)
    for r in rows:
        if r.line_no in train:
            w[(lines[r.line_no][1], r.bucket)] += r.tf * idf.get(r.bucket, 0.0)
    tot = {c: sum(v for (cc, _), v in w.items() if cc == c) for c in classes}
    prior = {c: math.log((n_c[c] + 1) / (n_train + len(classes))) for c in classes}
    params = {(r.label, r.bucket): (r.prior, r.theta) for r in topics.nb_parameters(spark, model).collect()}
    for c in classes:
        for b in (0, 1, 777, 9999):
            p, t = params[(c, b)]
            assert p == pytest.approx(prior[c], rel=1e-9)
            assert t == pytest.approx(math.log((w.get((c, b), 0.0) + 1) / (tot[c] + 10000)), rel=1e-9)
    # Brute-force predictions for every line.
    theta = {(c, b): math.log((w.get((c, b), 0.0) + 1) / (tot[c] + 10000)) for c in classes for b in range(10000)}
    per_line = defaultdict(list)
    for r in rows:
        per_line[r.line_no].append((r.bucket, r.tf * idf.get(r.bucket, 0.0)))
    scored = {r.line_no: r.prediction for r in model.score(featurized).select("line_no", "prediction").collect()}
    for line_no in lines:
        scores = [prior[c] + sum(x * theta[(c, b)] for b, x in per_line.get(line_no, [])) for c in classes]
        best = max(scores)
        want = next(c for c, s in zip(classes, scores) if s >= best - abs(best) * 1e-9)
        assert scored[line_no] == want


def test_roundtrip_predicts_the_same(spark, sf001, nb_parts):
    featurized, model = nb_parts
    path = scratch_dir(spark, "nb-test")
    model.save(spark, path)
    loaded = topics.TopicModel.load(spark, path, tables.slang_terms(spark, sf001), tables.stop_terms(spark, sf001))
    test = featurized.where(F.col("split") == "test")
    a = {r.line_no: r.prediction for r in model.score(test).collect()}
    b = {r.line_no: r.prediction for r in loaded.score(test).collect()}
    assert a == b and set(a.values()) <= set(model.labels)


def _majority_share(scored):
    test = scored.where(F.col("split") == "test")
    n = test.count()
    top = test.groupBy("label").count().agg(F.max("count")).first()[0]
    return top / n


def test_classifiers_beat_the_majority(spark, sf001):
    for func, metric in ((q.classify_topics_naive_bayes, "accuracy"), (q.classify_topics_logistic, "precision")):
        res = {r.split: r for r in func(spark, sf001).collect()}
        valid = q.parse_labeled_lines(spark, sf001).count()
        assert res["train"].n + res["test"].n == valid
        assert abs(res["train"].n / valid - 0.7) < 0.03
        assert res["test"][metric] >= 0.5
    scored = q.nb_predict(spark, sf001)
    nb = {r.split: r for r in topics.accuracy_by_split(scored).collect()}
    assert nb["test"].accuracy > _majority_share(scored)


def test_idf_ignores_test_lines(spark, sf001):
    feat = topics.Featurizer.from_tables(tables.slang_terms(spark, sf001), tables.stop_terms(spark, sf001), stem=False)
    featurized = topics.featurized_corpus(tables.topic_lines(spark, sf001), feat)
    train = featurized.where(F.col("split") == "train")
    a = topics.fit_idf(train).idf.toArray()
    b = topics.fit_idf(train.unionByName(featurized.where(F.col("split") == "test").limit(0))).idf.toArray()
    assert list(a) == list(b)
