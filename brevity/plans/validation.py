"""Cross-validation of the topic classifiers, without preparing the corpus anew for each fold.

Term counts add up, so one pass over the corpus counts terms and documents per fold, label
and hash bucket. The idf weights and the naive Bayes model for a fold come from the totals
minus that fold's own counts. These tables have a size fixed by folds, topics and buckets,
and every task that scores lines holds them. Logistic regression has no such closed form and
is fitted once per fold, on the lines of the other folds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brevity.functions.vectors import vector_parts
from brevity.plans import topics

FOLDS = 5


def fold_of(key: Column | str, folds: int = FOLDS) -> Column:
    """The fold 1 .. ``folds`` of a line, from the MD5 of its key's decimal text."""
    k = F.col(key) if isinstance(key, str) else key
    digits = F.conv(F.substring(F.md5(k.cast("string")), 1, 12), 16, 10).cast("long")
    return (F.pmod(digits, F.lit(folds)) + 1).cast("int")


@dataclass
class FoldModels:
    """For every fold the model fitted on the other folds: priors per label and weights per bucket and label."""

    labels: list[float]
    idf: np.ndarray
    priors: np.ndarray
    theta: np.ndarray


def naive_bayes_by_fold(
    lines: DataFrame, folds: int, num_buckets: int, min_doc_freq: int = topics.MIN_DOC_FREQ, smoothing: float = topics.SMOOTHING
) -> FoldModels:
    """Naive Bayes models for all folds from one count of ``(fold, label, tf_vec)``."""
    counts = vector_parts("tf_vec")
    sizes = lines.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).toPandas()
    labels = sorted(sizes["label"].unique())
    place = {label: i for i, label in enumerate(labels)}
    n = np.zeros((folds, len(labels)))
    n[sizes["fold"] - 1, sizes["label"].map(place)] = sizes["n"]

    terms = (
        lines.select("fold", "label", F.inline(F.arrays_zip(counts["indices"], counts["values"])).alias("bucket", "tf"))
        .groupBy("fold", "label", "bucket")
        .agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("df"))
        .toPandas()
    )
    shape = (folds, len(labels), num_buckets)
    tf, df = np.zeros(shape), np.zeros(shape)
    at = (terms["fold"] - 1, terms["label"].map(place).astype(int), terms["bucket"])
    tf[at], df[at] = terms["tf"], terms["df"]

    def others(by_fold: np.ndarray) -> np.ndarray:
        return by_fold.sum(axis=0) - by_fold

    documents, per_label = others(df.sum(axis=1)), others(n)
    total = per_label.sum(axis=1, keepdims=True)
    idf = np.where(documents >= min_doc_freq, np.log((total + 1) / (documents + 1)), 0.0)
    weights = others(tf) * idf[:, None, :] + smoothing
    with np.errstate(divide="ignore"):
        # A label that only one fold has is unknown to that fold's model.
        known = np.where(per_label > 0, 0.0, -np.inf)
        priors = np.log(per_label + smoothing) - np.log(total + smoothing * (per_label > 0).sum(axis=1, keepdims=True)) + known
    return FoldModels(labels, idf, priors, np.log(weights) - np.log(weights.sum(axis=2, keepdims=True)))


def score_naive_bayes(lines: DataFrame, models: FoldModels) -> DataFrame:
    """``(fold, label, prediction)``: every line scored with the model of its own fold."""
    weights = np.ascontiguousarray((models.theta * models.idf[:, None, :]).transpose(0, 2, 1))
    shared = lines.sparkSession.sparkContext.broadcast((np.array(models.labels), models.priors, weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, priors, table = shared.value
        for batch in batches:
            fold = batch["fold"].to_numpy() - 1
            scores = priors[fold]
            lengths = batch["indices"].map(len).to_numpy()
            if lengths.sum():
                line = np.repeat(np.arange(len(batch)), lengths)
                indices = np.concatenate(batch["indices"].tolist()).astype(int)
                terms = table[fold[line], indices] * np.concatenate(batch["values"].tolist())[:, None]
                np.add.at(scores, line, terms)
            best = scores.max(axis=1, keepdims=True)
            # As in other predictions, near-equal scores are ties, which go to the lowest label.
            first = (scores >= best - np.abs(best) * topics.TIE_TOLERANCE).argmax(axis=1)
            yield pd.DataFrame({"fold": batch["fold"], "label": batch["label"], "prediction": labels[first]})

    parts = vector_parts("tf_vec")
    rows = lines.select("fold", "label", parts["indices"].alias("indices"), parts["values"].alias("values"))
    return rows.mapInPandas(score, "fold int, label double, prediction double")


def score_logistic(lines: DataFrame, models: FoldModels, fold: int, max_iter: int = 100) -> DataFrame:
    """``(fold, label, prediction)`` of one fold's lines by a logistic model fitted on the others."""
    weigh = ElementwiseProduct(scalingVec=Vectors.dense(models.idf[fold - 1]), inputCol="tf_vec", outputCol="features")
    weighted = weigh.transform(lines.select("fold", "label", "tf_vec"))
    trainer = LogisticRegression(family="multinomial", fitIntercept=False, regParam=0.0, maxIter=max_iter)
    model = trainer.fit(weighted.where(F.col("fold") != fold))
    model.setProbabilityCol("").setRawPredictionCol("")
    return model.transform(weighted.where(F.col("fold") == fold)).select("fold", "label", "prediction")


def cross_validate(featurized: DataFrame, num_buckets: int = topics.NUM_BUCKETS, folds: int = FOLDS) -> DataFrame:
    """Accuracy of both classifiers in every fold: ``(model, fold, n, correct, accuracy)``.

    ``featurized`` has ``line_no``, ``label`` and the term counts ``tf_vec``.
    """
    lines = featurized.withColumn("fold", fold_of("line_no", folds))
    models = naive_bayes_by_fold(lines, folds, num_buckets)
    scored = score_naive_bayes(lines, models).withColumn("model", F.lit("naive_bayes"))
    present = [r["fold"] for r in lines.select("fold").distinct().collect()]
    for fold in sorted(present) if len(present) > 1 else []:
        scored = scored.unionByName(score_logistic(lines, models, fold).withColumn("model", F.lit("logistic_regression")))
    right = F.count_if(F.col("prediction") == F.col("label"))
    counts = scored.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("n"), right.alias("correct"))
    return counts.withColumn("accuracy", F.col("correct") / F.col("n"))


def mean_accuracy(by_fold: DataFrame) -> DataFrame:
    """``(model, mean_accuracy)`` over the folds."""
    return by_fold.groupBy("model").agg(F.avg("accuracy").alias("mean_accuracy"))
