"""The topic classification job: labelled lines to hashed TF-IDF, naive Bayes or logistic regression.

Stages, all per row until a model is fitted:

1. parse ``label:text`` lines, setting malformed ones aside;
2. tokenize (single-space split, slang expansion, stop words), optionally stem;
3. hash every token into ``num_buckets`` buckets (31-multiplier string hash,
   or MurmurHash3 for chains built on stock ``HashingTF``);
4. term counts per line, as a sparse vector (``CountVectorizerModel`` over a
   fixed vocabulary of bucket ids, so no vocabulary is learned) and in long
   form ``(line_no, bucket, tf)``;
5. split 70/30 by a hash of the key; fit IDF on the training part only;
6. fit multinomial naive Bayes (or logistic regression) and score both parts.

Only bounded things reach the driver: the lexicons, the label list (one entry
per topic) and model parameters (classes x buckets). The featurised lines are
persisted once because IDF, the classifier and scoring each read them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brevity import session as sess
from brevity.functions.hashing import java_bucket_arrays
from brevity.functions.stemmer import stem_tokens
from brevity.functions.tokens import expand_slang, remove_stopwords, slang_map, split_tokens, stop_words, tokenize
from brevity.functions.vectors import vector_parts
from brevity.operators.corpus import parse_labeled, split_of, topic_name_map

NUM_BUCKETS = 10_000
MIN_DOC_FREQ = 3
SMOOTHING = 1.0
# Lines in a job's preview.
PREVIEW = 4
# Scores within this relative distance of the best count as tied; ties go to
# the lowest label.
TIE_TOLERANCE = 1e-9


@dataclass
class Featurizer:
    """Turns text into token arrays and bucket arrays; lexicons are literals in the plan."""

    lexicon: Column
    stops: list[str]
    stem: bool = True
    hash_name: str = "java"
    num_buckets: int = NUM_BUCKETS

    @classmethod
    def from_tables(cls, slang: DataFrame, stop: DataFrame, **kw) -> "Featurizer":
        return cls(slang_map(slang), stop_words(stop), **kw)

    def tokens(self, text: Column) -> Column:
        toks = tokenize(text, self.lexicon, self.stops)
        return stem_tokens(toks) if self.stem else toks

    def vectorizer(self, input_col: str = "bucket_terms", output_col: str = "tf_vec") -> CountVectorizerModel:
        """Term counts as sparse vectors over the fixed vocabulary of bucket ids."""
        vocab = [str(i) for i in range(self.num_buckets)]
        return CountVectorizerModel.from_vocabulary(vocab, inputCol=input_col, outputCol=output_col)

    def featurize(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Adds ``tokens`` and their counts per bucket, ``tf_vec``, to a frame with a text column."""
        with_tokens = df.withColumn("tokens", self.tokens(F.col(text_col)))
        if self.hash_name == "murmur3":
            return HashingTF(numFeatures=self.num_buckets, inputCol="tokens", outputCol="tf_vec").transform(with_tokens)
        buckets = with_tokens.withColumn("buckets", java_bucket_arrays("tokens", self.num_buckets))
        terms = buckets.withColumn("bucket_terms", F.transform("buckets", lambda b: b.cast("string")))
        return self.vectorizer().transform(terms).drop("buckets", "bucket_terms")


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with their split: ``(line_no, label, text, split)``."""
    return parse_labeled(lines).withColumn("split", split_of("line_no"))


def preview(featurized: DataFrame) -> DataFrame:
    """The first lines with their hashed term counts: ``(line_no, label, buckets, counts)``."""
    counts = vector_parts("tf_vec")
    first = featurized.orderBy("line_no").limit(PREVIEW)
    return first.select("line_no", "label", counts["indices"].alias("buckets"), counts["values"].alias("counts"))


def term_frequencies(featurized: DataFrame) -> DataFrame:
    """Long form ``(line_no, split, label, bucket, tf)``, one row per line and bucket."""
    counts = vector_parts("tf_vec")
    return featurized.select(
        "line_no", "split", "label", F.inline(F.arrays_zip(counts["indices"], counts["values"])).alias("bucket", "tf")
    )


def fit_idf(train: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> IDFModel:
    """IDF weights from the training lines only (token-less lines count in N)."""
    return IDF(minDocFreq=min_doc_freq, inputCol="tf_vec", outputCol="features").fit(train)


def idf_rows(spark: SparkSession, model: IDFModel) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket seen in a training line (size bounded by the bucket count)."""
    dfs = model.docFreq
    idf = model.idf.toArray()
    rows = [(i, int(d), float(idf[i])) for i, d in enumerate(dfs) if d > 0]
    schema = T.StructType(
        [T.StructField("bucket", T.IntegerType()), T.StructField("df", T.LongType()), T.StructField("idf", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def tfidf_long(tf_long: DataFrame, idf: DataFrame) -> DataFrame:
    """``weight = tf * idf(bucket)``; buckets never seen in training weigh 0.

    The idf table has at most one row per bucket, a size fixed by the model,
    so it is broadcast and the long form is never shuffled.
    """
    joined = tf_long.join(F.broadcast(idf.select("bucket", "idf")), "bucket", "left")
    return joined.select(
        "line_no", "split", "label", "bucket", (F.col("tf") * F.coalesce(F.col("idf"), F.lit(0.0))).alias("weight")
    )


def _labels_literal(labels: list[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in labels])


def pick_label(scores: Column, labels: list[float], tolerance: float = TIE_TOLERANCE) -> Column:
    """The label of the best score; scores within ``tolerance`` (relative) of it tie, lowest label wins."""
    best = F.array_max(scores)
    threshold = best - F.abs(best) * F.lit(tolerance)
    pos = F.array_position(F.transform(scores, lambda s: s >= threshold), True)
    return F.element_at(_labels_literal(labels), pos.cast("int"))


@dataclass
class TopicModel:
    """A fitted topic model: featurizer settings, IDF, classifier and the label list."""

    featurizer: Featurizer
    idf: IDFModel
    classifier: NaiveBayesModel | LogisticRegressionModel
    labels: list[float] = field(default_factory=list)

    @property
    def kind(self) -> str:
        return "naive_bayes" if isinstance(self.classifier, NaiveBayesModel) else "logistic"

    def score(self, featurized: DataFrame) -> DataFrame:
        """Adds ``prediction``: a label value seen in training, never a class position."""
        weighted = self.idf.transform(featurized)
        if self.kind == "naive_bayes":
            clf = self.classifier.copy()
            clf.setProbabilityCol("").setPredictionCol("").setRawPredictionCol("_raw")
            scored = clf.transform(weighted)
            pred = pick_label(vector_to_array("_raw"), self.labels)
            return scored.withColumn("prediction", pred).drop("_raw")
        clf = self.classifier.copy()
        clf.setProbabilityCol("").setPredictionCol("").setRawPredictionCol("_raw")
        # The model also scores label values that no line has, from 0 up; they are no candidates.
        raw = vector_to_array("_raw")
        seen = F.array(*[raw[int(label)] for label in self.labels])
        return clf.transform(weighted).withColumn("prediction", pick_label(seen, self.labels)).drop("_raw")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save IDF weights, classifier and label list (plus featurizer settings) under ``path``."""
        self.idf.write().overwrite().save(f"{path}/idf")
        self.classifier.write().overwrite().save(f"{path}/classifier")
        meta = {
            "kind": self.kind,
            "labels": self.labels,
            "stem": self.featurizer.stem,
            "hash": self.featurizer.hash_name,
            "num_buckets": self.featurizer.num_buckets,
        }
        sess.write_text_file(spark, f"{path}/meta.json", json.dumps(meta))

    @classmethod
    def load(cls, spark: SparkSession, path: str, slang: DataFrame, stop: DataFrame) -> "TopicModel":
        meta = json.loads(sess.read_text_file(spark, f"{path}/meta.json"))
        feat = Featurizer.from_tables(
            slang, stop, stem=meta["stem"], hash_name=meta["hash"], num_buckets=meta["num_buckets"]
        )
        idf = IDFModel.load(f"{path}/idf")
        loader = NaiveBayesModel if meta["kind"] == "naive_bayes" else LogisticRegressionModel
        return cls(feat, idf, loader.load(f"{path}/classifier"), [float(x) for x in meta["labels"]])


def training_labels(train: DataFrame) -> list[float]:
    """Sorted distinct labels of the training part (one per topic, so a handful)."""
    return sorted(float(r["label"]) for r in train.select("label").distinct().collect())


def fit_topic_model(
    featurized: DataFrame,
    featurizer: Featurizer,
    kind: str = "naive_bayes",
    max_iter: int = 100,
) -> TopicModel:
    """Fit IDF and the classifier on the ``split == 'train'`` rows of a featurized frame."""
    train = featurized.where(F.col("split") == "train")
    idf = fit_idf(train)
    weighted = idf.transform(train)
    labels = training_labels(train)
    if kind == "naive_bayes":
        clf = NaiveBayes(smoothing=SMOOTHING, modelType="multinomial", featuresCol="features", labelCol="label")
    else:
        clf = LogisticRegression(
            family="multinomial",
            fitIntercept=False,
            regParam=0.0,
            standardization=True,
            maxIter=max_iter,
            featuresCol="features",
            labelCol="label",
        )
    return TopicModel(featurizer, idf, clf.fit(weighted), labels)


def featurized_corpus(lines: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Valid lines with split, tokens, buckets and term-count vectors, persisted for reuse."""
    return featurizer.featurize(labelled_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)


def featurized_files(lines: DataFrame, featurizer: Featurizer) -> DataFrame:
    """As ``featurized_corpus``, for lines ``(value, split)`` of text files, which have no numbers."""
    return featurizer.featurize(parse_labeled(lines, keep=("split",))).persist(StorageLevel.MEMORY_AND_DISK)


def stems_in_both_orders(lines: DataFrame, featurizer: Featurizer) -> DataFrame:
    """``(line_no, label, stems, stems_first)``: slang and stop words treated before stemming, and after it."""
    prepared = tokenize(F.col("text"), featurizer.lexicon, featurizer.stops)
    stemmed = expand_slang(stem_tokens(split_tokens("text")), featurizer.lexicon)
    return lines.select(
        "line_no", "label", stem_tokens(prepared).alias("stems"), remove_stopwords(stemmed, featurizer.stops).alias("stems_first")
    )


def compare_buckets(lists: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the number of hash buckets that either token list fills, and of those with different counts."""

    @F.pandas_udf("n_buckets long, n_changed long")
    def compare(one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b in zip(one, other):
            filled = np.union1d(a, b)
            differ = [np.bincount(np.searchsorted(filled, x), minlength=len(filled)) for x in (a, b)]
            rows.append((len(filled), np.count_nonzero(differ[0] != differ[1])))
        return pd.DataFrame(rows, columns=["n_buckets", "n_changed"])

    buckets = [java_bucket_arrays(c, num_buckets) for c in ("stems", "stems_first")]
    return lists.withColumn("_found", compare(*buckets)).select(*lists.columns, "_found.*")


def nb_parameters(spark: SparkSession, model: TopicModel) -> DataFrame:
    """``(label, bucket, prior, theta)`` for every class and bucket of a naive Bayes model."""
    pi = model.classifier.pi.toArray()
    theta = model.classifier.theta.toArray()
    nb = theta.shape[1]
    rows = [
        (float(model.labels[c]), b, float(pi[c]), float(theta[c, b])) for c in range(len(model.labels)) for b in range(nb)
    ]
    schema = T.StructType(
        [
            T.StructField("label", T.DoubleType()),
            T.StructField("bucket", T.IntegerType()),
            T.StructField("prior", T.DoubleType()),
            T.StructField("theta", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def strongest_buckets(model: TopicModel, k: int) -> list[tuple[float, int, int, float]]:
    """``(label, rank, bucket, theta)``: each topic's ``k`` buckets of the highest probability.

    Only buckets seen in training count. Probabilities within ``TIE_TOLERANCE`` of each other
    are ties, in which the lower bucket comes first.
    """
    seen = np.flatnonzero(np.array(model.idf.docFreq) > 0)
    rows = []
    for label, theta in zip(model.labels, model.classifier.theta.toArray()):
        order = seen[np.argsort(-theta[seen], kind="stable")]
        values = theta[order]
        # A group of ties starts where a value is clearly below the one before it.
        group = np.concatenate([[0], np.cumsum(values[:-1] - values[1:] > np.abs(values[:-1]) * TIE_TOLERANCE)]) if len(order) else order
        best = order[np.lexsort((order, group))][:k]
        rows += [(float(label), rank, int(bucket), float(theta[bucket])) for rank, bucket in enumerate(best, start=1)]
    return rows


def topic_top_terms(featurized: DataFrame, model: TopicModel, k: int = 20) -> DataFrame:
    """The words behind what a naive Bayes model has learned: ``(label, rank, bucket, theta, terms)``.

    Hashing forgets the words, so an index from buckets to the distinct words of the training
    lines is built for the strongest buckets of all topics, at most ``k`` per topic.
    """
    spark = featurized.sparkSession
    strongest = spark.createDataFrame(strongest_buckets(model, k), "label double, rank int, bucket int, theta double")
    words = featurized.where(F.col("split") == "train").select(F.explode("tokens").alias("term")).distinct()
    buckets = java_bucket_arrays(F.array("term"), model.featurizer.num_buckets)
    index = (
        words.select("term", buckets[0].alias("bucket"))
        .join(F.broadcast(strongest.select("bucket").distinct()), "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )
    return strongest.join(index, "bucket").select("label", "rank", "bucket", "theta", "terms")


def per_class_report(scored: DataFrame) -> DataFrame:
    """``(label, n, predicted, correct, precision, recall)`` for every label that a scored line truly has."""
    cells = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("c"))
    # Each cell adds to the row of its true label and to that of its prediction.
    right = F.when(F.col("label") == F.col("prediction"), F.col("c")).otherwise(0)
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("label").alias("of"), F.col("c").alias("n"), none.alias("predicted"), right.cast("long").alias("correct")),
        F.struct(F.col("prediction").alias("of"), none.alias("n"), F.col("c").alias("predicted"), none.alias("correct")),
    )
    sums = cells.select(F.inline(sides)).groupBy(F.col("of").alias("label"))
    report = sums.agg(*[F.sum(c).alias(c) for c in ("n", "predicted", "correct")]).where("n > 0")
    precision = F.when(F.col("predicted") == 0, 0.0).otherwise(F.try_divide("correct", "predicted"))
    return report.withColumn("precision", precision).withColumn("recall", F.col("correct") / F.col("n"))


def lr_coefficients(spark: SparkSession, model: TopicModel) -> DataFrame:
    """``(class, bucket, coefficient)`` for the non-zero coefficients of a logistic model."""
    mat = model.classifier.coefficientMatrix.toArray()
    rows = [
        (float(c), int(b), float(mat[c, b])) for c in range(mat.shape[0]) for b in range(mat.shape[1]) if mat[c, b] != 0.0
    ]
    schema = T.StructType(
        [
            T.StructField("class", T.DoubleType()),
            T.StructField("bucket", T.IntegerType()),
            T.StructField("coefficient", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def accuracy_by_split(scored: DataFrame, metric: str = "accuracy") -> DataFrame:
    """``(split, n, correct, <metric>)`` in one aggregate; the metric is null for an empty split."""
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    return agg.select("split", "n", "correct", F.try_divide(F.col("correct"), F.col("n")).cast("double").alias(metric))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Test lines by true label and prediction, ``(label, prediction, n)``."""
    return (
        scored.where(F.col("split") == "test")
        .groupBy("label", "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_precision(scored: DataFrame) -> DataFrame:
    """Per true test label: ``tp``, ``fp`` and precision ``tp / (tp + fp)`` (0 when never predicted)."""
    cells = confusion_matrix(scored)
    true_labels = cells.select("label").distinct()
    predicted = cells.groupBy(F.col("prediction").alias("label")).agg(
        F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("prediction") != F.col("label"), F.col("n")).otherwise(0)).alias("fp"),
    )
    out = true_labels.join(predicted, "label", "left").select(
        "label", F.coalesce("tp", F.lit(0)).cast("long").alias("tp"), F.coalesce("fp", F.lit(0)).cast("long").alias("fp")
    )
    return out.withColumn(
        "precision", F.when(F.col("tp") + F.col("fp") == 0, F.lit(0.0)).otherwise(F.col("tp") / (F.col("tp") + F.col("fp")))
    )


def topic_names(prediction: Column) -> Column:
    return F.try_element_at(topic_name_map(), prediction)
