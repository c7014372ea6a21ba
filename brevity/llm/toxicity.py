"""Toxicity by a chain of linear classifiers.

The categories are learned in order. Each model sees a document's terms and the
probabilities of all earlier categories. While training, these probabilities come
from models that have not seen the document (out-of-fold), so a later model learns
how far it can trust them.

Terms are the distinct words of the whole text, lower-cased, and the words' beginnings,
which stand for word families. The models use the terms that depend most on a category by
the chi-squared statistic, ``TERMS`` for each. Training reads about ``train_rows`` labelled
documents, chosen by a hash of their ids; scoring is one pass over all documents without a
shuffle.

Odd input: a null, empty or wordless text has no terms and gets the models' base rate; a
label that is null leaves its document out of training; without labelled documents that
share terms all probabilities are 0; an empty table gives an empty result. Documents keep
all their columns, inside one struct, so no name can clash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brevity.session import stage

TERMS = 1000
LEAST_DOCUMENTS = 3
BEGINNING = 4
TRAIN_ROWS = 30_000
FOLDS = 3
REJECTED = 0.5


def terms(text: Column) -> Column:
    """Distinct lower-cased words of a text, and their first letters marked by a star."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}{2,})"), F.lit(1)))
    begins = F.array_distinct(F.transform(words, lambda w: F.concat(F.substring(w, 1, BEGINNING), F.lit("*"))))
    return F.concat(words, begins)


def telling_terms(known: DataFrame, label: str) -> list[str]:
    """The terms that depend most on a 0/1 label, by the chi-squared statistic of their documents."""
    rows, positive = known.agg(F.count(F.lit(1)), F.sum(label)).first()
    having = known.select(label, F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(label).alias("hits")
    )
    gap = F.col("hits") * rows - F.col("n") * positive
    strength = gap * gap / (F.col("n") * (rows - F.col("n") + 1))
    top = having.where(F.col("n") >= LEAST_DOCUMENTS).orderBy(strength.desc(), "term").limit(TERMS)
    return [r["term"] for r in top.select("term").collect()]


def _inputs(frame: DataFrame, earlier: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=["counts", *earlier], outputCol="features").transform(frame)


def _score(model: LogisticRegressionModel, frame: DataFrame, earlier: Sequence[str], name: str) -> DataFrame:
    """Add the model's probability under ``name``."""
    scored = model.transform(_inputs(frame, earlier))
    return scored.withColumn(name, vector_to_array("probability")[1]).select(*frame.columns, name)


@dataclass(frozen=True)
class Chain:
    """One model per category, in order."""

    categories: tuple[str, ...]
    vectorizer: CountVectorizerModel | None = None
    models: tuple[LogisticRegressionModel, ...] = ()

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Each document as the struct ``document``, and its probability for every category."""
        whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
        if not self.models:
            return whole.select("document", *[F.lit(0.0).alias(c) for c in self.categories])
        names = [f"p{i}" for i in range(len(self.categories))]
        scored = self.vectorizer.transform(whole.withColumn("terms", terms(F.col("document").getField(text_col)))).drop("terms")
        for i, model in enumerate(self.models):
            scored = _score(model, scored, names[:i], names[i])
        return scored.select("document", *[F.col(n).alias(c) for n, c in zip(names, self.categories)])


def fit_chain(
    labelled: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    train_rows: int = TRAIN_ROWS,
) -> Chain:
    """Learn a chain from documents with one 0/1 column per category."""
    known = labelled.dropna(subset=list(categories)).select(
        F.xxhash64(F.col(id_col)).alias("place"),
        F.col(text_col).alias("text"),
        *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)],
    )
    share = train_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod("place", F.lit(1_000_000)) < int(share * 1_000_000))
    known = stage(known.withColumn("terms", terms(F.col("text"))).drop("text"), "toxicity-terms")
    vocabulary = sorted({t for i in range(len(categories)) for t in telling_terms(known, f"y{i}")})
    if not vocabulary:
        return Chain(tuple(categories))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "counts").setBinary(True)
    train = stage(vectorizer.transform(known).drop("terms"), "toxicity-train")
    fold = F.pmod(F.shiftright("place", 20), F.lit(FOLDS))
    models = []
    for i in range(len(categories)):
        earlier = [f"p{k}" for k in range(i)]

        def fit(rows: DataFrame, i: int = i, earlier: list[str] = earlier) -> LogisticRegressionModel:
            learner = LogisticRegression(labelCol=f"y{i}", maxIter=40, regParam=0.002, elasticNetParam=1.0, family="binomial")
            return learner.fit(_inputs(rows, earlier))

        models.append(fit(train))
        if i + 1 < len(categories):
            unseen = []
            for k in range(FOLDS):
                rest, part = train.where(fold != k), train.where(fold == k)
                unseen.append(_score(models[-1] if rest.isEmpty() else fit(rest), part, earlier, f"p{i}"))
            train = unseen[0]
            for part in unseen[1:]:
                train = train.unionByName(part)
            train = stage(train, "toxicity-train")
    return Chain(tuple(categories), vectorizer, tuple(models))
