"""Language identification that allows for several languages in one document.

Each language is a distribution over four-byte sequences of lower-cased text, hashed
into buckets and counted over all training documents. A document is a mixture:
expectation-maximisation estimates the share of each language from its sequences. The
set of languages is the one with the highest likelihood after a penalty for each
language, tried from the strongest language on.

Counting adds up inside tasks first, so what is shuffled and sent to the driver is one
number per language and bucket, whatever the size of the corpus.

Odd input: a null text, or one without a letter, is ``und`` with score 0; a null language
teaches nothing; without any training text every document is ``und``; null or repeated
ids are passed on; an empty table gives an empty result. Columns other than the named
ones are not read, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 4
BUCKETS = 1 << 15
ROUNDS = 12
UNDETERMINED = "und"
#: Bits of evidence, per bit of the document's length, that another language must add.
PENALTY = 8.0
PIECE = 1 << 22

#: ASCII characters other than letters all count as a space.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def gram_counts(text: bytes) -> np.ndarray:
    """How often each bucket of byte sequences occurs in a lower-cased text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for low in range(0, max(len(text) - GRAM + 1, 0), PIECE):
        data = _LETTERS[np.frombuffer(text[low : low + PIECE + GRAM - 1], dtype=np.uint8)]
        n = len(data) - GRAM + 1
        grams = data[:n] | data[1 : n + 1] << np.uint32(8) | data[2 : n + 2] << np.uint32(16) | data[3 : n + 3] << np.uint32(24)
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(17), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class Languages:
    """Names of the learned languages, and the probability of each bucket in each of them."""

    names: list[str]
    chances: np.ndarray

    def mixture(self, text: bytes) -> dict[str, float]:
        """The languages of a lower-cased text and their shares, strongest first."""
        padded = b" " + text + b" " * (GRAM - 1)
        counts = gram_counts(padded)
        used = np.flatnonzero(counts)
        weights, chances = counts[used] / GRAM, self.chances[used]
        shares, _ = _mixture(weights, chances, 3)
        order = np.argsort(-shares, kind="stable")
        price = PENALTY * np.log2(weights.sum() + 2)
        best, chosen = -np.inf, {}
        for size in range(1, len(order) + 1):
            shares, likelihood = _mixture(weights, chances[:, order[:size]], ROUNDS if size > 1 else 0)
            if likelihood - size * price <= best:
                break
            best = likelihood - size * price
            chosen = {self.names[order[i]]: float(shares[i]) for i in np.argsort(-shares, kind="stable")}
        return chosen


def _mixture(weights: np.ndarray, chances: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Shares of the languages after some rounds of expectation-maximisation, and the likelihood in bits."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds):
        shares = shares * ((weights / (chances @ shares)) @ chances) / weights.sum()
    return shares, float(weights @ np.log2(chances @ shares))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Count the byte sequences of every document with a known language."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.lower(F.col(text_col)).cast("binary").alias("text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, dtype=np.int64))
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[lang] += gram_counts(text.as_py())
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
                ["lang", "bucket", "n"],
            )

    sums = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    langs = np.array(table.column("lang").to_pylist(), dtype=object)
    names = sorted(set(langs))
    counts = np.full((BUCKETS, len(names)), 0.5)
    for i, name in enumerate(names):
        here = langs == name
        counts[table.column("bucket").to_numpy()[here], i] += table.column("n").to_numpy()[here]
    return Languages(names, counts / counts.sum(axis=0))


def identify(docs: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The languages of every document.

    Returns ``doc_id``, ``lang_pred`` (the language with the largest share), ``score`` (that
    share) and ``languages``, all languages found with their shares.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.when(F.col(text_col).rlike(r"\p{L}"), F.lower(F.col(text_col)).cast("binary")).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            found = [
                known.mixture(text.as_py()) if known.names and text.is_valid else {UNDETERMINED: 0.0} for text in batch.column(1)
            ]
            first = [next(iter(shares.items())) for shares in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([name for name, _ in first], pa.string()),
                    pa.array([min(share, 1.0) for _, share in first], pa.float64()),
                    pa.array([list(shares.items()) for shares in found], pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    return texts.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, languages map<string,double>")
