"""Row filters of the feed: tracked phrases and detected language."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a post for phrase matching: maximal runs of Unicode letters and
# decimal digits, lower-cased. '#NightMarket' gives 'nightmarket' and
# 'train-delay' gives 'train' and 'delay'.
POST_WORD_PATTERN = r"[\p{L}\p{Nd}]+"

PHRASES_TYPE = "array<struct<phrase_id:int,words:array<string>>>"


def post_words(text: Column | str = "text") -> Column:
    """Distinct words of a text, lower-cased once they are cut out, as an array."""
    words = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(POST_WORD_PATTERN), 0)
    return F.array_distinct(F.transform(words, F.lower))


def phrase_words(phrases: DataFrame) -> DataFrame:
    """``(phrase_id, words)``: each phrase split on runs of white space, lower-cased."""
    words = F.filter(F.split(F.lower(F.col("phrase")), r"\s+"), lambda w: w != "")
    return phrases.select(F.col("phrase_id").cast("int").alias("phrase_id"), F.array_distinct(words).alias("words"))


@dataclass
class PhraseIndex:
    """Tracked phrases by one word each, the one that fewest of them share.

    Only words of a post that are such keys lead to phrases, so a post that matches nothing
    costs the same however many phrases there are. ``always`` are the ids of blank phrases,
    which match any text.
    """

    keys: list[str]
    table: Column
    always: list[int]

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseIndex | None:
        """The index, or None without any phrase. Phrases are parameters of the feed, and are read once, here."""
        rows = [(r["phrase_id"], r["words"]) for r in phrase_words(phrases).collect()]
        if not rows:
            return None
        uses = Counter(word for _, words in rows for word in words)
        by_key = defaultdict(list)
        for phrase_id, words in rows:
            if words:
                by_key[min(words, key=lambda w: (uses[w], w))].append({"phrase_id": phrase_id, "words": words})
        table = F.from_json(F.lit(json.dumps(by_key)), f"map<string,{PHRASES_TYPE}>")
        return cls(sorted(by_key), table, sorted(phrase_id for phrase_id, words in rows if not words))

    def matched(self, words: Column) -> Column:
        """Ids, in order, of the phrases whose words are all among ``words``."""
        keys = F.filter(words, lambda w: w.isin(self.keys))
        near = F.flatten(F.transform(keys, lambda w: F.element_at(self.table, w)))
        hits = F.filter(near, lambda p: F.size(F.array_except(p["words"], words)) == 0)
        always = F.array(*map(F.lit, self.always)).cast("array<int>")
        return F.array_sort(F.concat(always, F.transform(hits, lambda p: p["phrase_id"])))


def phrase_match_column(phrases: DataFrame) -> Column:
    """A boolean column: the row matches at least one tracked phrase; with no phrases every row does."""
    index = PhraseIndex.of(phrases)
    if index is None:
        return F.lit(True)
    # A one-element array binds the words, so that they are cut out once per row.
    return F.exists(F.array(post_words()), lambda words: F.size(index.matched(words)) > 0)


def match_phrases(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Delivered rows matching at least one tracked phrase, with ``matched`` phrase ids.

    A row matches a phrase when every word of the phrase is among the row's
    words, in any order. With no phrases at all every row passes with an empty
    list, as an unfiltered feed does.
    """
    index = PhraseIndex.of(phrases)
    if index is None:
        return posts.withColumn("matched", F.array().cast("array<int>"))
    matched = F.transform(F.array(post_words()), index.matched)[0]
    return posts.withColumn("matched", matched).where(F.size("matched") > 0)


def keyword_filter(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(post_id, matched)`` for every delivered row matching a tracked phrase."""
    return match_phrases(posts, phrases).select("post_id", "matched")


def language_filter(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose detected language equals ``lang`` exactly, projected to ``(post_id, text)``.

    The comparison is a plain equality, so Catalyst pushes it into the Parquet
    scan (``PushedFilters: EqualTo(lang, en)``) and nulls never match.
    """
    return posts.where(F.col("lang") == F.lit(lang)).select("post_id", "text")


# Reference SQL (DuckDB) for the language filter, over a view ``posts``.
LANGUAGE_FILTER_SQL = """
SELECT post_id, text FROM posts WHERE lang = 'en'
"""
