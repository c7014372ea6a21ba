"""Tokenizer expressions: single-space split, slang expansion, stop words, stock tokenizers.

All of them are array expressions evaluated inside the JVM; lexicons are
small parameter tables folded into the plan as literals (a map for slang, an
``InSet`` for stop words), so nothing is joined or shuffled per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 15 characters deleted from a token before the stop-word test:
# apostrophe, comma, hyphen, tilde, double quote, square brackets, braces,
# full stop, parentheses, exclamation mark, question mark and asterisk.
STOP_PUNCTUATION = "',-~\"[]{}.()!?*"

# Lexicons are parameters with at most this many entries; they are turned into
# literal expressions (a 60-entry slang map, a 186-word stop list in practice).
LEXICON_LIMIT = 100_000

def _empty_strings() -> Column:
    return F.array().cast("array<string>")

def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

def split_tokens(text: Column | str) -> Column:
    """Split at single spaces, dropping trailing empty pieces only.

    A text without spaces gives ``[text]`` (so ``''`` gives ``['']``); a text of
    spaces only gives ``[]``; leading and interior empty pieces stay.
    """
    t = _c(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_strings())
        .otherwise(F.split(trimmed, " ", -1))
    )

def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(LEXICON_LIMIT + 1).collect()
    if len(rows) > LEXICON_LIMIT:
        raise ValueError(f"{what} has more than {LEXICON_LIMIT} entries; it is meant to be a lexicon")
    return rows

def slang_map(slang: DataFrame) -> Column:
    """A literal ``map<string, array<string>>`` from a ``(term, expansion)`` table."""
    rows = _bounded_collect(slang.select("term", "expansion"), "the slang table")
    if not rows:
        return F.create_map().cast("map<string,array<string>>")
    pairs = []
    for r in sorted(rows, key=lambda r: r["term"]):
        pairs += [F.lit(r["term"]), F.array(*[F.lit(w) for w in r["expansion"]]).cast("array<string>")]
    return F.create_map(*pairs)

def expand_slang(tokens: Column | str, lexicon: Column) -> Column:
    """Replace each token that is a slang term by its words, in place, once (not recursively)."""
    return F.flatten(F.transform(_c(tokens), lambda w: F.coalesce(F.try_element_at(lexicon, w), F.array(w))))

def stop_words(stop: DataFrame) -> list[str]:
    """The distinct stop words of a ``(word)`` table, sorted."""
    return sorted({r["word"] for r in _bounded_collect(stop.select("word"), "the stop-word table")})

def stop_key(token: Column) -> Column:
    """The form compared with the stop list: lower-cased, the 15 punctuation marks deleted."""
    return F.translate(F.lower(token), STOP_PUNCTUATION, "")

def remove_stopwords(tokens: Column | str, words: list[str]) -> Column:
    """Drop tokens whose key is a stop word; survivors stay verbatim and in order."""
    if not words:
        return _c(tokens)
    return F.filter(_c(tokens), lambda w: ~stop_key(w).isin(words))

def tokenize(text: Column | str, lexicon: Column, words: list[str]) -> Column:
    """The training tokenizer: split, expand slang, remove stop words."""
    return remove_stopwords(expand_slang(split_tokens(text), lexicon), words)

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "[ \\t\\n\\x0B\\f\\r]"

def whitespace_tokenize(text: Column | str) -> Column:
    """Lower-case, then split at every single white-space character, trailing empties dropped."""
    t = F.lower(_c(text))
    trimmed = F.regexp_replace(t, _WS + "+\\z", "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_strings())
        .otherwise(F.split(trimmed, _WS, -1))
    )

def regex_tokenize(text: Column | str) -> Column:
    """Lower-case, then the maximal runs of ASCII letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit("[A-Za-z0-9_]+"), 0)


# Reference SQL (DuckDB) for the single-space split of posts, over a view ``posts``.
SPLIT_TOKENS_SQL = """
SELECT post_id,
       CASE WHEN text = '' THEN [''] WHEN rtrim(text) = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text), ' ') END AS tokens
FROM posts
"""
