"""The project's suffix-stripping stemmer as Spark column expressions.

A variant of Porter's 1980 algorithm with its own quirks, kept on purpose
because they define the features the models were trained on:

- only lower-case ``a e i o u`` are vowels (``y`` and capitals never are);
- the measure of a rule with a ``k``-character suffix counts vowel-consonant
  pairs in the word minus its last ``k - 1`` characters, so it looks one
  character into the suffix;
- a doubled last letter is any repeated character, vowels included;
- ``cvc`` at length 2 means consonant-vowel, and excludes ``x y z`` at the end;
- ``er`` is never removed and ``ent`` hides ``ement`` and ``ment``;
- input is not lower-cased.

Within a step the first rule whose suffix matches decides: if its condition
fails the word leaves the step unchanged. Each step binds its input once (one
``transform`` per step over a token array, or one projection per step over a
token column), so the plan grows linearly with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Irregular forms, checked on the whole word before any step: each word on
# the left maps to the stem on the right.
IRREGULAR_FORMS = {
    "sky": "sky", "skies": "sky",
    "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news",
    "innings": "inning", "inning": "inning",
    "outings": "outing", "outing": "outing",
    "cannings": "canning", "canning": "canning",
    "howe": "howe", "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}

# Step 2 rules (measure > 0): suffix, k of the measure, replacement.
STEP2_RULES = [
    ("ational", 7, "ate"), ("tional", 6, "tion"),
    ("enci", 4, "ence"), ("anci", 4, "ance"),
    ("izer", 4, "ize"),
    ("bli", 3, "ble"), ("alli", 4, None), ("fulli", 5, "ful"), ("entli", 5, "ent"), ("ousli", 5, "ous"),
    ("eli", 3, "e"),
    ("ization", 7, "ize"), ("ation", 5, "ate"), ("ator", 4, "ate"),
    ("alism", 5, "al"), ("iveness", 7, "ive"), ("fulness", 7, "ful"), ("ousness", 7, "ous"),
    ("aliti", 5, "al"), ("aviti", 5, "ive"), ("biliti", 6, "ble"),
    ("logi", 3, "log"),
]

# Step 3 rules (measure > 0).
STEP3_RULES = [
    ("icate", 5, "ic"), ("alize", 5, "al"), ("ative", 5, ""),
    ("iciti", 5, "ic"),
    ("ical", 4, "ic"), ("ful", 3, ""),
    ("ness", 4, ""),
]

# Step 4 rules (measure > 1); 'ion' is removed only after s or t.
STEP4_RULES = [
    ("al", 2, ""),
    ("ance", 4, ""), ("ence", 4, ""),
    ("ic", 2, ""),
    ("able", 4, ""), ("ible", 4, ""),
    ("ant", 3, ""), ("ent", 3, ""),
    ("sion", 3, "s"), ("tion", 3, "t"),
    ("ou", 2, ""),
    ("ism", 3, ""),
    ("ate", 3, ""), ("iti", 3, ""),
    ("ous", 3, ""),
    ("ive", 3, ""),
    ("ize", 3, ""),
]

_PAIR = "[aeiou][^aeiou]"
_CVC = r"(?s)^[^aeiou][aeiou]\z|[^aeiou][aeiou][^aeiouxyz]\z"


def _measure(w: Column, k: int) -> Column:
    """Vowel-consonant pairs in the word without its last ``k - 1`` characters (k = 0: whole word)."""
    part = w if k <= 1 else F.left(w, F.length(w) - (k - 1))
    return F.regexp_count(part, F.lit(_PAIR))


def _cut(w: Column, n: int) -> Column:
    return F.left(w, F.length(w) - n)


def _cvc(s: Column) -> Column:
    return s.rlike(_CVC)


def step1a(w: Column) -> Column:
    n = F.length(w)
    return (
        F.when(w.endswith("sses"), _cut(w, 2))
        .when(w.endswith("ies"), F.when(n == 4, _cut(w, 1)).otherwise(_cut(w, 2)))
        .when(w.endswith("s") & ~w.endswith("ss"), _cut(w, 1))
        .otherwise(w)
    )


def _repair(t: Column) -> Column:
    """After removing -ed or -ing: restore an e, or undouble the last letter."""
    return (
        F.when(t.endswith("at") | t.endswith("bl") | t.endswith("iz"), F.concat(t, F.lit("e")))
        .when(t.rlike(r"(?s)(.)\1\z"), F.when(t.rlike(r"[slz]\z"), t).otherwise(_cut(t, 1)))
        .when((_measure(t, 0) == 1) & _cvc(t), F.concat(t, F.lit("e")))
        .otherwise(t)
    )


def step1b(w: Column) -> Column:
    n = F.length(w)
    return (
        F.when(w.endswith("ied"), F.when(n == 4, _cut(w, 1)).otherwise(_cut(w, 2)))
        .when(w.endswith("eed"), F.when(_measure(w, 3) > 0, _cut(w, 1)).otherwise(w))
        .when(w.endswith("ed") & _cut(w, 2).rlike("[aeiou]"), _repair(_cut(w, 2)))
        .when(w.endswith("ing") & _cut(w, 3).rlike("[aeiou]"), _repair(_cut(w, 3)))
        .otherwise(w)
    )


def step1c(w: Column) -> Column:
    return F.when((F.length(w) > 2) & w.rlike(r"(?s)[^aeiou]y\z"), F.concat(_cut(w, 1), F.lit("i"))).otherwise(w)


def _apply_rules(w: Column, rules, min_measure: int, alli_again: bool = False) -> Column:
    out = None
    for suffix, k, repl in rules:
        if repl is None:
            # '-alli' becomes '-al', which then meets the '-ational'/'-tional' rules once more.
            result = _apply_rules(_cut(w, 2), rules[:2], min_measure)
        else:
            result = F.concat(_cut(w, len(suffix)), F.lit(repl))
        branch = F.when(_measure(w, k) > min_measure, result).otherwise(w)
        out = F.when(w.endswith(suffix), branch) if out is None else out.when(w.endswith(suffix), branch)
    return out.otherwise(w)


def step2(w: Column) -> Column:
    return _apply_rules(w, STEP2_RULES, 0)


def step3(w: Column) -> Column:
    return _apply_rules(w, STEP3_RULES, 0)


def step4(w: Column) -> Column:
    return _apply_rules(w, STEP4_RULES, 1)


def step5(w: Column) -> Column:
    m = _measure(w, 0)
    return (
        F.when(w.endswith("e"), F.when((m > 1) | ((m == 1) & ~_cvc(_cut(w, 1))), _cut(w, 1)).otherwise(w))
        .when(w.endswith("ll") & (m > 1), _cut(w, 1))
        .otherwise(w)
    )


STEPS = (step1a, step1b, step1c, step2, step3, step4, step5)


def _irregular_map() -> Column:
    pairs = []
    for k, v in IRREGULAR_FORMS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def _finish(original: Column, stepped: Column) -> Column:
    return F.coalesce(
        F.try_element_at(_irregular_map(), original),
        F.when(F.length(original) <= 2, original).otherwise(stepped),
    )


def stem_tokens(tokens: Column | str) -> Column:
    """Stem every element of a token array, keeping order and repeats."""
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    stepped = arr
    for step in STEPS:
        stepped = F.transform(stepped, step)
    return F.zip_with(arr, stepped, _finish)


def stem_column(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add column ``out`` holding the stem of string column ``col``.

    One projection per step keeps each step's input bound to a column, so
    whole-stage code generation evaluates the chain without nesting.
    """
    tmp = f"_{out}_step"
    df = df.withColumn(tmp, F.col(col))
    for step in STEPS:
        df = df.withColumn(tmp, step(F.col(tmp)))
    return df.withColumn(out, _finish(F.col(col), F.col(tmp))).drop(tmp)


def stem_sql_rules() -> list[tuple[str, list]]:
    """The rule tables by step, for documentation and tests."""
    return [("step2", STEP2_RULES), ("step3", STEP3_RULES), ("step4", STEP4_RULES)]
