"""Secret scan: known key formats, and strings that look random.

Three formats are found by pattern: assignments to names such as ``password``,
cloud access keys and long hexadecimal strings. Besides, every long unbroken string
is read through a sliding window: for each character class, the Shannon entropy of
the window follows from character counts that change by one character in and one
out at each step. A string with a window above its class's threshold is a secret
too, unless the allow-list knows it or a pattern has already found it.

Random strings of few different characters have less entropy than those of many, so
words of lower-case letters and digits, of capitals and digits, and of all three have
thresholds of their own: what 98 of 100 random strings reach in one window. They must have
a digit, and those of one case a letter after it, which most words with a number do not.

Everything is a column expression over the whole text; nothing is shuffled.

Odd input: a null text counts as empty and has no spans; rows with null or repeated
ids are scanned like others; an empty table gives an empty result; columns other
than the id and the text are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Format:
    """A known format: its pattern, the group that is measured, and the length that group must have."""

    kind: str
    pattern: str
    group: int
    length: int


@dataclass(frozen=True)
class RandomString:
    """A character class: which strings are candidates, and the entropy (bits per character) of a secret.

    Strings shorter than ``WINDOW`` are read through ``SHORT_WINDOW``, with ``short_bits``.
    """

    kind: str
    pattern: str
    bits: float
    short_bits: float = 0.0


FORMATS = (
    Format(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Format("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Format("hex", r"[0-9a-f]{24,}", 0, 24),
)

WINDOW = 20
SHORT_WINDOW = 16
RANDOM_STRINGS = (
    RandomString("random_hex", r"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_=-])", 3.0),
    RandomString("random_text", r"[A-Za-z0-9+/_=-]{20,}", 4.0),
)
#: Words of letters and digits; no string is in two of these classes.
RANDOM_WORDS = (
    RandomString("random_short_hex", r"(?<![A-Za-z0-9])(?=[0-9a-f]*[0-9][a-f])[0-9a-f]{16,19}(?![A-Za-z0-9])", 2.94, 2.75),
    RandomString("random_lower", r"(?<![A-Za-z0-9])(?=[a-z0-9]*[0-9][a-z])(?=[a-z0-9]*[g-z])[a-z0-9]{16,}(?![A-Za-z0-9])", 3.44, 3.2),
    RandomString("random_upper", r"(?<![A-Za-z0-9])(?=[A-Z0-9]*[0-9][A-Z])(?=[A-Z0-9]*[G-Z])[A-Z0-9]{16,}(?![A-Za-z0-9])", 3.38, 3.15),
    RandomString(
        "random_mixed",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[A-Z0-9]*[a-z])(?=[a-z0-9]*[A-Z])[A-Za-z0-9]{16,}(?![A-Za-z0-9])",
        3.68,
        3.45,
    ),
)

#: Strings that look random and are no secrets: alphabets and digits in order, and placeholders.
ALLOWED = r"(?i)abcdefgh|ijklmnop|qrstuvwx|01234567|12345678|example|placeholder|changeme|xxxx|\.\.\."

#: Running sums are taken in blocks of this many numbers.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it.

    An array is copied for each sum that is added to it. So the sums are taken within blocks, and
    those of the blocks' totals before them: the time stays close to the length of the array.
    """

    def sums(values: Column, start: Column) -> Column:
        first = F.array(start.cast("int"))
        return F.aggregate(values, first, lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def in_blocks(numbers: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int"))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(numbers, i * BLOCK + 1, BLOCK))

    def add(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
        placed = F.filter(F.arrays_zip(blocks.alias("block"), sums(totals, F.lit(0)).alias("start")), lambda b: b["block"].isNotNull())
        return F.flatten(F.transform(placed, lambda b: F.slice(sums(b["block"], b["start"]), 2, BLOCK)))

    return _let(_let(numbers, in_blocks), add)


def _parts(text: Column, pattern: str, group: int, is_secret: Callable[[Column], Column]) -> Column:
    """The text cut at the pattern's matches: the ``gap`` before each match, the match (``all``), its measured
    group (``body``) and whether that is a ``secret``. The last part has no match. Null if there is none at all.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("all"), measured.alias("body"))
    judged = F.transform(
        parts,
        lambda p: F.struct(
            p["gap"].alias("gap"), p["all"].alias("all"), p["body"].alias("body"),
            F.when(p["all"].isNull(), False).otherwise(is_secret(p["body"])).alias("secret"),
        ),
    )
    return F.when(text.rlike(pattern), judged)


def _spans(parts: Column, kind: str, place: int) -> Column:
    """The secrets among the parts, with positions in characters."""
    ends = _running_sums(F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["all"]), F.lit(0))))
    spans = F.transform(
        F.filter(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda p: p["part"]["secret"]),
        lambda p: F.struct(
            (p["end"] - F.length(p["part"]["all"])).alias("start"), F.lit(place).alias("place"), p["end"].alias("end"),
            F.lit(kind).alias("kind"), p["part"]["body"].alias("body"),
        ),
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,body:string>>")
    return F.when(parts.isNotNull(), spans).otherwise(none)


def _blanked(text: Column, parts: Column) -> Column:
    """The text with spaces in place of the secrets among its parts."""
    kept = F.transform(
        parts,
        lambda p: F.concat(
            p["gap"], F.when(p["secret"], F.repeat(F.lit(" "), F.length(p["all"]))).otherwise(F.coalesce(p["all"], F.lit("")))
        ),
    )
    return F.when(parts.isNotNull(), F.array_join(kept, "")).otherwise(text)


def peak_entropy(value: Column, window: Column | int = WINDOW) -> Column:
    """The highest Shannon entropy of any ``window`` successive characters of an ASCII string.

    The state holds one count per character, as the characters of a string, and the
    sum of ``n * log2(n)`` over them. Each step changes two counts.
    """
    window = F.lit(window) if isinstance(window, int) else window
    chars = F.split(value, "")
    steps = F.arrays_zip(
        chars.alias("enters"), F.concat(F.array_repeat(F.lit(""), window), chars).alias("leaves")
    )

    def count(counts: Column, char: Column) -> Column:
        return F.ascii(F.substring(counts, F.ascii(char) + 1, F.lit(1))) - 48

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def shift(counts: Column, char: Column, by: int) -> Column:
        return F.overlay(counts, F.char(count(counts, char) + 48 + by), F.ascii(char) + 1, F.lit(1))

    def leave(state: Column, char: Column) -> Column:
        n = count(state["counts"], char)
        return F.when(char == "", F.struct(state["counts"].alias("counts"), state["sum"].alias("sum"))).otherwise(
            F.struct(shift(state["counts"], char, -1).alias("counts"), (state["sum"] + weight(n - 1) - weight(n)).alias("sum"))
        )

    def step(state: Column, move: Column) -> Column:
        left = leave(state, move["leaves"])
        n = count(left["counts"], move["enters"])
        total = left["sum"] + weight(n + 1) - weight(n)
        seen = state["seen"] + 1
        bits = F.when(seen >= window, F.log2(window.cast("double")) - total / window).otherwise(0.0)
        return F.struct(
            shift(left["counts"], move["enters"], 1).alias("counts"),
            total.alias("sum"),
            seen.alias("seen"),
            F.greatest(state["peak"], bits).alias("peak"),
        )

    start = F.struct(
        F.lit("0" * 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(0.0).alias("peak")
    )
    entering = F.filter(steps, lambda move: F.coalesce(move["enters"], F.lit("")) != "")
    return F.aggregate(entering, start, step, lambda s: s["peak"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """The secrets of every document.

    Returns ``doc_id``, the spans of each known format (``assign``, ``access``, ``hex``), all
    of these (``known``), and with the random-looking strings (``spans``), ordered by start,
    then by kind. A span has
    ``start``, ``end`` (characters, end exclusive), ``kind`` and ``body``, the value found.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), text.alias("left"))
    for place, f in enumerate(FORMATS):
        def long_enough(body: Column, length: int = f.length) -> Column:
            return F.length(body) >= length

        scanned = (
            scanned.withColumn("parts", _parts(F.col("text"), f.pattern, f.group, long_enough))
            .withColumn(f.kind, _spans(F.col("parts"), f.kind, place))
            .withColumn("parts", _parts(F.col("left"), f.pattern, f.group, long_enough))
            .withColumn("left", _blanked(F.col("left"), F.col("parts")))
        )
    # Each class is sought in what the formats and the classes before it have left, so no secret is reported twice.
    for place, r in enumerate(RANDOM_STRINGS + RANDOM_WORDS, len(FORMATS)):
        def looks_random(body: Column, r: RandomString = r) -> Column:
            short = F.length(body) < WINDOW
            window, bits = F.when(short, SHORT_WINDOW).otherwise(WINDOW), F.when(short, r.short_bits).otherwise(r.bits)
            return ~body.rlike(allowed) & (peak_entropy(body, window) >= bits)

        scanned = (
            scanned.withColumn("parts", _parts(F.col("left"), r.pattern, 0, looks_random))
            .withColumn(r.kind, _spans(F.col("parts"), r.kind, place))
            .withColumn("left", _blanked(F.col("left"), F.col("parts")))
        )
    known = F.array_sort(F.concat(*[F.col(f.kind) for f in FORMATS]))
    spans = F.array_sort(F.concat(*[F.col(f.kind) for f in FORMATS + RANDOM_STRINGS + RANDOM_WORDS]))
    return scanned.select("doc_id", *[f.kind for f in FORMATS], known.alias("known"), spans.alias("spans"))
