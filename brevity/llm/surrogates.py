"""Personal data replaced by surrogates of the same type.

E-mail addresses, phone, card and identity numbers, network addresses and names after a
title are found by pattern. A surrogate is derived from the value with a secret key, so the
same value gets the same surrogate everywhere, in any document. It keeps what the type
demands: a number keeps its separators and leading digit, a card number its check digit, a
name its gender (from the title) and script. First and last names are replaced on their own,
so "Ms Ada Berg" and "Ms Berg" still share a name. Where a document names someone with a
title, the same full or last name without one is replaced in that document too.

All distinct values of the corpus are checked for collisions: if two values have the same
surrogate, or a surrogate is itself a value of the corpus, all but the first value draw again.
Names gain a syllable with each draw. Numbers keep their length for ``DRAWS`` draws and then gain
a digit with each, so that any number of values finds surrogates.

Only documents with personal data are joined with the surrogates, the others pass by.

Odd input: a null text stays null; rows with null or repeated ids are treated like others;
an empty table gives an empty result. Columns other than the id and the text are not read,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brevity.session import stage

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
NETWORK = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
HEX = "[0-9A-Fa-f]{1,4}"
NETWORK6 = (
    rf"(?<![\w:.])(?:(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f:]*\d)(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}(?::{HEX}){{0,6}})?(?:(?:\.\d{{1,3}}){{3}})?)(?![\w:])"
)
PHONE = r"(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
#: Without a country code: three, three and four digits, or an area code that begins with 0.
NATIONAL = (
    r"(?<![\w.+-])(?:[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
    r"|0\d{2,4}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,4})|0\d(?:[ .]\d{2}){4})(?![\d-]|\.\d)"
)
IDENTITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?!\d)"
CARD_465 = r"(?<![\d-])\d{4}[ -]\d{6}[ -]\d{4,5}(?![\d-])"
FEMALE = r"Mrs|Ms|Miss|Mme|Frau|Sra|Señora|Госпожа"
MALE = r"Mr|Mister|Herr|Monsieur|Sr|Señor|Господин"
NEUTRAL = r"Dr|Doctor|Prof|Professor|Доктор|Профессор"
TITLES = rf"(?:(?:{FEMALE}|{MALE}|{NEUTRAL})\.? )+"
PARTICLE = r"(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|bin|ibn|al|el|zu|af|av) "
#: One name, also with an apostrophe or hyphens.
WORD = r"\p{Lu}(?:\p{L}+|(?=['’]\p{Lu}))(?:['’-]\p{Lu}\p{L}+)*"
NAME = rf"(?<!\p{{L}}){TITLES}(?:{PARTICLE})*{WORD}(?: (?:{PARTICLE})*{WORD})?"
#: Country calling codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
NUMBERS = "|".join(f"(?:{p})" for p in (NETWORK, PHONE, NATIONAL, IDENTITY, CARD.replace(r"\1", "[ -]?"), CARD_465))
ANY = f"(?:{EMAIL})|(?:{NETWORK6})|{NUMBERS}|(?:{NAME})"
#: The letters that titles begin with.
INITIALS = "".join(sorted({title[0] for title in f"{FEMALE}|{MALE}|{NEUTRAL}".split("|")}))

#: Syllables of made-up names, by script.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "же", "зи", "лу"),
}
#: Draws of a number in its own format before it may become longer.
DRAWS = 8
ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н")}


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.contains(":"), "network6")
        .when(value.rlike(r"^\p{L}"), "name")
        .when(value.startswith("+"), "international")
        .when(value.rlike(f"^{NETWORK}$"), "network")
        .when(value.rlike(f"^{IDENTITY}$"), "identity")
        .when(value.rlike(rf"^[(]|^{NATIONAL}$"), "phone")
        .otherwise("card")
    )


def _untitled(name: Column) -> Column:
    return F.regexp_replace(name, f"^{TITLES}", "")


def _names(name: Column) -> Column:
    """The first and last name, or the last name alone, without titles and particles."""
    return F.split(F.regexp_replace(_untitled(name), rf"(?<!\p{{L}}){PARTICLE}", ""), " ")


def _gender(name: Column) -> Column:
    """The gender that the titles of a name tell, or ``first`` if they tell none."""
    titles = F.regexp_extract(name, f"^{TITLES}", 0)
    return F.when(titles.rlike(rf"(?<!\p{{L}})(?:{FEMALE})(?!\p{{L}})"), "female").when(
        titles.rlike(rf"(?<!\p{{L}})(?:{MALE})(?!\p{{L}})"), "male"
    ).otherwise("first")


def _has_any(text: Column) -> Column:
    """Whether ``ANY`` matches somewhere in the text.

    Most places of a text can begin none of the patterns. So each kind is sought on its own, and only
    where a character stands that it can begin with, or in texts that have the signs it needs.
    """
    found = (
        text.rlike(rf"(?=[\d(+])(?:{NUMBERS})")
        | (text.contains("@") & text.rlike(EMAIL))
        | text.rlike(f"(?=[{INITIALS}])(?:{NAME})")
        | (text.rlike(":[0-9A-Fa-f]{0,4}:") & text.rlike(NETWORK6))
    )
    return F.coalesce(found, F.lit(False))


def _pattern(text: Column) -> Column:
    """``ANY``, and the full and last names that the text has after a title."""
    people = F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), _untitled)
    full = F.array_join(F.array_distinct(F.filter(people, lambda p: p.contains(" "))), "|")
    last = F.array_join(F.array_distinct(F.transform(people, lambda p: F.substring_index(p, " ", -1))), "|")
    names = F.concat_ws("|", F.when(full != "", full), last)
    return F.when(F.size(people) > 0, F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))).otherwise(ANY)


def _keys(value: Column) -> Column:
    """What a mention refers to, as ``kind|value`` without the mention's own format; a name has one key per part."""
    words = _names(value)
    last = F.concat(F.lit("last|"), F.element_at(words, -1))
    first = F.concat(_gender(value), F.lit("|"), F.get(words, F.lit(0)))
    kind = _kind(value)
    plain = F.when(kind.isin("email", "network", "network6"), F.lower(value)).otherwise(F.regexp_replace(value, r"\D", ""))
    return (
        F.when(kind != "name", F.array(F.concat(kind, F.lit("|"), plain)))
        .when(F.size(words) > 1, F.array(first, last))
        .otherwise(F.array(last))
    )


def _draw(noise: Column, place: Column | int, options: int) -> Column:
    """A number below ``options`` from two hex digits of the keyed noise."""
    at = F.pmod(F.lit(place) * 2, F.lit(62)) + 1 if isinstance(place, int) else F.pmod(place * 2, F.lit(62)) + 1
    return F.pmod(F.conv(F.substring(noise, at, F.lit(2)), 16, 10).cast("int"), F.lit(options))


def _check_digit(digits: Column) -> Column:
    """The digit that completes a card number, by the Luhn rule."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(place % 2 == 0, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.pmod(-F.aggregate(places, F.lit(0), add), F.lit(10)).cast("string")


def _surrogate(kind: Column, value: Column, noise: Column, attempt: int) -> Column:
    """A value of the same type drawn from the keyed noise."""
    length = F.length(value) + max(0, attempt + 1 - DRAWS)

    def digits(kept: Column) -> Column:
        """The value with all digits drawn again but the first ``kept``."""
        drawn = F.transform(F.sequence(kept + 1, length), lambda i: _draw(noise, i, 10).cast("string"))
        return F.concat(F.substring(value, F.lit(1), kept), F.array_join(drawn, ""))

    def name(script: str) -> Column:
        parts = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        stem = F.concat(*[F.get(parts, _draw(noise, i, 16)) for i in range(5 + attempt)])
        female, male = ENDINGS[script]
        return F.initcap(F.concat(stem, F.when(kind == "female", female).when(kind == "male", male).otherwise("")))

    numbers = digits(F.lit(1))
    letters = F.transform(F.sequence(F.lit(1), F.lit(10)), lambda i: F.char(_draw(noise, i, 26) + 97))
    octets = [_draw(noise, i, 256).cast("string") for i in range(3)]
    long_address = F.concat_ws(":", F.lit("fd00"), *[F.substring(noise, 4 * i + 1, 4) for i in range(7)])
    # Private addresses first, then the longer ones, of which there are always enough.
    address = F.concat_ws(".", F.lit("10"), *octets) if attempt < DRAWS else long_address
    return (
        F.when(kind == "email", F.concat(F.array_join(letters, ""), _draw(noise, 12, 100).cast("string"), F.lit("@example.org")))
        .when(kind == "network", address)
        .when(kind == "network6", long_address)
        .when(kind == "card", F.concat(F.substring(numbers, F.lit(1), length - 1), _check_digit(F.substring(numbers, F.lit(1), length - 1))))
        .when(kind == "international", digits(F.length(F.regexp_extract(value, COUNTRY, 0))))
        .when(kind.isin("phone", "identity"), numbers)
        .when(value.rlike(r"^\p{IsCyrillic}"), name("cyrillic"))
        .otherwise(name("latin"))
    )


def assign_surrogates(values: DataFrame, secret: str) -> DataFrame:
    """One surrogate for each distinct ``key``; no two keys of a kind share one, and none is a value of the corpus."""
    kind, value = F.substring_index("key", "|", 1), F.expr("substring(key, locate('|', key) + 1)")
    waiting = values.select("key", kind.alias("kind"), value.alias("value"))
    taken = waiting.select("kind", F.col("value").alias("surrogate"))
    done, attempt = None, 0
    while True:
        noise = F.sha2(F.concat_ws("|", F.lit(secret), "key", F.lit(attempt)), 256)
        drawn = stage(
            waiting.withColumn("noise", noise).withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("noise"), attempt)),
            "surrogates-drawn",
        )
        first = drawn.groupBy("kind", "surrogate").agg(F.min("key").alias("key")).join(taken, ["kind", "surrogate"], "left_anti")
        won = stage(first.select("key", "kind", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select("kind", "surrogate"))
        waiting = drawn.join(won, "key", "left_anti").select("key", "kind", "value")
        if waiting.isEmpty():
            return done.select("key", "surrogate")
        attempt += 1


def _fill(mention: Column, digits: Column) -> Column:
    """The mention with its digits replaced in order, everything else as it was; further digits follow at the end."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.rlike(r"^\d$")
        shown = F.when(is_digit, F.substring(digits, state["next"], F.lit(1))).otherwise(char)
        return F.struct(F.concat(state["text"], shown).alias("text"), (state["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(
        F.split(mention, ""), start, put, lambda s: F.concat(s["text"], F.substring(digits, s["next"], F.length(digits)))
    )


def _render(mention: Column, names: Column) -> Column:
    """The surrogate of a mention in the mention's own format."""
    found = F.transform(_keys(mention), lambda key: F.try_element_at(names, key))
    kind = _kind(mention)
    # Without a title that tells the gender, the first name is the one it has elsewhere in the document.
    first = F.get(_names(mention), F.lit(0))
    known = [F.try_element_at(names, F.concat(F.lit(f"{gender}|"), first)) for gender in ("female", "male")]
    own = F.get(found, F.lit(0))
    given = F.when(F.size(found) > 1, F.when(_gender(mention) == "first", F.coalesce(*known, own)).otherwise(own))
    titles = F.regexp_extract(mention, f"^{TITLES}", 0)
    return (
        F.when(kind == "name", F.concat(titles, F.concat_ws(" ", given, F.element_at(found, -1))))
        .when(kind.isin("email", "network", "network6"), F.get(found, F.lit(0)))
        .otherwise(_fill(mention, F.get(found, F.lit(0))))
    )


def replace_personal_data(docs: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its personal data replaced: ``doc_id``, ``text`` and ``n_replaced``, the number of mentions."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    has_any = _has_any(F.col("text"))
    found = stage(
        texts.where(has_any)
        .withColumn("pattern", _pattern(F.col("text")))
        .withColumn("mentions", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
        .withColumn("row", F.monotonically_increasing_id()),
        "personal",
    )
    named = found.select("row", F.explode(F.array_distinct(F.flatten(F.transform("mentions", _keys)))).alias("key"))
    surrogates = assign_surrogates(named.select("key").distinct(), secret)
    per_row = (
        named.join(surrogates, "key").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("key", "surrogate"))).alias("names"))
    )
    pieces = F.arrays_zip(F.split("text", F.col("pattern"), -1).alias("gap"), F.col("mentions").alias("mention"))
    written = F.transform(
        pieces,
        lambda p: F.when(p["mention"].isNull(), p["gap"]).otherwise(F.concat(p["gap"], _render(p["mention"], F.col("names")))),
    )
    replaced = found.join(per_row, "row").select(
        "doc_id", F.array_join(written, "").alias("text"), F.size("mentions").cast("long").alias("n_replaced")
    )
    return texts.where(~has_any).withColumn("n_replaced", F.lit(0).cast("long")).unionByName(replaced)
