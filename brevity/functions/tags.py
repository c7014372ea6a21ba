"""Hashtag and time-bucket expressions shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is a piece of text between single spaces (U+0020) that starts
# with '#'. Tabs and line breaks are ordinary characters, so '#x' after a
# line break inside a piece is not a tag. The piece is kept verbatim.
TAG_PATTERN = r"(?<![^ ])#[^ ]*"


def hashtags(text: Column | str) -> Column:
    """All hashtags of a text, in order, repeats included."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(TAG_PATTERN), 0)


def space_pieces(text: Column | str) -> Column:
    """The text split at every single space, empty pieces kept (also trailing ones)."""
    return F.split(F.col(text) if isinstance(text, str) else text, " ", -1)


def time_unit(ts: Column | str, seconds: int) -> Column:
    """Index of the ``seconds``-long interval since 1970-01-01 UTC holding ``ts``.

    Integer arithmetic on epoch microseconds, so the result is exact and does
    not depend on the session time zone.
    """
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, step)) / step).cast("long")


def unit_start(unit: Column | str, seconds: int) -> Column:
    """Timestamp at which interval number ``unit`` of length ``seconds`` starts."""
    u = (F.col(unit) if isinstance(unit, str) else unit).cast("long")
    return F.timestamp_micros(u * F.lit(seconds * 1_000_000))
