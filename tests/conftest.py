"""Shared fixtures: one local Spark session, the test-data folder and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from collections import Counter
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["posts", "topic_lines", "snippet_lines", "feature_points", "log_lines", "slang_terms", "stop_terms", "track_phrases"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from brevity.session import build_session

    session = build_session(
        "local[4]", shuffle_partitions=8, app="brevity-tests", checkpoint_dir=tempfile.mkdtemp(prefix="brevity-tests-")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")
    ) else os.path.join(data_root(), "odd")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> Counter:
    """Rows of a Spark frame, timestamps as UTC epoch micros (independent of the Python time zone)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema]
    ts_cols = {f.name for f in df.schema if isinstance(f.dataType, TimestampType)}
    out = Counter()
    for r in df.select(*cols).collect():
        out[tuple(("ts", r[c]) if c in ts_cols and r[c] is not None else _norm(r[c]) for c in df.columns)] += 1
    return out


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    names = [d[0] for d in res.description]
    out = Counter()
    for r in res.fetchall():
        out[tuple(_norm(v) for v in r)] += 1
    assert names == columns
    return out


def assert_same(actual: Counter, expected: Counter, what: str = "") -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{what}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
