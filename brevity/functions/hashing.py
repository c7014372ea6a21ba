"""The 31-multiplier string hash for feature hashing.

``h = 31*h + unit`` over the UTF-16 code units of the term, wrapping as a signed
32-bit integer (the JDK's ``String.hashCode``), then the non-negative remainder by
the number of buckets. ``java_bucket`` is a column expression for single terms;
``java_bucket_arrays`` hashes the token arrays of a whole batch at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_BUCKETS = 10_000
_MASK = 0xFFFFFFFF


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def java_hash(term: Column | str) -> Column:
    """The JDK string hash of ``term`` as a signed 32-bit value (in a bigint)."""
    hexed = F.hex(F.encode(_c(term), "UTF-16BE"))
    units = F.length(hexed) / 4
    idx = F.sequence(F.lit(0), (units - 1).cast("int"))
    folded = F.aggregate(
        idx,
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"), F.lit(1 << 32)
        ),
    )
    unsigned = F.when(units == 0, F.lit(0).cast("long")).otherwise(folded)
    return F.when(unsigned >= (1 << 31), unsigned - (1 << 32)).otherwise(unsigned)


def java_bucket(term: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Bucket of ``term`` under the JDK string hash, in ``0 .. num_buckets - 1``."""
    return F.pmod(java_hash(term), F.lit(num_buckets)).cast("int")


def _jdk_hashes(words) -> np.ndarray:
    """JDK string hashes of many words at once, vectorized over all their UTF-16 code units."""
    n = len(words)
    encoded = [w.encode("utf-16-be") for w in words]
    lens = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=n)
    total = int(lens.sum())
    if total == 0:
        return np.zeros(n, dtype=np.int64)
    units = np.frombuffer(b"".join(encoded), dtype=">u2").astype(np.uint64)
    starts = np.cumsum(lens) - lens
    row = np.repeat(np.arange(n), lens)
    exponent = np.repeat(lens, lens) - 1 - (np.arange(total) - np.repeat(starts, lens))
    powers = np.ones(int(lens.max()), dtype=np.uint64)
    for k in range(1, powers.size):
        powers[k] = (powers[k - 1] * np.uint64(31)) & np.uint64(_MASK)
    terms = (units * powers[exponent]) & np.uint64(_MASK)
    # Each term is below 2^32, so per-word sums stay exact in float64.
    sums = np.bincount(row, weights=terms.astype(np.float64), minlength=n).astype(np.uint64)
    h = (sums & np.uint64(_MASK)).astype(np.int64)
    h[h >= 1 << 31] -= 1 << 32
    return h


def java_bucket_arrays(tokens: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Buckets of every token of an array column under the JDK string hash.

    Same result as ``transform(tokens, java_bucket)``, computed per Arrow batch:
    all tokens of the batch are hashed together with numpy, which is several
    times faster than a per-character SQL lambda.
    """
    import numpy as np
    import pandas as pd

    @F.pandas_udf("array<int>")
    def buckets(col: pd.Series) -> pd.Series:
        lens = col.map(len).to_numpy()
        flat = [w for arr in col for w in arr]
        b = np.mod(_jdk_hashes(flat), num_buckets).astype(np.int32)
        return pd.Series(np.split(b, np.cumsum(lens)[:-1]) if len(lens) else [])

    return buckets(_c(tokens))
