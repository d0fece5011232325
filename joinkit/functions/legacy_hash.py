"""The bucket numbers of the legacy MapReduce job, as a Column expression.

The legacy job sends a key to reducer ``(hash & 0x7fffffff) % N``, where
the hash of a text key runs over its UTF-8 bytes, each read as a signed 8-bit
value b: start with h = 1 and set h = 31 * h + b in 32-bit two's-complement
arithmetic.  Reproducing it lets old and new buckets be lined up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK32 = 0xFFFFFFFF
_SIGN_CLEAR = 0x7FFFFFFF


def legacy_hash(key: str | Column) -> Column:
    """The 32-bit hash as a non-negative bigint holding its two's-complement bits."""
    c = F.col(key) if isinstance(key, str) else key
    byte_values = F.transform(
        F.regexp_extract_all(F.hex(F.encode(c, "UTF-8")), F.lit("(..)"), 1),
        lambda x: F.conv(x, 16, 10).cast("bigint"),
    )
    return F.aggregate(
        byte_values,
        F.lit(1).cast("bigint"),
        lambda h, b: (h * 31 + F.when(b >= 128, b - 256).otherwise(b)).bitwiseAND(F.lit(_MASK32)),
    )


def legacy_bucket(key: str | Column, n: int | Column) -> Column:
    """Bucket of a text key among ``n`` reducers, as the legacy job assigns it (int)."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return (legacy_hash(key).bitwiseAND(F.lit(_SIGN_CLEAR)) % n_col.cast("bigint")).cast("int")
