"""Repeatable pseudo-random values derived from a row key.

``F.rand(seed)`` depends on how rows are partitioned, so it is not repeatable
across runs with different layouts. A hash of the key is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_from_key(key: Column | str) -> Column:
    """A value in [-1, 1) from the first 32 bits of the MD5 digest of the key's UTF-8 text."""
    key = F.col(key) if isinstance(key, str) else key
    high32 = F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint")
    return high32 / F.lit(TWO_POW_32) * 2.0 - 1.0
