"""Seeded, partition-independent random draws as column expressions.

A draw for a row is ``u = int(first 8 hex digits of md5("<seed>:<key>"), 16) / 2**32``,
a uniform value in [0, 1) that depends only on the seed and the row's key.  A
retried task, a different partitioning or another engine computes the same value,
so every split and shuffle built on it is reproducible.  Give each step its own
seed so chained draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_key(seed, *keys) -> Column:
    """The text ``"<seed>:<k1>:<k2>..."`` that the draw hashes."""
    parts = [F.lit(str(seed))] + [_as_col(k).cast("string") for k in keys]
    return F.concat_ws(":", *parts)


def uniform_draw(seed, *keys) -> Column:
    """Uniform double in [0, 1) from md5 of the seeded key text."""
    hex8 = F.substring(F.md5(seeded_key(seed, *keys)), 1, 8)
    return F.conv(hex8, 16, 10).cast("double") / F.lit(TWO_POW_32)


def uniform_draw_sql(seed, key_sql: str) -> str:
    """The same draw written for DuckDB, used by the reference SQL of split queries."""
    return (
        f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
        f" / {TWO_POW_32})"
    )
