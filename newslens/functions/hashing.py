"""Deterministic, engine-independent hash expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_TWO_POW_32 = 4294967296.0


def seeded_unit(seed: int, key: Column | str) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the key's text.

    The first 32 bits of ``md5('<seed>:<key>')`` over 2^32.  It is the same for
    equal keys under any partitioning, row order or rerun, and any engine with
    MD5 can reproduce it.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return top32 / F.lit(_TWO_POW_32)
