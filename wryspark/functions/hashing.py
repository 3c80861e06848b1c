"""Deterministic keys derived from hashes, independent of partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_order_key(salt: str, key: str | Column) -> Column:
    """Lowercase hex MD5 of ``'<salt>:' || key`` (key in decimal text).

    Sorting by this key gives a reproducible random order: the same salt
    always yields the same order whatever the partitioning.
    """
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{salt}:"), col.cast("string")))


def _unit_uniform(text: Column) -> Column:
    """A value in (0, 1) from the first 52 bits of MD5(text)."""
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 52))


def seeded_normal(seed: int, token: Column, dim: Column) -> Column:
    """A standard normal draw that depends only on (seed, token, dim).

    Box-Muller over two independent MD5-derived uniforms, so reruns and
    repartitioning give identical values with no driver-side generator.
    """
    base = F.concat(F.lit(f"{seed}:"), token, F.lit(":"), dim.cast("string"))
    u1 = _unit_uniform(F.concat(base, F.lit(":u")))
    u2 = _unit_uniform(F.concat(base, F.lit(":v")))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
