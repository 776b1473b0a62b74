"""Numeric measures: rounding, BMI, clamping, portable hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round the double ``x`` to ``places`` decimals, half to even on ``x * 10**places``.

    This is the rounding of NumPy's ``round`` (``rint`` of the scaled double), which differs
    from ``bround``: ``bround`` rounds the shortest decimal text of the double instead.
    """
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round half away from zero, as SQL ``ROUND`` does on exact decimals."""
    return F.round(x, places)


def bmi(weight_kg: Column, height_cm: Column, places: int = 2) -> Column:
    """Body-mass index ``weight / (height/100)^2`` rounded half to even to ``places`` decimals.

    NULL when the height is NULL or 0 or the weight is NULL. Heights entered in metres are
    not repaired. Rounding happens before any threshold test, so 29.996 counts as 30.0.
    """
    raw = weight_kg / F.pow(height_cm / F.lit(100.0), F.lit(2.0))
    return F.when(height_cm.isNotNull() & (height_cm != 0) & weight_kg.isNotNull(), round_half_even(raw, places))


def clip(x: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL."""
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def portable_hash(key: Column, salt: str) -> Column:
    """First eight hex digits of ``md5(key || ':' || salt)`` as a bigint.

    Reproducible in any SQL engine with ``md5`` and independent of partitioning, so seeded
    assignments (splits, samples, folds) are stable across runs and clusters.
    """
    text = F.concat(key.cast("string"), F.lit(":" + salt))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_interval_hash(key: Column, salt: str) -> Column:
    """``portable_hash`` scaled to ``[0, 1)``: a uniform draw per key and salt."""
    return portable_hash(key, salt).cast("double") / F.lit(float(16 ** 8))
