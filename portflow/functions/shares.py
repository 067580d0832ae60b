"""Tonnage shares, their bands and presence flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share bands as (lower, upper, label); each range is inclusive and the first match wins,
# so an edge such as 0.2 belongs to the lower band. Anything else is 'N/A'.
SHARE_BANDS = [
    (0.0, 0.2, "0-20%"),
    (0.2, 0.4, "20-40%"),
    (0.4, 0.6, "40-60%"),
    (0.6, 0.8, "60-80%"),
    (0.8, 1.0, "80-100%"),
]
NO_BAND = "N/A"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_of(part, total, strict: bool = False) -> Column:
    """``part / total`` in double precision; NULL when an operand is NULL or total is 0.

    Both operands are widened to double before dividing, so large integer
    tonnages keep their fraction (a 32-bit float would move shares across band
    edges). With ``strict`` a zero total raises instead.
    """
    p, t = _col(part).cast("double"), _col(total).cast("double")
    if strict:
        return F.when(t == 0, F.raise_error(F.lit("division by a zero total"))).otherwise(p / t)
    return F.when(t != 0, p / t)


def share_band(share) -> Column:
    """Label a share with its band, or 'N/A' for NULL, negative or above 1."""
    s = _col(share)
    expr = None
    for lo, hi, label in SHARE_BANDS:
        cond = s.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NO_BAND)


def presence_label(key, present: str = "Border", absent: str = "Non-Border") -> Column:
    """``present`` when a left-joined key found a match, else ``absent``."""
    return F.when(_col(key).isNotNull(), present).otherwise(absent)
