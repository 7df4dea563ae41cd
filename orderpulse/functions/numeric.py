"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """``floor(x * 10^k + 0.5) / 10^k`` on doubles: the same digits in any SQL engine."""
    scale = float(10**places)
    return F.floor(col * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
