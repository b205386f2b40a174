"""Value rules: source preference, caps, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefer_source(primary: Column | str, backup: Column | str) -> Column:
    """The primary value, else the backup."""
    return F.coalesce(_col(primary), _col(backup))


def capped(value: Column | str, cap) -> Column:
    """The smaller of ``cap`` and ``value``; a null value gives ``cap``."""
    return F.least(F.lit(cap), _col(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, null when an operand is null or the divisor is zero."""
    return F.try_divide(_col(numerator), _col(denominator))
