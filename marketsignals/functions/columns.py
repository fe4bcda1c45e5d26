"""Null-safe arithmetic on columns.

Spark runs in ANSI mode, where ``x / 0`` raises and ``NaN > 3`` is true.
These helpers give the data model used throughout the package: a division
by zero, NaN and +/-infinity all become SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-8


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities)."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is missing; never infinite."""
    return finite(F.try_divide(col(a), col(b)))


def ln(c: str | Column) -> Column:
    """Natural log, NULL unless the argument is positive."""
    x = col(c)
    return F.when(x > 0, F.log(x))


def ln1p(c: str | Column) -> Column:
    """ln(x + 1), NULL unless x + 1 is positive."""
    return ln(col(c) + 1)


def flag(cond: Column) -> Column:
    """0/1 integer flag; a missing condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")
