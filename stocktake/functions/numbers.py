"""Numeric expressions: counts that default to zero, slot grids, text numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.text import strip_ws

_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def zero_fill(col: Column) -> Column:
    """Null to 0, then truncate toward zero (3.9 gives 3, -3.9 gives -3)."""
    return F.coalesce(col, F.lit(0)).cast("long")


def slot_count(length: Column | str, width: Column | str) -> Column:
    """Slots of a grid: length times width, each defaulting to 1; 0 stays 0."""
    ln = F.col(length) if isinstance(length, str) else length
    wd = F.col(width) if isinstance(width, str) else width
    return (F.coalesce(ln, F.lit(1)) * F.coalesce(wd, F.lit(1))).cast("int")


def parse_number(col: Column | str) -> Column:
    """A number written as text in digits, perhaps with a sign and a fraction ('12', '-3.5'); else null."""
    c = strip_ws(col)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column in exact decimal arithmetic.

    The result does not depend on the order in which partitions are
    combined, so truncating it is reproducible.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,6)"))
