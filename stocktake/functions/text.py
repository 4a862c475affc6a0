"""Text expressions: Unicode-aware stripping, case folding, JSON quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts (tab, NBSP, U+3000, ...).
# Spark's ``trim`` removes only U+0020, so names are stripped with this set.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner spaces stay."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def normalize_name(col: Column | str) -> Column:
    """Comparison key of a type name: null as empty, stripped, case-folded.

    ``lower(upper(x))`` folds like Python's ``casefold`` for the scripts in
    use (``ß`` becomes ``ss``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.upper(strip_ws(F.coalesce(c, F.lit("")))))
