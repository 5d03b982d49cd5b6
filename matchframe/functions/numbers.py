"""Number parsing from sheet and form text, and exact rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from matchframe.functions.text import strip_ws

# Whole numbers as exported: plain digits, or 1-3 digits followed by groups of
# three digits, each group led by one comma or one dot (1.865.040, 71,633).
GROUPED_INT = r"^([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)$"

# Integers as posted in forms: an optional minus sign and ASCII digits.
STRICT_INT = r"^-?[0-9]+$"

# Decimal numbers as written in sheets, with an optional exponent.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_grouped_int(c: Column) -> Column:
    """Read a possibly digit-grouped whole number; null when it is anything else."""
    t = strip_ws(c)
    return F.when(t.rlike(GROUPED_INT), F.regexp_replace(t, r"[.,]", "").try_cast("long"))


def parse_strict_int(c: Column) -> Column:
    """Read ``-?digits`` (already trimmed); null when absent, unreadable or too large."""
    return F.when(c.rlike(STRICT_INT), c.try_cast("long"))


def parse_truncated_int(c: Column, default: int = 0) -> Column:
    """Read a decimal number and truncate it toward zero; ``default`` if unreadable."""
    t = strip_ws(c)
    # The cast alone would also read Java's own forms, such as 2d and 0x1p3.
    return F.coalesce(F.when(t.rlike(DECIMAL), t.try_cast("double").try_cast("int")), F.lit(default))


def ratio_2dp(num: Column, den: Column) -> Column:
    """``num / den`` rounded to two decimals, halves away from zero, computed
    exactly in integers; null when ``den`` is 0 or either side is null."""
    n, d = num.cast("long"), den.cast("long")
    an, ad = F.abs(n), F.abs(d)
    x, y = F.lit(200) * an + ad, F.lit(2) * ad
    hundredths = ((x - F.pmod(x, y)) / y).cast("long")
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed / F.lit(100.0)).cast("double"))
