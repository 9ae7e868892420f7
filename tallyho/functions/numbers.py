"""Numeric parsing and display formatting as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyho.functions.columns import as_col, ColumnOrName

# First number in free text: digits with grouping commas and at most one
# decimal point ("1,200", "12.5", ".5").
FIRST_NUMBER = r"(\d[\d,]*(?:\.[\d,]*)?|\.\d[\d,]*)"


def first_number(c: ColumnOrName) -> Column:
    """The first number in the text with grouping commas removed, as double;
    NULL when the text is NULL or holds no digit."""
    col = as_col(c)
    raw = F.regexp_extract(col, FIRST_NUMBER, 1)
    return F.when(col.rlike(r"\d"), F.replace(raw, F.lit(","), F.lit("")).try_cast("double"))


def to_numeric(c: ColumnOrName) -> Column:
    """Text to a number; anything that does not read as one becomes NULL
    (never an error, even with ANSI mode on)."""
    return F.trim(as_col(c).cast("string")).try_cast("double")


def parse_value(c: ColumnOrName, percent: str = "auto") -> Column:
    """Read a typed-in number.

    ``percent="auto"`` divides by 100 when the text contains ``%`` anywhere,
    ``"always"`` always divides, ``"never"`` never does.
    """
    col = as_col(c)
    n = first_number(col)
    if percent == "always":
        return n / 100.0
    if percent == "never":
        return n
    return F.when(F.contains(col, F.lit("%")), n / 100.0).otherwise(n)


def format_count(c: ColumnOrName, decimals: int = 0) -> Column:
    """``1234.4`` -> ``"1,234"``: comma thousands separators; NULL stays NULL."""
    return F.format_number(as_col(c), decimals)


def format_percent(c: ColumnOrName, decimals: int = 0) -> Column:
    """A fraction as percent text, ``0.123`` -> ``"12%"`` (no separators).

    Formatting rounds the exact binary value half to even, the same as C
    and Python ``%.Nf``; NULL stays NULL.
    """
    text = F.replace(F.format_number(as_col(c) * 100.0, decimals), F.lit(","), F.lit(""))
    return F.concat(text, F.lit("%"))


def percent_label(c: ColumnOrName) -> Column:
    """A fraction as a whole-number percent label, ties rounded up
    (``0.125`` -> ``"13%"``), the usual chart-label convention.

    The share is rounded to nine decimals first, so that 57 of 200 is the
    tie 28.5 and not the binary number just below it."""
    whole = F.round(F.round(as_col(c) * 100.0, 9), 0).cast("bigint")
    return F.concat(whole.cast("string"), F.lit("%"))


def base_label(label: ColumnOrName, base: ColumnOrName) -> Column:
    """``"North (N = 1,234)"``: a label with its base rounded half to even."""
    n = F.format_number(F.bround(as_col(base), 0), 0)
    return F.concat(as_col(label), F.lit(" (N = "), n, F.lit(")"))


def base_from_label(label: ColumnOrName) -> Column:
    """Read the N back out of a :func:`base_label` text."""
    digits = F.regexp_extract(as_col(label), r"\(N = ([\d,]+)\)\s*$", 1)
    return F.replace(digits, F.lit(","), F.lit("")).try_cast("bigint")


def whole_number(c: ColumnOrName) -> Column:
    """A spreadsheet cell as a whole number: ``1,000``, ``12.0`` and ``1.2E3``
    count as numbers, fractions are rounded, other texts are NULL."""
    plain = F.replace(as_col(c), F.lit(","), F.lit(""))
    return F.round(plain.try_cast("decimal(38,6)"), 0).try_cast("bigint")
