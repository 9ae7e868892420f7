"""Text Column helpers: trimming, option splitting, label cleaning, wrapping.

Every helper returns a native Spark ``Column``; nothing here runs Python per
row, so all of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyho.functions.columns import as_col, ColumnOrName

# A select-all answer stores its options joined by a comma that is NOT
# followed by white space, so an option such as "Yes, often" survives.
OPTION_DELIMITER = r",(?!\s)"

# Stray spreadsheet line-break escapes found in exported text.
SPREADSHEET_CR = "_x000D_"


def trim_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or only white space."""
    col = as_col(c)
    return col.isNull() | (trim_ws(col) == "")


def split_options(c: ColumnOrName, delimiter: str = OPTION_DELIMITER) -> Column:
    """Options of a select-all cell as a de-duplicated array.

    The cell is trimmed, split on ``delimiter`` (a Java regex), each piece is
    trimmed, empty pieces are dropped and each option is kept once in order
    of first appearance.  A NULL cell gives NULL; a blank cell gives an
    empty array.
    """
    pieces = F.split(trim_ws(c), delimiter)
    pieces = F.transform(pieces, trim_ws)
    pieces = F.filter(pieces, lambda p: p != F.lit(""))
    return F.array_distinct(pieces)


def substring_options(c: ColumnOrName, levels) -> Column:
    """Options of a select-all cell found by substring: every level that
    occurs anywhere in the cell's text, in level order.

    This reproduces substring matching, where ``Art`` also counts a cell
    holding ``Arts``; :func:`split_options` (exact options) is the default
    everywhere else.  A NULL cell gives NULL, a blank cell no options.
    """
    col = as_col(c)
    arr = F.array(*[F.lit(x) for x in levels])
    return F.when(col.isNull(), F.lit(None).cast("array<string>")) \
        .otherwise(F.filter(arr, lambda x: F.contains(col, x)))


def as_options(c: ColumnOrName) -> Column:
    """A single-response answer as a one-element option array (NULL stays NULL)."""
    col = as_col(c)
    return F.when(col.isNull(), F.lit(None).cast("array<string>")).otherwise(F.array(col))


def clean_wording(c: ColumnOrName) -> Column:
    """Question wording for display: drop ``_x000D_`` and carriage returns,
    turn each newline into one space."""
    col = F.replace(as_col(c), F.lit(SPREADSHEET_CR), F.lit(""))
    col = F.replace(col, F.lit("\r"), F.lit(""))
    return F.replace(col, F.lit("\n"), F.lit(" "))


def strip_spreadsheet_cr(c: ColumnOrName) -> Column:
    """Remove every ``_x000D_`` escape (NULL stays NULL)."""
    return F.replace(as_col(c), F.lit(SPREADSHEET_CR), F.lit(""))


def label_after_hyphen(c: ColumnOrName) -> Column:
    """Text after the last hyphen that is followed by a space or a tab.

    Codebook wording such as ``Rate your agreement - Services - Part - time
    students`` becomes ``time students``; text without such a hyphen is kept
    whole.
    """
    return F.regexp_replace(as_col(c), r"(?s)^.*-[ \t]", "")


def wrap_words(c: ColumnOrName, width: int = 30, sep: str = "\n") -> Column:
    """Greedy word wrap: lines stay shorter than ``width`` characters.

    Words are runs of non-white-space.  A word joins the current line (with
    one space) while the line stays shorter than ``width``; otherwise it starts
    a new line, so a word of ``width`` or more characters stands alone.
    """
    words = F.filter(F.split(trim_ws(c), r"\s+"), lambda w: w != F.lit(""))
    empty = F.array().cast("array<string>")

    def step(lines: Column, word: Column) -> Column:
        last = F.element_at(lines, -1)
        n = F.size(lines)
        joined = F.concat(F.slice(lines, 1, n - 1), F.array(F.concat_ws(" ", last, word)))
        return (
            F.when(n == 0, F.array(word))
            .when(F.length(last) + 1 + F.length(word) < width, joined)
            .otherwise(F.concat(lines, F.array(word)))
        )

    return F.array_join(F.aggregate(words, empty, step), sep)


def snake_name(c: ColumnOrName) -> Column:
    """Lower-case a header and turn each run of non-alphanumerics into ``_``,
    without leading or trailing ``_``."""
    col = F.regexp_replace(F.lower(as_col(c)), r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(col, r"^_+|_+$", "")


def file_name(c: ColumnOrName) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(as_col(c), "/", -1)


# File names of personal reports: "Report - <full name>.xlsx".
REPORT_FILE_PATTERN = r"^Report - (.+)\.xlsx$"


def report_full_name(path: ColumnOrName) -> Column:
    """Full name between ``Report - `` and ``.xlsx`` in a report's file name;
    NULL when the file name does not have that form."""
    name = file_name(path)
    return F.when(name.rlike(REPORT_FILE_PATTERN),
                  F.regexp_extract(name, REPORT_FILE_PATTERN, 1))


def first_word(c: ColumnOrName) -> Column:
    """Text up to the first space, or all of it when there is none."""
    return F.substring_index(as_col(c), " ", 1)


def stage_name(c: ColumnOrName) -> Column:
    """Admission stage with white space trimmed, first letter upper case and
    the rest lower case (``' offer '`` -> ``Offer``)."""
    t = trim_ws(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
