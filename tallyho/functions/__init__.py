"""Column-level helpers (native Spark expressions only)."""

from tallyho.functions.columns import as_col
from tallyho.functions.dates import completed_years, parse_date
from tallyho.functions.numbers import (
    base_from_label, base_label, first_number, format_count, format_percent,
    parse_value, percent_label, to_numeric,
)
from tallyho.functions.text import (
    as_options, clean_wording, file_name, first_word, is_blank, label_after_hyphen,
    report_full_name, snake_name, split_options, stage_name, strip_spreadsheet_cr, substring_options,
    trim_ws, wrap_words,
)

__all__ = [
    "as_col", "as_options", "base_from_label", "base_label", "clean_wording",
    "completed_years", "file_name", "first_number", "first_word", "format_count",
    "format_percent", "is_blank", "label_after_hyphen", "parse_date", "parse_value",
    "percent_label", "report_full_name", "to_numeric", "snake_name", "split_options", "stage_name",
    "strip_spreadsheet_cr", "substring_options", "trim_ws", "wrap_words",
]
