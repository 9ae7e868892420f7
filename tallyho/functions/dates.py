"""Date parsing and age arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyho.functions.columns import as_col, ColumnOrName
from tallyho.functions.text import trim_ws

# Accepted date-of-birth layouts, tried in this order: a text shape that
# selects the layout, and the Spark datetime pattern that reads it.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),               # 1999-03-04
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),               # 04/03/1999 (day first)
    (r"^[A-Za-z]+ \d{1,2}, \d{4}$", "MMMM d, yyyy"),     # March 4, 1999
]


def parse_date(c: ColumnOrName, formats=None) -> Column:
    """Free-form date text to ``DATE``.

    The text is trimmed and read by the first layout whose shape it has and
    that gives a real calendar date (``2001-02-29`` gives NULL).  Anything
    else, empty text and NULL give NULL.
    """
    text = trim_ws(c)
    candidates = [
        F.when(text.rlike(shape), F.try_to_date(text, pattern))
        for shape, pattern in (formats or DATE_FORMATS)
    ]
    return F.coalesce(*candidates)


def completed_years(born: ColumnOrName, on: ColumnOrName) -> Column:
    """Whole years completed from ``born`` to the date of ``on``.

    A birthday falling on ``on`` counts.  Someone born on 29 February
    completes a year on 1 March in non-leap years, so 2000-02-29 to
    2019-02-28 is 18.
    """
    b = as_col(born).cast("date")
    d = as_col(on).cast("date")
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
