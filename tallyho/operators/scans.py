"""Running totals and fill-down over one long ordered sequence.

A window over a whole table, or over a group that holds much of it, runs in a
single task.  Here the rows are first stored in slices, each a range of the
order.  Every slice is scanned by itself, and what it hands on to the next ones
(its total, its last value) is worked out on a table of one row a slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import ColumnOrName, as_col
from tallyho.operators.tabulate import join_on_keys
from tallyho.session import materialize

SLICE = "_slice"


def in_slices(df: DataFrame, order_by: Sequence[ColumnOrName], slices: int | None = None) -> DataFrame:
    """``df`` stored in ranges of ``order_by``, numbered upwards in ``_slice``.

    Rows equal in all of ``order_by`` share a slice, so end it with a key that
    tells rows apart.  There are as many slices as the session has shuffle
    partitions unless ``slices`` says otherwise.
    """
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(slices, *order_by).withColumn(SLICE, F.spark_partition_id()))


def _handed_on(sliced: DataFrame, by: Sequence[str], what: dict[str, Column], carry) -> DataFrame:
    """One row per group and slice with what the slices before it hand on."""
    earlier = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    ends = sliced.groupBy(*by, SLICE).agg(*(c.alias(name) for name, c in what.items()))
    return ends.select(*by, SLICE, *(carry(F.col(name)).over(earlier).alias(name) for name in what))


def running_sum(sliced: DataFrame, value: ColumnOrName, order_by: Sequence[ColumnOrName], name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a row and all rows before it, in
    the whole table or in the row's ``by`` group.

    ``sliced`` comes from :func:`in_slices` over the same order, or over ``by``
    and that order.  Rows equal in the whole order are summed in any order.
    """
    upto = Window.partitionBy(*by, SLICE).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    before = _handed_on(sliced, by, {"_before": F.sum(value)}, F.sum)
    return (join_on_keys(sliced.withColumn("_within", F.sum(value).over(upto)), before, [*by, SLICE])
            .withColumn(name, F.coalesce("_before", F.lit(0)) + F.col("_within")).drop("_within", "_before"))


def row_number(sliced: DataFrame, order_by: Sequence[ColumnOrName], name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: 1, 2, ... in order, overall or within each ``by`` group."""
    return running_sum(sliced.withColumn("_one", F.lit(1).cast("long")), "_one", order_by, name, by).drop("_one")


def fill_down(sliced: DataFrame, columns: Sequence[str], order_by: Sequence[ColumnOrName], by: Sequence[str] = ()) -> DataFrame:
    """Replace each NULL in ``columns`` by the nearest value above it, also
    where that lies slices away.  Leading NULLs stay."""
    upto = Window.partitionBy(*by, SLICE).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    place = F.struct(*(as_col(c).alias(f"o{i}") for i, c in enumerate(order_by)))
    last = {f"_above_{i}": F.max_by(F.col(c), F.when(F.col(c).isNotNull(), place)) for i, c in enumerate(columns)}
    above = _handed_on(sliced, by, last, lambda c: F.last(c, ignorenulls=True))
    out = join_on_keys(sliced.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in columns}), above, [*by, SLICE])
    return out.withColumns({c: F.coalesce(c, f"_above_{i}") for i, c in enumerate(columns)}).drop(*last)
