"""Order-dependent operators: consecutive numbering, batching, fill-down.

Spark has no implicit row order, so every operator here takes an explicit
order column.

Numbering at scale
------------------
A global ``row_number()`` over an unpartitioned window (or one partitioned by
a two-valued key) sends the whole table to one task.  :func:`number_rows`
instead cuts the order key into ranges whose boundaries come from an
approximate quantile sketch (a bounded list on the driver), numbers rows
within each (group, range) slice, and adds each slice's offset - the
running total of the slice sizes before it, computed on the tiny table of
slice sizes (counted by a partial aggregate, not from the window).  Slices
are assigned by a binary search over the boundaries.  The result is
identical to a global ``row_number()``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import as_col
from tallyho.operators.tabulate import join_on_keys


def _with_range_slice(df: DataFrame, order_col: str, bounds: Sequence[float], name: str) -> DataFrame:
    """Add ``name``: the index of the range of ``bounds`` that ``order_col``
    falls in, found by a binary search on the JVM (MLlib's ``Bucketizer``),
    so thousands of slices cost a few comparisons per row."""
    from pyspark.ml.feature import Bucketizer
    if not bounds:
        return df.withColumn(name, F.lit(0))
    splits = [-float("inf"), *bounds, float("inf")]
    tmp = f"{name}_v"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=name, handleInvalid="keep")
    out = b.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return out.withColumn(name, F.col(name).cast("int")).drop(tmp)


def range_bounds(df: DataFrame, order_col: str, slices: int) -> list[float]:
    """Approximate quantile boundaries cutting ``order_col`` into ``slices`` ranges."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    bounds = df.approxQuantile(order_col, probs, 0.001)
    return sorted(set(b for b in bounds if b is not None))


def number_rows(df: DataFrame, order_by: Sequence[str], by: Sequence[str] = (),
                name: str = "row_no", slices: int | None = None) -> DataFrame:
    """Consecutive 1-based numbers in ``order_by`` order, overall or per ``by`` group.

    ``order_by[0]`` must be numeric (it is range-sliced); further columns
    break ties.  Numbers have no gaps or repeats within a group.
    """
    order_by = list(order_by)
    by = list(by)
    spark = df.sparkSession
    if slices is None:
        slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    bounds = range_bounds(df, order_by[0], slices)
    sliced = _with_range_slice(df, order_by[0], bounds, "_slice")
    local = sliced.withColumn(
        "_i", F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order_by)))
    sizes = sliced.groupBy(*by, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.partitionBy(*by).orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(offsets.select(*by, "_slice", "_offset"), on=by + ["_slice"], how="inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_i")).cast("bigint")) \
              .drop("_slice", "_i", "_offset")


def batch_rows(df: DataFrame, case: str, text: str, size: int) -> DataFrame:
    """Cut numbered rows into consecutive batches of ``size``.

    ``batch_no = floor((case - 1) / size) + 1``; each batch's texts are
    joined with a newline in case order.  A batch holds at most ``size``
    rows, so its list is bounded.
    """
    b = (F.floor((F.col(case) - 1) / F.lit(size)) + 1).cast("bigint").alias("batch_no")
    grouped = df.select(b, F.col(case), F.col(text)).groupBy("batch_no").agg(
        F.min(case).alias("first_case"), F.max(case).alias("last_case"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.array_sort(F.collect_list(F.struct(F.col(case).alias("c"), F.col(text).alias("t")))).alias("_items"))
    return grouped.select("batch_no", "first_case", "last_case", "n",
                          F.array_join(F.transform("_items", lambda s: F.coalesce(s["t"], F.lit(""))),
                                       "\n").alias("text"))


def fill_down(df: DataFrame, columns: Sequence[str], partition_by: Sequence[str],
              order_by: str) -> DataFrame:
    """Replace each NULL in ``columns`` by the nearest non-NULL value above it.

    Partitioned by file (and sheet), so each window is one file's rows;
    ``partition_by`` must name such bounded groups (a worksheet has at most
    1,048,576 rows), never a key whose group grows with the data.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by) \
        .rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in columns:
        out = out.withColumn(c, F.last(F.col(c), ignorenulls=True).over(w))
    return out


def take_until_blank(df: DataFrame, key: Column, partition_by: Sequence[str],
                     order_by: str) -> DataFrame:
    """Keep each partition's rows up to (not including) its first blank key."""
    blank = (key.isNull() | (F.trim(key) == "")).cast("int")
    w = Window.partitionBy(*partition_by).orderBy(order_by) \
        .rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_seen_blank", F.max(blank).over(w)) \
             .filter(F.col("_seen_blank") == 0).drop("_seen_blank")


def row_shares(df: DataFrame, keys: Sequence[str], value: str, name: str = "pct",
               total_name: str | None = None) -> DataFrame:
    """Divide each value by the sum of its row (``keys``), NULLs ignored."""
    totals = df.groupBy(*keys).agg(F.sum(F.coalesce(as_col(value), F.lit(0))).alias("_rt"))
    out = join_on_keys(df, totals, keys)
    out = out.withColumn(name, F.try_divide(F.col(value).cast("double"), F.col("_rt").cast("double")))
    if total_name:
        return out.withColumnRenamed("_rt", total_name)
    return out.drop("_rt")
