"""Significance tests, histograms and descriptive statistics.

Scale notes
-----------
* The chi-square statistic needs the expected count of *every* cell of the
  contingency grid, including cells nobody answered.  Those absent cells
  contribute exactly ``N - sum(E of present cells)`` (each adds E), and a
  2x2 table has the same ``|O - E|`` in all four cells, so the statistic is
  computed from the observed cells alone - no grid is materialised.
* The p-value needs the regularized upper incomplete gamma function, which
  Spark SQL lacks; it runs in a vectorised ``pandas_udf`` over one row per
  table.
* Histograms are single grouped aggregates.  Quantiles are exact, from counts
  per value added up in ranges, or ``percentile_approx`` with a stated rank error.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.operators.scans import in_slices, running_sum
from tallyho.operators.tabulate import share
from tallyho.session import materialize


# ---------------------------------------------------------------------------
# Chi-square distribution tail (used per table, never per respondent)
# ---------------------------------------------------------------------------

def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series below a+1, continued fraction above."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        else:
            raise ArithmeticError(f"the series for Q({a}, {x}) doesn't converge")
        return max(0.0, 1.0 - total * math.exp(log_front))
    # Modified Lentz evaluation of the continued fraction.
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    else:
        raise ArithmeticError(f"the fraction for Q({a}, {x}) doesn't converge")
    return min(1.0, math.exp(log_front) * h)


def chi2_upper_tail(stat: float, dof: int) -> float:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom."""
    if stat is None or dof is None or dof <= 0 or (isinstance(stat, float) and math.isnan(stat)):
        return float("nan")
    return _upper_gamma_regularized(dof / 2.0, stat / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised chi-square upper-tail probability (NULL in, NULL out)."""
    out = np.full(len(stat), np.nan)
    for i, (s, k) in enumerate(zip(stat.to_numpy(), dof.to_numpy())):
        if s is not None and k is not None and not pd.isna(s) and not pd.isna(k):
            out[i] = chi2_upper_tail(float(s), int(k))
    return pd.Series(out).where(~np.isnan(out), None)


# ---------------------------------------------------------------------------
# Chi-square test and adjusted residuals on a long cell table
# ---------------------------------------------------------------------------

def _margins(cells: DataFrame, by: Sequence[str], row: str, col: str, count: str) -> DataFrame:
    """Attach row totals R, column totals C and the table total N to each cell."""
    by = list(by)
    rt = cells.groupBy(*by, row).agg(F.sum(count).alias("_R"))
    ct = cells.groupBy(*by, col).agg(F.sum(count).alias("_C"))
    out = cells.join(rt, on=by + [row], how="inner").join(ct, on=by + [col], how="inner")
    if by:
        nt = cells.groupBy(*by).agg(F.sum(count).alias("_N"))
        out = out.join(nt, on=by, how="inner")
    else:
        out = out.withColumn("_N", cells.agg(F.sum(count)).scalar())
    return out.withColumn("_E", F.try_divide(F.col("_R") * F.col("_C"), F.col("_N")))


def chi_square_test(cells: DataFrame, by: Sequence[str], row: str, col: str,
                    count: str = "count") -> DataFrame:
    """Pearson independence test per table: ``(by..., chi2, df, p_value, skipped)``.

    ``cells`` holds the observed (non-Overall) cells of each table; absent
    cells are zero.  A 2x2 table gets the Yates correction
    ``y = min(0.5, |O - E|)``.  A table with one row, one column or a zero
    row total is skipped and gets NULL statistics.

    The cell table is category-sized and read by several margins, so it is
    stored once (:func:`~tallyho.session.materialize`) before they run.
    """
    return _chi_square(materialize(cells), by, row, col, count)


def _chi_square(cells: DataFrame, by: Sequence[str], row: str, col: str, count: str) -> DataFrame:
    by = list(by)
    m = _margins(cells, by, row, col, count)
    dev = F.abs(F.col(count) - F.col("_E"))
    per_table = m.groupBy(*by).agg(
        F.countDistinct(row).alias("_rows"),
        F.countDistinct(col).alias("_cols"),
        F.min("_R").alias("_minR"),
        F.first("_N").alias("_N"),
        F.sum(F.try_divide(F.pow(F.col(count) - F.col("_E"), 2), F.col("_E"))).alias("_pearson_present"),
        F.sum("_E").alias("_E_present"),
        F.max(dev).alias("_dev"),
    )
    # Sums of 1/R over rows and 1/C over columns, for the 2x2 formula.
    inv_r = cells.groupBy(*by, row).agg(F.sum(count).alias("_R")) \
        .groupBy(*by).agg(F.sum(F.try_divide(F.lit(1.0), F.col("_R"))).alias("_invR"))
    inv_c = cells.groupBy(*by, col).agg(F.sum(count).alias("_C")) \
        .groupBy(*by).agg(F.sum(F.try_divide(F.lit(1.0), F.col("_C"))).alias("_invC"))
    if by:
        t = per_table.join(inv_r, on=by).join(inv_c, on=by)
    else:
        t = per_table.withColumn("_invR", inv_r.select("_invR").scalar()) \
                     .withColumn("_invC", inv_c.select("_invC").scalar())
    two_by_two = (F.col("_rows") == 2) & (F.col("_cols") == 2)
    y = F.least(F.lit(0.5), F.col("_dev"))
    yates = F.pow(F.col("_dev") - y, 2) * F.col("_N") * F.col("_invR") * F.col("_invC")
    plain = F.col("_pearson_present") + (F.col("_N") - F.col("_E_present"))
    skipped = (F.col("_rows") < 2) | (F.col("_cols") < 2) | (F.col("_minR") <= 0)
    stat = F.when(skipped, F.lit(None).cast("double")).when(two_by_two, yates).otherwise(plain)
    dof = F.when(skipped, F.lit(None).cast("int")).otherwise(
        ((F.col("_rows") - 1) * (F.col("_cols") - 1)).cast("int"))
    res = t.select(*by, stat.alias("chi2"), dof.alias("df"), skipped.alias("skipped"))
    return res.withColumn("p_value", chi2_p_value(F.col("chi2"), F.col("df").cast("double"))) \
              .select(*by, "chi2", "df", "p_value", "skipped")


def contingency_grid(cells: DataFrame, by: Sequence[str], row: str, col: str,
                     count: str = "count") -> DataFrame:
    """Every (row, col) category pair of each table, absent cells as 0.

    The grid is category-sized (rows x answer levels per table), not
    data-sized: each observed row level gets the sorted list of its table's
    column levels and one explode fills it in.
    """
    by = list(by)
    levels = cells.groupBy(*by).agg(F.array_sort(F.collect_set(col)).alias("_levels"))
    rows = cells.select(*by, row).distinct()
    rows = rows.join(levels, on=by, how="inner") if by else \
        rows.withColumn("_levels", levels.select("_levels").scalar())
    grid = rows.select(*by, row, F.explode("_levels").alias(col))
    return grid.join(cells.select(*by, row, col, count), on=by + [row, col], how="left") \
               .withColumn(count, F.coalesce(F.col(count), F.lit(0.0)))


def cell_flags(cells: DataFrame, by: Sequence[str], row: str, col: str,
               count: str = "count", alpha: float = 0.05) -> DataFrame:
    """Adjusted residual and significance flag of every grid cell.

    Output ``(by..., row, col, observed, expected, z, flag)`` where
    ``z = (O - E) / sqrt(E (1 - R/N) (1 - C/N))`` and ``flag`` is 9 when the
    table is skipped or its p-value exceeds ``alpha``, else 0 when E < 5,
    else +1 for z >= 2, -1 for z <= -2 and 0 in between.
    """
    by = list(by)
    cells = materialize(cells)
    grid = contingency_grid(cells, by, row, col, count)
    m = _margins(grid, by, row, col, count)
    test = _chi_square(cells, by, row, col, count)
    if by:
        m = m.join(test.select(*by, "p_value", "skipped"), on=by, how="inner")
    else:
        m = m.withColumn("p_value", test.select("p_value").scalar()) \
             .withColumn("skipped", test.select("skipped").scalar())
    denom = F.sqrt(F.col("_E") * (1 - F.try_divide("_R", "_N")) * (1 - F.try_divide("_C", "_N")))
    z = F.try_divide(F.col(count) - F.col("_E"), denom)
    flag = (F.when(F.col("skipped") | F.col("p_value").isNull() | (F.col("p_value") > alpha), 9)
            .when(F.col("_E") < 5, 0)
            .when(z >= 2, 1)
            .when(z <= -2, -1)
            .otherwise(0))
    return m.select(*by, row, col, F.col(count).alias("observed"), F.col("_E").alias("expected"),
                    z.alias("z"), flag.cast("int").alias("flag"))


# ---------------------------------------------------------------------------
# Histograms
# ---------------------------------------------------------------------------

def histogram_discrete(df: DataFrame, value: str) -> DataFrame:
    """One bin per integer from min to max, empty bins included:
    ``(bin, count, share)``; share is over non-NULL values."""
    vals = df.select(F.col(value).cast("int").alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("count"))
    stats = counts.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum("count").alias("_n"))
    bins = stats.select(F.explode(F.sequence("_lo", "_hi")).alias("bin"), "_n")
    out = bins.join(counts, bins["bin"] == counts["_v"], "left")
    return out.select(F.col("bin").cast("int").alias("bin"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      share(F.coalesce(F.col("count"), F.lit(0)), "_n").alias("share"))


def histogram_centred(df: DataFrame, value: str, bins: int, right_closed: bool = False) -> DataFrame:
    """Counts and shares in ``bins + 1`` bins centred on evenly spaced points
    from the minimum to the maximum: ``(bin, center, count, share)``.

    The width is ``(max - min) / bins``, and a value on the edge of two bins
    belongs to the upper one, or with ``right_closed`` to the lower.  Every bin appears; shares are over non-NULL
    values.  If all values are equal there is only bin 0.  Values are compared
    to six decimals, as whole millionths, so that no rounding error moves one
    over an edge.  Bins, range and total all come from the counts per value.
    """
    v = F.round(F.col(value).cast("double") * 1_000_000).cast("bigint")
    counts = df.select(v.alias("_v")).filter(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    summary = counts.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum("_c").alias("_n"))
    span = F.col("_hi") - F.col("_lo")
    grid = summary.filter(F.col("_n") > 0).select("*", F.explode(
        F.sequence(F.lit(0), F.when(span > 0, bins).otherwise(0))).alias("bin"))
    # The distance from the first bin's lower edge, and a bin's width, both times 2 * bins.
    above, width = (F.col("_v") - F.col("_lo")) * (2 * bins) + span, F.nullif(2 * span, F.lit(0))
    past = F.pmod(above, width)
    k = F.coalesce((above - past) / width - F.when((past == 0) & F.lit(right_closed), 1).otherwise(0), F.lit(0))
    limits = summary.select(F.struct("_lo", "_hi").alias("_s")).scalar()
    binned = counts.withColumn("_s", limits).select("_v", "_c", "_s.*").select(F.round(k).cast("int").alias("bin"), "_c")
    out = grid.join(binned.groupBy("bin").agg(F.sum("_c").alias("_c")), "bin", "left")
    count = F.coalesce("_c", F.lit(0)).cast("bigint")
    centre = (F.col("_lo") + F.col("bin") * span / bins) / 1_000_000
    return out.select("bin", centre.alias("center"), count.alias("count"), share(count, "_n").alias("share"))


def histogram_breaks(df: DataFrame, value: str, start: float, stop: float, width: float) -> DataFrame:
    """Counts between fixed breaks ``start, start+width, ..., stop``.

    Bins are right-closed, the first also includes ``start``; values outside
    ``[start, stop]`` are left out of counts and shares.  Every bin appears.
    """
    n_bins = int(round((stop - start) / width))
    v = F.col(value).cast("double")
    inside = df.select(v.alias("_v")).filter(F.col("_v").between(start, stop))
    k = F.greatest(F.ceil((F.col("_v") - F.lit(start)) / F.lit(width)), F.lit(1)).cast("int")
    counts = inside.groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count"))
    spark = df.sparkSession
    bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = bins.join(counts, "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.select("bin",
                      (F.lit(start) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                      (F.lit(start) + F.col("bin") * F.lit(width)).alias("upper"),
                      "count", share("count", total.scalar()).alias("share"))


def histogram_by_group(df: DataFrame, value: str, group: str, width: float = 1.0) -> DataFrame:
    """Fixed-width, left-closed bins from each group's minimum, with the
    height of the group's fitted normal curve at each bin midpoint:
    ``n * width * pdf(mid; mean, sd)``, NULL for a group without spread."""
    rows = df.select(F.col(group), F.col(value).cast("double").alias("_v")) \
             .filter(F.col(group).isNotNull() & F.col("_v").isNotNull())
    g = rows.groupBy(group).agg(F.min("_v").alias("_lo"), F.avg("_v").alias("_mu"),
                                F.stddev_samp("_v").alias("_sd"), F.count(F.lit(1)).alias("_n"))
    # The quotient can fall just short of a whole number at a bin's lower edge.
    near = F.floor((F.col("_v") - F.col("_lo")) / F.lit(width))
    reached = F.col("_lo") + (near + 1) * F.lit(width) <= F.col("_v")
    binned = rows.join(g, group).withColumn("bin", (near + F.when(reached, 1).otherwise(0)).cast("int"))
    counts = binned.groupBy(group, "bin", "_lo", "_mu", "_sd", "_n").agg(F.count(F.lit(1)).alias("count"))
    lower = F.col("_lo") + F.col("bin") * F.lit(width)
    mid = lower + F.lit(width / 2.0)
    # A group of equal values has no spread and no curve: its height is NULL.
    z = F.try_divide(mid - F.col("_mu"), F.col("_sd"))
    pdf = F.try_divide(F.exp(-0.5 * F.pow(z, 2)), F.col("_sd") * math.sqrt(2 * math.pi))
    return counts.select(group, "bin", lower.alias("lower"), F.col("count").cast("bigint").alias("count"),
                         (F.col("_n") * F.lit(width) * pdf).alias("normal_height"))


# ---------------------------------------------------------------------------
# Summaries
# ---------------------------------------------------------------------------

def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Five-number summary and mean of numeric columns, one row per column.

    Quantiles are exact and interpolate linearly between order statistics at
    position ``1 + p(n - 1)``.  Equal values are counted first.  The counts are
    added up in ranges of the values, so no task holds all distinct values of a
    column.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]) \
             .unpivot([], list(columns), "column_name", "_v").filter(F.col("_v").isNotNull())
    order = ["column_name", "_v"]
    counts = in_slices(long.groupBy(*order).agg(F.count(F.lit(1)).alias("_n")), order)
    totals = counts.groupBy("column_name").agg(
        F.sum("_n").alias("n"), F.min("_v").alias("min"), (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean"), F.max("_v").alias("max"))
    upto = running_sum(counts, "_n", ["_v"], "_upto", by=["column_name"]).join(F.broadcast(totals), "column_name")
    found, quantiles = [], []
    for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        place = share * (F.col("n") - 1)
        found += [F.min(F.when(F.col("_upto") > at, F.col("_v"))).alias(f"_{name}_{side}")
                  for side, at in (("low", F.floor(place)), ("high", F.ceil(place)))]
        low, high, part = F.col(f"_{name}_low"), F.col(f"_{name}_high"), place - F.floor(place)
        quantiles.append(F.when(low == high, low).otherwise(low * (1 - part) + high * part).alias(name))
    q1, median, q3 = quantiles
    out = upto.groupBy("column_name", "n", "min", "mean", "max").agg(*found)
    return out.select("column_name", "n", "min", q1, median, "mean", q3, "max", F.bround("mean", 0).alias("mean_rounded"))


def approx_quartiles(df: DataFrame, value: str, group: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group with rank error about ``1/accuracy``.

    ``percentile_approx`` keeps a bounded sketch per group, so a group of
    any size costs constant memory; ``n`` is exact.
    """
    rows = df.select(F.col(group), F.col(value).cast("double").alias("_v")) \
             .filter(F.col(group).isNotNull() & F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))
