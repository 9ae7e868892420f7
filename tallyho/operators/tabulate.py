"""Weighted tabulation: frequencies, select-all options, crosstab cell tables.

All operators return *long* tables with fixed schemas.  Display forms
(wide layouts, labels) are built from them by :func:`crosstab_wide`.

Scale notes
-----------
* Every aggregate groups on low-cardinality answer keys, so Spark's partial
  (map-side) aggregation shrinks the data before the shuffle; a campus
  holding a third of all rows costs no more than any other key.
* Shares divide by group totals taken with a window over the aggregated,
  category-sized table, so each job reads its input once.  No window ever
  runs over respondent-level rows.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import as_col, ColumnOrName
from tallyho.functions.text import as_options


def weight_col(weight: ColumnOrName | None) -> Column:
    """The case weight, or 1 when no weight is named."""
    return F.lit(1.0) if weight is None else as_col(weight).cast("double")


def attach_total(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` within ``by`` (over all rows if empty).

    ``df`` is an aggregate (one row per category), so the total is a window
    over that category-sized table: the plan stays one pipeline and the
    rows below the aggregate are scanned once.
    """
    return df.withColumn(name, F.sum(value).over(Window.partitionBy(*[F.col(c) for c in by])))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``right``'s extra columns onto ``left`` where all ``keys`` match,
    NULL matching NULL (an unanswered group key is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    out = left.join(renamed, on=cond, how=how)
    return out.drop(*[f"_key_{i}" for i in range(len(keys))])


def share(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, NULL for a zero or NULL base (never an error)."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


# ---------------------------------------------------------------------------
# Frequencies
# ---------------------------------------------------------------------------

def freq_table(df: DataFrame, question: str, weight: ColumnOrName | None = None,
               by: Sequence[str] = (), drop_na: bool = True, base: str = "group") -> DataFrame:
    """Weighted frequency of each answer: ``(by..., answer, weighted, n, count, pct)``.

    ``weighted`` sums the weight (a NULL weight adds 0), ``n`` counts rows,
    ``count`` is ``weighted`` rounded half to even, and ``pct`` divides the
    unrounded sum by the group's total (``base="total"``: by the grand
    total over all groups).  NULL answers are dropped before the shares are
    taken unless ``drop_na`` is false.
    """
    w = F.coalesce(weight_col(weight), F.lit(0.0))
    rows = df.select(*by, F.col(question), w.alias("_w"))
    if drop_na:
        rows = rows.filter(F.col(question).isNotNull())
    agg = rows.groupBy(*by, question).agg(F.sum("_w").alias("weighted"),
                                          F.count(F.lit(1)).alias("n"))
    agg = attach_total(agg, "weighted", list(by) if base == "group" else [], "_total")
    return agg.select(*by, question, "weighted", "n",
                      F.bround("weighted", 0).cast("bigint").alias("count"),
                      share("weighted", "_total").alias("pct"))


def multi_freq(df: DataFrame, options: Column, weight: ColumnOrName | None = None,
               by: Sequence[str] = (), option_name: str = "option") -> DataFrame:
    """Weighted share of respondents choosing each option.

    ``options`` is an array column (see :func:`tallyho.functions.split_options`).  ``cases`` is
    the weight of respondents in the group with at least one option, so the
    shares of a group may sum past 1.  Rows with a NULL weight or group key
    are left out.  One explode adds a NULL marker per respondent, so options
    and bases come out of one grouped aggregate.
    """
    w = weight_col(weight)
    keep = w.isNotNull()
    for c in by:
        keep = keep & F.col(c).isNotNull()
    rows = df.select(*by, w.alias("_w"), options.alias("_opts")).filter(keep) \
             .filter(F.size("_opts") > 0)
    marked = rows.select(*by, "_w", F.explode(
        F.concat("_opts", F.array(F.lit(None).cast("string")))).alias(option_name))
    agg = marked.groupBy(*by, option_name).agg(F.sum("_w").alias("count"))
    per_group = Window.partitionBy(*[F.col(c) for c in by])
    cases = F.max(F.when(F.col(option_name).isNull(), F.col("count"))).over(per_group)
    out = agg.withColumn("cases", cases).filter(F.col(option_name).isNotNull())
    return out.select(*by, option_name, "count", "cases", share("count", "cases").alias("pct"))


# ---------------------------------------------------------------------------
# Crosstabs
# ---------------------------------------------------------------------------

def crosstab_cells(df: DataFrame, row: str, col: str, weight: ColumnOrName | None = None,
                   by: Sequence[str] = (), row_options: Column | None = None,
                   col_options: Column | None = None, row_name: str | None = None,
                   col_name: str | None = None, base: str = "respondents") -> DataFrame:
    """The weighted crosstab *cell table*.

    Output ``(by..., row, col, is_overall, count, base, pct)``:

    * ``count`` - weight of respondents with row option r and column option c;
    * ``base``  - weight of respondents with row option r (each once, however
      many column options they chose);
    * Overall rows (``is_overall``, row NULL) - weight choosing c, over the
      total weight of kept respondents;
    * ``pct = count / base``; with ``base="responses"`` it is instead the
      cell's share of all responses in its row (the sum of the row's cells),
      which differs when the column variable is multi-response.

    Kept respondents have a weight, all group keys, and at least one option on
    both variables.  Either variable may be multi-response: pass its option
    array as ``row_options`` / ``col_options`` (default: the single answer).

    Plan: each respondent's option arrays get a NULL *total marker*, both are
    exploded and one ``groupBy`` yields cells (r, c), bases (r, NULL), overall
    counts (NULL, c) and the total (NULL, NULL) without double counting and
    without a respondent id.  The explode feeds the partial aggregate in the
    same stage, so the (|R|+1)(|C|+1) expansion never reaches the shuffle.
    """
    row_name = row_name or row
    col_name = col_name or col
    r_opts = row_options if row_options is not None else as_options(row)
    c_opts = col_options if col_options is not None else as_options(col)
    w = weight_col(weight)
    keep = w.isNotNull()
    for c in by:
        keep = keep & F.col(c).isNotNull()
    rows = (df.select(*by, w.alias("_w"), r_opts.alias("_r"), c_opts.alias("_c"))
              .filter(keep & (F.size("_r") > 0) & (F.size("_c") > 0)))
    marker = F.array(F.lit(None).cast("string"))
    exploded = (rows
                .select(*by, "_w", F.explode(F.concat("_r", marker)).alias(row_name), "_c")
                .select(*by, "_w", row_name, F.explode(F.concat("_c", marker)).alias(col_name)))
    agg = exploded.groupBy(*by, row_name, col_name).agg(F.sum("_w").alias("count"))
    # The base of a row is its (row, NULL) total: a window over the
    # aggregated cells of that row, which are few.
    per_row = Window.partitionBy(*[F.col(c) for c in [*by, row_name]])
    base_col = F.max(F.when(F.col(col_name).isNull(), F.col("count"))).over(per_row)
    joined = agg.withColumn("base", base_col).filter(F.col(col_name).isNotNull())
    if base == "responses":
        pct = share("count", F.sum("count").over(per_row))
    else:
        pct = share("count", "base")
    return joined.select(*by, row_name, col_name,
                         F.col(row_name).isNull().alias("is_overall"),
                         "count", "base", pct.alias("pct"))


def item_crosstab(df: DataFrame, options: Column, item: str, demo: str,
                  weight: ColumnOrName | None = None, yes: str = "Yes", no: str = "No",
                  answer_name: str = "answer") -> DataFrame:
    """Chose / did not choose one option, by a demographic, both answers always.

    Respondents with a weight, a demographic value and a non-NULL cell are
    kept; an empty cell means "did not choose".  Output
    ``(demo, answer, is_overall, count, base, pct)`` with a row for both
    answers in every group and in Overall, zero when nobody gave it.
    """
    w = weight_col(weight)
    rows = (df.select(F.col(demo), w.alias("_w"), options.alias("_opts"))
              .filter(w.isNotNull() & F.col(demo).isNotNull() & F.col("_opts").isNotNull()))
    chose = F.array_contains("_opts", F.lit(item))
    agg = rows.cube(demo).agg(
        F.sum(F.when(chose, F.col("_w")).otherwise(0.0)).alias("_yes"),
        F.sum("_w").alias("base"),
        F.grouping(demo).alias("_overall"))
    both = agg.select(
        demo, (F.col("_overall") == 1).alias("is_overall"), "base",
        F.explode(F.array(
            F.struct(F.lit(yes).alias(answer_name), F.col("_yes").alias("count")),
            F.struct(F.lit(no).alias(answer_name), (F.col("base") - F.col("_yes")).alias("count")),
        )).alias("_a"))
    return both.select(demo, F.col("_a")[answer_name].alias(answer_name), "is_overall",
                       F.col("_a")["count"].alias("count"), "base",
                       share(F.col("_a")["count"], "base").alias("pct"))


# ---------------------------------------------------------------------------
# Batteries (several items sharing one answer scale)
# ---------------------------------------------------------------------------

def battery_long(df: DataFrame, items: Iterable[str], keep: Sequence[str] = (),
                 item_name: str = "item", answer_name: str = "answer") -> DataFrame:
    """Unpivot battery items to ``(keep..., item, answer)`` rows, NULLs kept.

    One scan serves every item; the answers are cast to string first so
    mixed item types unpivot cleanly.
    """
    items = list(items)
    cast = df.select(*keep, *[F.col(i).cast("string").alias(i) for i in items])
    return cast.unpivot(list(keep), items, item_name, answer_name)


def battery_freq(df: DataFrame, items: Iterable[str], weight: ColumnOrName | None = None,
                 item_name: str = "item", answer_name: str = "answer") -> DataFrame:
    """Weighted distribution of each battery item's answers.

    NULL answers are dropped per item, so each item has its own total:
    ``(item, answer, count, item_total, pct)``.
    """
    w = weight_col(weight)
    base = df.withColumn("_w", w).filter(F.col("_w").isNotNull())
    long = battery_long(base, items, keep=["_w"], item_name=item_name, answer_name=answer_name) \
        .filter(F.col(answer_name).isNotNull())
    agg = long.groupBy(item_name, answer_name).agg(F.sum("_w").alias("count"))
    agg = attach_total(agg, "count", [item_name], "item_total")
    return agg.select(item_name, answer_name, "count", "item_total",
                      share("count", "item_total").alias("pct"))


def crosstab_wide(cells: DataFrame, row: str, col: str, col_levels, row_levels=None,
                  decimals: int | None = None, with_count: bool = False,
                  overall_label: str = "Overall") -> DataFrame:
    """Display form of a cell table: ``(row_order, label, [count], <one column per level>)``.

    One row for Overall, then one per row value.  ``label`` is the row value
    (or ``overall_label``) followed by `` (N = base)``, the base rounded half
    to even with thousands separators.  Columns follow ``col_levels`` and hold
    the row shares; an absent cell is NULL and values outside the levels are
    not shown.  Rows are ordered by ``row_levels`` (unlisted values after,
    by label) or, without it, by base descending with ties by label; Overall
    always comes first.  ``decimals`` rounds the shares half to even to
    ``decimals + 2`` places (whole percents at 0); ``with_count`` adds the
    base as a ``count`` column.  The table is category-sized, so its ordering
    window is small.
    """
    from tallyho.functions.numbers import base_label
    from tallyho.operators.reshape import order_levels, unique_names
    names = unique_names(col_levels)
    value = F.col("pct") if decimals is None else F.bround("pct", decimals + 2)
    wide = cells.groupBy(row, "is_overall").agg(
        F.first("base").alias("base"),
        *[F.max(F.when(F.col(col) == lvl, value)).alias(n) for lvl, n in zip(col_levels, names)])
    label = F.when(F.col("is_overall"), F.lit(overall_label)).otherwise(F.col(row))
    keys = [F.col("is_overall").desc()]
    if row_levels is not None:
        keys.append(order_levels(row, row_levels).asc_nulls_last())
    else:
        keys.append(F.col("base").desc())
    keys.append(label.asc())
    out = wide.withColumn("row_order", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    extra = [F.bround("base", 0).alias("count")] if with_count else []
    return out.select("row_order", base_label(label, "base").alias("label"), *extra, *names)


def chart_series(cells: DataFrame, row: str, col: str, value: str = "col") -> DataFrame:
    """A crosstab cell table in long chart form ``(col, row, value)``.

    ``value`` is ``"col"`` (each cell over its column's total across rows),
    ``"row"`` (each cell over its row's total across columns) or
    ``"count"`` (the weighted count).  Overall rows are left out; totals are
    windows over the category-sized cell table.
    """
    c = cells.filter(~F.col("is_overall"))
    if value == "count":
        v = F.col("count")
    else:
        key = col if value == "col" else row
        v = share("count", F.sum("count").over(Window.partitionBy(key)))
    return c.select(col, row, v.alias("value"))
