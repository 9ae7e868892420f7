"""Reshaping, column selection, ordering and stacking helpers.

Each helper is a plain DataFrame -> DataFrame (or Column) function built
from Spark's own operators.  Column lists are resolved on the driver from
``df.columns`` (schema metadata, never data); level lists and row requests
are small, caller-given lists.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import as_col, ColumnOrName


def select_questions(df: DataFrame, prefix: str | None = None, contains: str | None = None,
                     names: Sequence[str] | None = None, keep: Sequence[str] = (),
                     skip_text: bool = True) -> DataFrame:
    """Pick question columns by battery prefix, substring or explicit list.

    A prefix ``Q10`` matches ``Q10_1``, ``Q10_2``... in item order, but not
    ``Q100``, ``Q100_1`` or ``Q1``: an item is the prefix, an underscore and a
    number.  Free-text companions ending in ``_TEXT`` are skipped unless
    ``skip_text`` is off.  Matching ignores case.  ``keep`` columns come first, in the given order.
    """
    chosen: list[str] = []
    items: list[tuple[int, str]] = []
    for c in df.columns:
        if c in keep:
            continue
        u = c.upper()
        if skip_text and u.endswith("_TEXT"):
            continue
        if names is not None and c in names:
            chosen.append(c)
        elif prefix is not None and (item := re.fullmatch(re.escape(prefix.upper()) + r"_(\d+)(_TEXT)?", u)):
            items.append((int(item[1]), c))
        elif contains is not None and contains.upper() in u:
            chosen.append(c)
    if names is not None:
        chosen = [n for n in names if n in chosen]
    return df.select(*keep, *chosen, *[c for _, c in sorted(items)])


def unpivot_range(df: DataFrame, first: str, last: str, key: str = "key", value: str = "value",
                  ids: Sequence[str] | None = None) -> DataFrame:
    """Turn the run of columns ``first`` .. ``last`` into ``(key, value)`` rows.

    Values are cast to string first so mixed column types stack; NULL
    values are kept (the DataFrame ``unpivot`` keeps them, SQL ``UNPIVOT``
    would not).  ``ids`` default to every column outside the run.
    """
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    run = cols[i:j + 1]
    ids = list(ids) if ids is not None else [c for c in cols if c not in run]
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in run])
    return cast.unpivot(ids, run, key, value)


def pivot_wide(df: DataFrame, ids: Sequence[str], key: str, value: str,
               levels: Sequence[str]) -> DataFrame:
    """Spread ``key`` into one column per level; absent combinations are NULL.

    The levels are given, so Spark plans the pivot without a distinct pass
    and case variants of a level cannot collide; column names are made
    unique snake_case.
    """
    names = unique_names(levels)
    agg = df.groupBy(*ids).pivot(key, list(levels)).agg(F.first(value, ignorenulls=True))
    return agg.select(*ids, *[F.col(f"`{lvl}`").alias(n) for lvl, n in zip(levels, names)])


def unique_names(labels: Sequence[str]) -> list[str]:
    """snake_case names for labels, suffixed ``_2``, ``_3``... where two collide."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for label in labels:
        base = re.sub(r"[^0-9a-zA-Z]+", "_", str(label).lower()).strip("_") or "column"
        n = seen.get(base, 0) + 1
        seen[base] = n
        out.append(base if n == 1 else f"{base}_{n}")
    return out


def split_column(df: DataFrame, column: str, delimiter: str, names: Sequence[str]) -> DataFrame:
    """Split ``column`` on a literal ``delimiter`` into the named parts.

    A value with a different number of parts raises an error at run time,
    naming the value, rather than silently misaligning.  NULL stays NULL in
    every part.
    """
    parts = F.split(F.col(column), re.escape(delimiter))
    n = len(names)
    checked = F.when(F.col(column).isNull() | (F.size(parts) == n), parts).otherwise(
        F.raise_error(F.concat(F.lit(f"{column}: expected {n} parts separated by '{delimiter}', got "),
                               F.col(column))).cast("array<string>"))
    out = df.withColumn("_parts", checked)
    return out.select(*[c for c in df.columns if c != column],
                      *[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(names)])


def order_levels(c: ColumnOrName, levels: Sequence[str]) -> Column:
    """Sort key placing values in the given level order, unlisted values last."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), as_col(c))
    return F.nullif(pos, F.lit(0))


def latest_periods(df: DataFrame, period: str, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows of the ``n`` latest periods found in the data (per ``by`` group).

    The distinct periods are a tiny table; ranking them and joining back
    keeps every row of the chosen periods.
    """
    by = list(by)
    periods = df.select(*by, period).distinct()
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col(period).desc()))
    chosen = periods.withColumn("_r", rank).filter(F.col("_r") <= n).drop("_r")
    return df.join(chosen, by + [period], "left_semi")


def pick_rows(df: DataFrame, row_col: str, wanted: Sequence[int], order_name: str = "request_order") -> DataFrame:
    """The rows whose ``row_col`` is in ``wanted``, with their position in the
    request (repeats in the request give repeated rows)."""
    spark = df.sparkSession
    req = spark.createDataFrame([(int(r), i + 1) for i, r in enumerate(wanted)],
                                f"`{row_col}` long, `{order_name}` int")
    return df.join(req, row_col, "inner")


def stack_tables(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name; columns missing from one side are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the first by ``order`` (a repeatable choice).

    A ``min_by`` aggregate keyed by ``keys``: partial aggregation keeps one
    candidate per key per task, so a key with millions of rows costs one
    row of state, not a sort of its group.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
