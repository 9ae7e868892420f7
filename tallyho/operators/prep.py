"""Row filters, recodes and coding of categorical answers."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.columns import as_col, ColumnOrName
from tallyho.functions.text import is_blank


def not_in(c: ColumnOrName, values: Sequence) -> Column:
    """Negated membership that is never NULL.

    A NULL value passes unless ``None`` is among ``values``; plain SQL
    ``NOT IN`` would give NULL and silently drop it.
    """
    col = as_col(c)
    listed = [v for v in values if v is not None]
    null_listed = any(v is None for v in values)
    return ~F.coalesce(col.isin(listed), col.isNull() & F.lit(null_listed))


def recode(c: ColumnOrName, mapping: Mapping[str, str], new_first: bool = False) -> Column:
    """Map old values to new ones; unmatched values and NULL keep the original.

    With ``new_first`` the mapping is given as ``{new: old}``.  Small
    mappings become a map literal; larger ones belong in a lookup table
    joined with :func:`recode_by_table`.
    """
    pairs = {v: k for k, v in mapping.items()} if new_first else dict(mapping)
    lookup = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    col = as_col(c)
    return F.when(col.isNull(), col).otherwise(F.coalesce(F.try_element_at(lookup, col), col))


def recode_by_table(df: DataFrame, column: str, lookup: DataFrame, old: str = "old",
                    new: str = "new") -> DataFrame:
    """Recode ``column`` through a lookup table of any size (left join)."""
    m = lookup.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    out = df.join(m, df[column] == m["_old"], "left")
    return out.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Left join of ``df`` to a lookup table whose key has another name.

    Spark picks the join strategy: a small lookup (schools, routes) is
    broadcast by its measured size, a large one is shuffled.  Rows of
    ``df`` without a match keep NULL lookup columns.
    """
    cols = [c for c in (columns or lookup.columns) if c != right_key]
    lk = lookup.select(F.col(right_key).alias("_lookup_key"), *cols)
    return df.join(lk, df[left_key] == lk["_lookup_key"], "left").drop("_lookup_key")


def set_where(df: DataFrame, column: str, predicate: Column, value) -> DataFrame:
    """Overwrite ``column`` with ``value`` in the rows matching ``predicate``."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(predicate, v).otherwise(F.col(column)))


def auto_recode_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Give the sorted distinct captions of each column the codes 1..k.

    Blank captions count as missing.  Values are kept exactly (no trimming
    or case folding) and sorted by code point.  Output
    ``(column_name, value, code)``.  The window runs over the distinct
    values of one column, a category-sized set.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column_name", "value")
    values = long.filter(~is_blank("value")).distinct()
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("value"))
    return values.select("column_name", "value", code.cast("int").alias("code"))


def dummy_code(df: DataFrame, key: str, options: Column, option_name: str = "option",
               flag_name: str = "chosen", observed: DataFrame | None = None) -> DataFrame:
    """Long dummy coding: one ``(key, option, chosen)`` row per row and option.

    The option list is every option observed anywhere; it is gathered by a
    scalar subquery (a set of distinct answer labels, never data-sized) so
    each row expands locally with no join.  ``chosen`` is NULL when the cell
    is NULL, 1 when the option is among the row's options, else 0.

    ``observed`` are rows with the same options that are cheaper to read, such
    as those ``df`` is derived from.
    """
    rows = df.select(F.col(key), options.alias("_opts"))
    levels = (observed or df).select(F.explode(options).alias("_o")).agg(
        F.array_sort(F.collect_set("_o")).alias("_levels"))
    expanded = rows.withColumn("_levels", levels.scalar()) \
                   .select(key, "_opts", F.explode("_levels").alias(option_name))
    chosen = F.when(F.col("_opts").isNull(), F.lit(None).cast("int")) \
              .otherwise(F.array_contains("_opts", F.col(option_name)).cast("int"))
    return expanded.select(key, option_name, chosen.alias(flag_name))
