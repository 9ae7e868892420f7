"""Spreadsheet and file-listing jobs.

``sheet_cells`` holds raw grids: one row per sheet row with its cells as an
array (column A first, empty cells NULL).  Jobs here turn export layouts into
tidy long tables, harvest thousands of same-layout workbooks at once, and
build mail-merge and routing tables from a file listing.

Per-file logic (header rows, stop rows, the year columns of a file) and
fill-down are windows partitioned by file, so work spreads over files and
one file's rows are the most a task ever holds.  A worksheet holds at most
1,048,576 rows (the workbook format's own limit), so even a file carrying a
large share of all rows is a bounded task.  Survey-vendor CSV exports have
no such limit; their header rows are joined back on ``path`` instead, a
join whose skewed partitions Spark's adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import file_name, first_word, report_full_name, snake_name, strip_spreadsheet_cr
from tallyho.functions.numbers import whole_number
from tallyho.operators.windows import fill_down
from tallyho.session import materialize, new_work_dir
from tallyho.sources.tables import read_table
from tallyho.sources.writers import replace_table, write_delimited


def cell(i: int) -> F.Column:
    """Cell ``i`` (1-based, column A = 1) of the row's ``cells``; NULL past the end."""
    return F.get(F.col("cells"), i - 1)


def _grids(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells").filter(F.col("path").contains(f"/{folder}/"))


# ---------------------------------------------------------------------------
# Evaluation workbooks
# ---------------------------------------------------------------------------

def harvest_evaluations(grids: DataFrame) -> DataFrame:
    """Instructor, course and comment rows of same-layout evaluation workbooks.

    ``person`` is Summary!A3.  On sheet ``Comments`` rows are read from row 3
    down to (not including) the first row whose column B is empty.  Both
    the person and the stop row are windows over the file's rows, so the
    grids are scanned once and shuffled once by file; a file is one
    workbook, the most any task holds.
    """
    per_file = Window.partitionBy("path")
    is_comment = (F.col("sheet") == "Comments") & (F.col("row_no") >= 3)
    empty_b = cell(2).isNull() | (cell(2) == "")
    g = grids.filter(is_comment | ((F.col("sheet") == "Summary") & (F.col("row_no") == 3))).select(
        "path", "sheet", "row_no", "cells",
        F.min_by(cell(1), F.when(F.col("sheet") == "Summary", F.col("row_no"))).over(per_file).alias("person"),
        F.min(F.when(is_comment & empty_b, F.col("row_no"))).over(per_file).alias("_stop"))
    kept = g.filter(is_comment & (F.col("_stop").isNull() | (F.col("row_no") < F.col("_stop"))))
    return kept.select("path", "row_no", "person", cell(2).alias("course"),
                       strip_spreadsheet_cr(cell(3)).alias("comment"))


def crawl_evaluation_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harvest every evaluation workbook into one table and write it as one
    delimited file with a header (the harvest itself runs in parallel)."""
    from tallyho.session import new_work_dir
    rows = materialize(harvest_evaluations(_grids(spark, data_dir, "evaluations")))
    write_delimited(rows, out_dir or new_work_dir(spark, "evaluation-comments"), single_file=True)
    return rows


CRAWL_EVALUATION_WORKBOOKS_SQL = """
with g as (select * from sheet_cells where contains(path, '/evaluations/')),
p as (select path, cells[1] as person from g where sheet = 'Summary' and row_no = 3),
c as (select path, row_no, cells[2] as course, cells[3] as comment from g where sheet = 'Comments' and row_no >= 3),
s as (select path, min(row_no) as stop from c where course is null or course = '' group by 1)
select c.path, c.row_no, p.person, c.course, replace(c.comment, '_x000D_', '') as comment
from c left join s using (path) left join p using (path)
where s.stop is null or c.row_no < s.stop
"""


# ---------------------------------------------------------------------------
# Cube exports
# ---------------------------------------------------------------------------

CUBE_KEYS = ["college_name", "mcu", "program_title", "term", "choice", "catchment"]


def tidy_cube(grids: DataFrame, keys=CUBE_KEYS, header_label: str = "College Name",
              last_years: int = 4) -> DataFrame:
    """Cube export grids to ``(path, row_no, keys..., year, value)``.

    The header row is the row whose first cell is ``header_label``; data are
    the rows below it except each file's final (total) row.  Keys shown only
    when they change are filled down within the file; the ``last_years``
    largest four-digit year columns of each file are kept; values lose
    their grouping commas; empty and zero values are dropped.

    Every per-file quantity (header row, last row, header cells, year
    columns) is a window over the file's rows, so the grid is scanned once
    and shuffled once by file.
    """
    per_file = Window.partitionBy("path")
    is_header = cell(1) == header_label
    g = grids.select(
        "path", "row_no", "cells",
        F.min(F.when(is_header, F.col("row_no"))).over(per_file).alias("_header_row"),
        F.max("row_no").over(per_file).alias("_last_row"),
        F.min_by(F.col("cells"), F.when(is_header, F.col("row_no"))).over(per_file).alias("_header"))
    data = g.filter((F.col("row_no") > F.col("_header_row")) & (F.col("row_no") < F.col("_last_row")))
    # (year, position) of the header's four-digit cells, latest years first.
    years = F.filter(F.transform("_header", lambda h, i: F.struct(h.alias("year"), i.alias("pos"))),
                     lambda p: p["year"].rlike(r"^\d{4}$"))
    data = data.select("path", "row_no", "cells",
                       F.slice(F.sort_array(years, asc=False), 1, last_years).alias("_years"),
                       *[cell(i + 1).alias(k) for i, k in enumerate(keys)])
    data = fill_down(data, keys, ["path"], "row_no")
    out = data.select("path", "row_no", *keys, "cells", F.explode("_years").alias("_y"))
    value = whole_number(F.get(F.col("cells"), F.col("_y.pos")))
    out = out.select("path", "row_no", *keys, F.col("_y.year").alias("year"), value.alias("value"))
    return out.filter(F.col("value").isNotNull() & (F.col("value") != 0))


def tidy_cube_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program-choice cube exports in long form."""
    return tidy_cube(_grids(spark, data_dir, "cubes"))


TIDY_CUBE_EXPORT_SQL = """
with g as (select * from sheet_cells where contains(path, '/cubes/')),
h as (select path, min(row_no) as hr from g where cells[1] = 'College Name' group by 1),
l as (select path, max(row_no) as lr from g group by 1),
d as (select g.path, g.row_no, g.cells,
        last_value(cells[1] ignore nulls) over w as college_name, last_value(cells[2] ignore nulls) over w as mcu,
        last_value(cells[3] ignore nulls) over w as program_title, last_value(cells[4] ignore nulls) over w as term,
        last_value(cells[5] ignore nulls) over w as choice, last_value(cells[6] ignore nulls) over w as catchment
      from g join h using (path) join l using (path) where g.row_no > h.hr and g.row_no < l.lr
      window w as (partition by g.path order by g.row_no rows between unbounded preceding and current row)),
hc as (select g.path, unnest(range(1, len(g.cells) + 1)) as pos, unnest(g.cells) as year
       from g join h on g.path = h.path and g.row_no = h.hr),
y as (select path, pos, year from (select *, row_number() over (partition by path order by year desc) as r
      from hc where regexp_matches(year, '^\\d{4}$')) where r <= 4),
v as (select d.path, d.row_no, d.college_name, d.mcu, d.program_title, d.term, d.choice, d.catchment,
             unnest(range(1, len(d.cells) + 1)) as pos, unnest(d.cells) as c from d)
select v.path, v.row_no, college_name, mcu, program_title, term, choice, catchment, y.year,
       try_cast(replace(v.c, ',', '') as bigint) as value
from v join y using (path, pos)
where try_cast(replace(v.c, ',', '') as bigint) is not null and try_cast(replace(v.c, ',', '') as bigint) <> 0
"""


# ---------------------------------------------------------------------------
# Two-level-header metric reports
# ---------------------------------------------------------------------------

REPORT_KEYS = ["college", "program_code", "program_title", "campus"]


def tidy_report_grids(grids: DataFrame, keys=REPORT_KEYS, drop_rows=(1, 3), drop_tail: int = 2,
                       drop_cells=(5, 6)) -> DataFrame:
    """Two-level-header report grids to ``(path, row_no, keys..., metric, year, value)``.

    After dropping the given rows, the trailing footer rows and the spacer
    cells, the first remaining row holds metrics (merged cells: a NULL takes
    the nearest metric to its left), the second holds years, the third the
    key names, and data follow.  Keys fill down; NULL values are dropped,
    zeros are kept.

    The header rows reach each data row through windows over its file, so
    the grid is scanned once and shuffled once by file.
    """
    per_file = Window.partitionBy("path")
    last = grids.withColumn("_last", F.max("row_no").over(per_file))
    rows = last.filter(~F.col("row_no").isin(list(drop_rows)) & (F.col("row_no") <= F.col("_last") - drop_tail))
    keep = F.filter(F.col("cells"), lambda c, i: ~(i + 1).isin(list(drop_cells)))
    rows = rows.select("path", "row_no", keep.alias("cells"))
    # Rank the remaining rows of each file: the first three are headers.
    ranked = rows.withColumn("_n", F.row_number().over(Window.partitionBy("path").orderBy("row_no")))
    ranked = ranked.select(
        "path", "row_no", "cells", "_n",
        F.min_by(F.col("cells"), F.when(F.col("_n") == 1, F.col("_n"))).over(per_file).alias("_metric_row"),
        F.min_by(F.col("cells"), F.when(F.col("_n") == 2, F.col("_n"))).over(per_file).alias("_year_row"))
    metrics = F.transform("_metric_row", lambda c, i: F.try_element_at(
        F.filter(F.slice(F.col("_metric_row"), 1, i + 1), lambda x: x.isNotNull()), F.lit(-1)))
    heads = F.filter(
        F.transform(F.arrays_zip(metrics.alias("metric"), F.col("_year_row").alias("year")),
                    lambda h, i: F.struct(h["metric"].alias("metric"), h["year"].alias("year"), i.alias("pos"))),
        lambda h: h["year"].isNotNull() & (h["pos"] >= len(keys)))
    data = ranked.filter(F.col("_n") > 3).select(
        "path", "row_no", "cells", heads.alias("_heads"), *[cell(i + 1).alias(k) for i, k in enumerate(keys)])
    data = fill_down(data, keys, ["path"], "row_no")
    out = data.select("path", "row_no", *keys, "cells", F.explode("_heads").alias("_h"))
    raw = F.get(F.col("cells"), F.col("_h.pos"))
    value = whole_number(raw)
    return out.filter(raw.isNotNull()).select(
        "path", "row_no", *keys, F.col("_h.metric").alias("metric"), F.col("_h.year").alias("year"),
        value.alias("value"))


def tidy_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application-summary reports in long form by metric and year."""
    return tidy_report_grids(_grids(spark, data_dir, "reports"))


TIDY_METRIC_REPORT_SQL = """
with g as (select * from sheet_cells where contains(path, '/reports/')),
l as (select path, max(row_no) as lr from g group by 1),
r as (select g.path, g.row_no, list_filter(g.cells, lambda c, i: i not in (5, 6)) as cells,
             row_number() over (partition by g.path order by g.row_no) as n
      from g join l using (path) where g.row_no not in (1, 3) and g.row_no <= l.lr - 2),
m as (select path, unnest(range(1, len(cells) + 1)) as pos, unnest(cells) as m0 from r where n = 1),
mf as (select path, pos, last_value(m0 ignore nulls) over (partition by path order by pos
       rows between unbounded preceding and current row) as metric from m),
y as (select path, unnest(range(1, len(cells) + 1)) as pos, unnest(cells) as year from r where n = 2),
cols as (select path, pos, metric, year from mf join y using (path, pos) where year is not null and pos > 4),
d as (select path, row_no, cells,
        last_value(cells[1] ignore nulls) over w as college, last_value(cells[2] ignore nulls) over w as program_code,
        last_value(cells[3] ignore nulls) over w as program_title, last_value(cells[4] ignore nulls) over w as campus
      from r where n > 3
      window w as (partition by path order by row_no rows between unbounded preceding and current row)),
v as (select path, row_no, college, program_code, program_title, campus,
             unnest(range(1, len(cells) + 1)) as pos, unnest(cells) as c from d)
select v.path, v.row_no, college, program_code, program_title, campus, metric, year,
       try_cast(replace(c, ',', '') as bigint) as value
from v join cols using (path, pos) where c is not null
"""


# ---------------------------------------------------------------------------
# Survey-vendor exports with two header rows
# ---------------------------------------------------------------------------

# Sub-header texts that mean "use the question row above instead".
PLACEHOLDER_HEADERS = ["Response", "Open-Ended Response"]


def export_columns(grids: DataFrame) -> DataFrame:
    """``(path, position, column_name, question, sub_header)`` of each export.

    The name comes from the sub-header row unless it is NULL or a
    placeholder, else from the question row; names are snake_case and a
    repeated name gets ``_2``, ``_3`` in column order.
    """
    q = grids.filter(F.col("row_no") == 1).select("path", F.posexplode("cells").alias("_i", "question"))
    s = grids.filter(F.col("row_no") == 2).select("path", F.posexplode("cells").alias("_i", "sub_header"))
    h = q.join(s, ["path", "_i"], "full_outer")
    raw = F.when(F.col("sub_header").isNull() | F.col("sub_header").isin(PLACEHOLDER_HEADERS),
                 F.col("question")).otherwise(F.col("sub_header"))
    h = h.withColumn("_name", snake_name(raw))
    n = F.row_number().over(Window.partitionBy("path", "_name").orderBy("_i"))
    h = h.withColumn("column_name", F.when(n == 1, F.col("_name"))
                     .otherwise(F.concat(F.col("_name"), F.lit("_"), n.cast("string"))))
    return h.select("path", (F.col("_i") + 1).cast("int").alias("position"), "column_name",
                    F.replace(F.col("question"), F.lit("\n"), F.lit(" ")).alias("question"), "sub_header")


def merge_header_rows_long(grids: DataFrame) -> DataFrame:
    """Answers of each export under their merged header names:
    ``(path, row_no, position, column_name, value)`` for rows 3 and up.

    A row that ends before the header does has NULL in the columns after it.
    """
    cols = export_columns(grids).select("path", "position", "column_name")
    widths = cols.groupBy("path").agg(F.max("position").alias("_width"))
    nothing = F.lit(None).cast("string")
    cells = F.coalesce("cells", F.array().cast("array<string>"))
    missing = F.greatest(F.coalesce("_width", F.lit(0)) - F.size(cells), F.lit(0))
    data = grids.filter(F.col("row_no") >= 3).join(widths, "path", "left").select(
        "path", "row_no", F.posexplode(F.concat(cells, F.array_repeat(nothing, missing))).alias("_i", "value"))
    data = data.withColumn("position", (F.col("_i") + 1).cast("int"))
    return data.join(cols, ["path", "position"], "left") \
        .select("path", "row_no", "position", "column_name", "value")


def merge_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-vendor export answers under names merged from two header rows."""
    return merge_header_rows_long(_grids(spark, data_dir, "exports"))


_EXPORT_NAMES_SQL = """
g as (select * from sheet_cells where contains(path, '/exports/')),
q as (select path, unnest(range(1, len(cells) + 1)) as position, unnest(cells) as question from g where row_no = 1),
s as (select path, unnest(range(1, len(cells) + 1)) as position, unnest(cells) as sub_header from g where row_no = 2),
h as (select path, position, question, sub_header,
        regexp_replace(regexp_replace(lower(case when sub_header is null or sub_header in ('Response', 'Open-Ended Response')
          then question else sub_header end), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') as nm
      from q full join s using (path, position)),
names as (select path, position, question, sub_header,
            case when row_number() over (partition by path, nm order by position) = 1 then nm
                 else nm || '_' || row_number() over (partition by path, nm order by position) end as column_name from h)
"""

MERGE_HEADER_ROWS_SQL = f"""
with {_EXPORT_NAMES_SQL},
w as (select path, max(position) as width from names group by 1),
p as (select path, row_no, cells, unnest(range(1, greatest(len(cells), width) + 1)) as position
      from g join w using (path) where row_no >= 3),
d as (select path, row_no, position, cells[position] as value from p)
select d.path, d.row_no, cast(d.position as integer) as position, n.column_name, d.value
from d left join names n using (path, position)
"""


def export_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codebook of survey-vendor exports: column names with question wording."""
    return export_columns(_grids(spark, data_dir, "exports"))


EXPORT_CODEBOOK_SQL = f"""
with {_EXPORT_NAMES_SQL}
select path, cast(position as integer) as position, column_name, replace(question, chr(10), ' ') as question, sub_header
from names
"""


# ---------------------------------------------------------------------------
# File listings
# ---------------------------------------------------------------------------

def mail_merge_rows(files: DataFrame) -> DataFrame:
    """One draft-mail row per personal report file; nothing is sent."""
    full = report_full_name("path")
    rows = files.select("path", full.alias("full_name")).filter(F.col("full_name").isNotNull())
    first = first_word("full_name")
    return rows.select("path", "full_name", first.alias("first_name"),
                       F.lit("Your report").alias("subject"),
                       F.concat(F.lit("Hello "), first, F.lit(",")).alias("body"),
                       F.col("path").alias("attachment"))


def mail_merge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft-mail table for the report files."""
    return mail_merge_rows(read_table(spark, data_dir, "report_files"))


MAIL_MERGE_TABLE_SQL = """
with f as (select path, regexp_extract(path, '[^/]*$') as fname from report_files),
m as (select path, regexp_extract(fname, '^Report - (.+)\\.xlsx$', 1) as full_name from f
      where regexp_matches(fname, '^Report - (.+)\\.xlsx$'))
select path, full_name, split_part(full_name, ' ', 1) as first_name, 'Your report' as subject,
       'Hello ' || split_part(full_name, ' ', 1) || ',' as body, path as attachment from m
"""


def route_files(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Destination folder of each file from the school routing table."""
    r = routes.select(F.col("school").alias("_school"), "folder")
    out = files.join(r, files["school"] == r["_school"], "left")
    dest = F.when(F.col("folder").isNotNull(), F.concat(F.col("folder"), file_name("path")))
    return out.select("path", "school", "folder", dest.alias("destination"),
                      F.col("folder").isNotNull().alias("routed"))


def route_report_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every report file and write the files without a route as a list."""
    from tallyho.session import new_work_dir
    routed = route_files(read_table(spark, data_dir, "report_files"), read_table(spark, data_dir, "routes"))
    replace_table(routed.filter(~F.col("routed")).select("path", "school"),
                  out_dir or new_work_dir(spark, "unrouted-files"))
    return routed


ROUTE_REPORT_FILES_SQL = """
select f.path, f.school, r.folder, r.folder || regexp_extract(f.path, '[^/]*$') as destination,
       r.folder is not null as routed
from report_files f left join routes r on f.school = r.school
"""


def wide_export(grids: DataFrame) -> DataFrame:
    """All exports in one table: ``path``, ``row_no`` and a column for every name
    that their header rows give.

    The names are found in a first pass over the header rows; then each row picks
    its cells by name, so files may order their columns differently.  What a file
    or a short row lacks is NULL.
    """
    columns = materialize(export_columns(grids).select("path", "position", "column_name").filter("column_name is not null"))
    names = sorted(r[0] for r in columns.select("column_name").distinct().collect())
    by_file = columns.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("at"))
    rows = grids.filter(F.col("row_no") >= 3).join(by_file, "path", "left")
    return rows.select("path", "row_no", *(F.get("cells", F.col("at")[name] - 1).alias(name) for name in names))


STACKED_COLUMNS = ["respondent_id", "start_date", "your_age", "other_please_specify", "library", "food_services", "parking", "comments", "program_of_study"]


def stack_survey_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The answers of all survey-vendor exports in one wide table.

    ``out_dir`` gets every column found; the returned table has the usual ones,
    NULL throughout if no file brings them.
    """
    path = out_dir or new_work_dir(spark, "stacked-exports")
    replace_table(wide_export(_grids(spark, data_dir, "exports")), path)
    found = spark.read.parquet(path)
    return found.select("path", "row_no", *(F.col(c) if c in found.columns else F.lit(None).cast("string").alias(c) for c in STACKED_COLUMNS))


STACK_SURVEY_EXPORTS_SQL = f"""
select path, row_no, {", ".join(f"max(value) filter (where column_name = '{c}') as {c}" for c in STACKED_COLUMNS)}
from ({MERGE_HEADER_ROWS_SQL}) group by 1, 2
"""
