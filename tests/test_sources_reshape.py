"""File sources (listings, comment files, topic lists, workbooks) and the
reshaping helpers, on files and rows made up by the tests."""

from __future__ import annotations

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tallyho.operators import reshape
from tallyho.plans.exports import harvest_evaluations
from tallyho.sources import files, workbooks


def test_comment_files_in_two_encodings(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "comments")
    os.makedirs(folder)
    # Made-up comment exports: one UTF-8, one Latin-1, with quoted line breaks.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('Text,Other\n"Café au lait",1\nNA,2\n,3\n"two\nlines",4\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="latin-1") as f:
        f.write('Text\nRésumé\nplain\n')
    enc = {os.path.basename(r["path"]): r["encoding"] for r in files.file_encodings(spark, folder).collect()}
    assert enc == {"a.csv": "UTF-8", "b.csv": "ISO-8859-1"}
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["text"])
                 for r in files.read_comment_files(spark, folder).collect())
    assert got == [("a.csv", 1, "Café au lait"), ("a.csv", 2, "NA"), ("a.csv", 3, ""), ("a.csv", 4, "two\nlines"),
                   ("b.csv", 1, "Résumé"), ("b.csv", 2, "plain")]


def test_list_files(spark, scratch_dir):
    for name in ["Report - Ada Lovelace.xlsx", "notes.txt"]:
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(b"x" * 7)
    got = {r["name"]: r["size_bytes"] for r in files.list_files(spark, scratch_dir, "*.xlsx").collect()}
    assert got == {"Report - Ada Lovelace.xlsx": 7}


def test_topics_json_round_trip_and_shapes(spark, scratch_dir):
    topics = spark.createDataFrame([(" Food ", "Meals"), ("Parking", None)], "title string, description string")
    path = os.path.join(scratch_dir, "topics")
    files.write_topics_json(topics, path)
    back = [tuple(r) for r in files.read_topics_json(spark, path).orderBy("position").collect()]
    assert back == [(1, "Food", "Meals"), (2, "Parking", "")]
    titles = os.path.join(scratch_dir, "titles.json")
    with open(titles, "w") as f:
        f.write('["Food", " Transit "]')
    assert [tuple(r) for r in files.read_topics_json(spark, titles).orderBy("position").collect()] == \
        [(1, "Food", ""), (2, "Transit", "")]
    bad = os.path.join(scratch_dir, "bad.json")
    with open(bad, "w") as f:
        f.write('{"title": "Food"}')
    with pytest.raises(Exception, match="not a JSON array"):
        files.read_topics_json(spark, bad).collect()


def _xlsx(path, sheets, shared):
    """Write a minimal made-up workbook: sheets maps a name to its sheet XML rows."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + '<si><r><t>rich </t></r><r><t>text</t></r></si></sst>')
        for i, rows in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {ns}><sheetData>{rows}</sheetData></worksheet>")


def test_workbook_reader_cells_and_gaps(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    shared = ["Name", "Course"]
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>12.5</v></c></row>'
            '<row r="3"><c r="B3" t="inlineStr"><is><t>inline</t></is></c><c r="C3" t="b"><v>1</v></c>'
            '<c r="D3" t="s"><v>2</v></c></row>')
    _xlsx(os.path.join(folder, "one.xlsx"), {"Data": rows, "Other": '<row r="1"><c r="A1"><v>7</v></c></row>'}, shared)
    got = {(r["sheet"], r["row_no"]): r["cells"] for r in workbooks.read_sheets(spark, folder).collect()}
    assert got == {("Data", 1): ["Name", None, "12.5"], ("Data", 2): [],
                   ("Data", 3): [None, "inline", "TRUE", "rich text"], ("Other", 1): ["7"]}
    only = workbooks.read_sheets(spark, folder, sheets=["Other"]).collect()
    assert [(r["sheet"], r["cells"]) for r in only] == [("Other", ["7"])]


def test_evaluation_workbooks_harvested(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "evaluations")
    os.makedirs(folder)
    # Made-up evaluation workbooks: instructor in Summary!A3, comments from row 3.
    for k, person in enumerate(["Ada Lovelace", "Alan Turing"]):
        summary = '<row r="3"><c r="A3" t="inlineStr"><is><t>' + person + "</t></is></c></row>"
        comments = "".join(
            f'<row r="{r}"><c r="B{r}" t="inlineStr"><is><t>C{r}</t></is></c>'
            f'<c r="C{r}" t="inlineStr"><is><t>note {r}_x000D_</t></is></c></row>' for r in (3, 4))
        comments += '<row r="6"><c r="B6" t="inlineStr"><is><t>Total</t></is></c></row>'
        _xlsx(os.path.join(folder, f"eval{k}.xlsx"), {"Summary": summary, "Comments": comments}, [])
    grid = workbooks.read_sheets(spark, folder)
    got = sorted((os.path.basename(r["path"]), r["row_no"], r["person"], r["course"], r["comment"])
                 for r in harvest_evaluations(grid).collect())
    assert got == [("eval0.xlsx", 3, "Ada Lovelace", "C3", "note 3"), ("eval0.xlsx", 4, "Ada Lovelace", "C4", "note 4"),
                   ("eval1.xlsx", 3, "Alan Turing", "C3", "note 3"), ("eval1.xlsx", 4, "Alan Turing", "C4", "note 4")]


def test_unreadable_workbook(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip")
    with pytest.raises(Exception, match="unreadable workbook"):
        workbooks.read_sheets(spark, scratch_dir).collect()
    assert workbooks.read_sheets(spark, scratch_dir, skip_unreadable=True).count() == 0


def test_reshape_helpers(spark):
    df = spark.createDataFrame([("A", 1, 2.5, None), ("B", None, 3.0, "x")],
                               "key string, `2016` int, `2017` double, `2018` string")
    long = reshape.unpivot_range(df, "2016", "2018", "year", "value")
    assert long.count() == 6 and long.filter(F.col("value").isNull()).count() == 2
    wide = reshape.pivot_wide(long, ["key"], "year", "value", ["2016", "2018"])
    assert wide.columns == ["key", "2016", "2018"] and \
        {tuple(r) for r in wide.collect()} == {("A", "1", None), ("B", None, "x")}
    assert reshape.unique_names(["Yes", "yes", "No answer"]) == ["yes", "yes_2", "no_answer"]
    m = spark.createDataFrame([("Applications.2024",), (None,)], "metric string")
    assert [tuple(r) for r in reshape.split_column(m, "metric", ".", ["name", "year"]).collect()] == \
        [("Applications", "2024"), (None, None)]
    bad = spark.createDataFrame([("a.b.c",)], "metric string")
    with pytest.raises(Exception, match="expected 2 parts"):
        reshape.split_column(bad, "metric", ".", ["name", "year"]).collect()


def test_selection_ordering_and_stacking(spark):
    cols = "resp_id long, Q1 string, Q10_1 string, Q10_2 string, Q10_6_TEXT string, Q100 string"
    df = spark.createDataFrame([(1, "a", "b", "c", "d", "e")], cols)
    assert reshape.select_questions(df, prefix="Q10", keep=["resp_id"]).columns == ["resp_id", "Q10_1", "Q10_2"]
    levels = spark.createDataFrame([("Agree",), ("Other",), ("Strongly agree",)], "a string")
    order = [r["a"] for r in levels.orderBy(
        reshape.order_levels("a", ["Strongly agree", "Agree"]).asc_nulls_last()).collect()]
    assert order == ["Strongly agree", "Agree", "Other"]
    years = spark.createDataFrame([(y, y * 10) for y in [2016, 2017, 2018, 2019, 2020, 2020]], "y int, v int")
    assert sorted(r["y"] for r in reshape.latest_periods(years, "y", 2).collect()) == [2019, 2020, 2020]
    rows = spark.createDataFrame([(i, f"r{i}") for i in range(1, 40)], "row_no long, name string")
    picked = reshape.pick_rows(rows, "row_no", [30, 7, 6]).orderBy("request_order").collect()
    assert [r["name"] for r in picked] == ["r30", "r7", "r6"]
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 3.0)], "id int, b double")
    assert [tuple(r) for r in reshape.stack_tables(a, b).orderBy("id").collect()] == [(1, "x", None), (2, None, 3.0)]
    dup = spark.createDataFrame([(1, 5, "late"), (1, 2, "early"), (2, 9, "only")], "k int, t int, v string")
    firsts = {r["k"]: (r["t"], r["v"]) for r in reshape.first_row_per_key(dup, ["k"], ["t"]).collect()}
    assert firsts == {1: (2, "early"), 2: (9, "only")}


def test_evaluation_crawl_writes_one_file(spark, small_dir, scratch_dir):
    from tallyho.plans.exports import crawl_evaluation_workbooks
    out = os.path.join(scratch_dir, "crawl")
    rows = crawl_evaluation_workbooks(spark, small_dir, out_dir=out)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "path,row_no,person,course,comment"
    back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(out)
    assert back.count() == rows.count()


def test_delimited_round_trip(spark, scratch_dir):
    from tallyho.sources.writers import read_delimited, write_delimited
    rows = [(1, 'a, "quoted" text', "x"), (2, "two\nlines", None), (3, "tab\there", "")]
    df = spark.createDataFrame(rows, "id int, text string, other string")
    for sep in [",", "\t"]:
        out = os.path.join(scratch_dir, f"sep{ord(sep)}")
        write_delimited(df, out, sep=sep, single_file=True)
        back = read_delimited(spark, out, sep=sep)
        assert back.columns == ["id", "text", "other"]
        got = sorted((int(r["id"]), r["text"], r["other"]) for r in back.collect())
        assert got == rows
        typed = read_delimited(spark, out, sep=sep, infer_types=True)
        assert dict(typed.dtypes)["id"] == "int"
