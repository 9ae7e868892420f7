"""File intake: comment exports against Python's own CSV reader, workbooks
built by the test, and delimited files that must keep every value."""

from __future__ import annotations

import io
import zipfile

import pytest

from tallyho.plans import exports, intake
from tallyho.sources.writers import read_delimited, write_delimited, write_under_one_header

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet_xml: str) -> bytes:
    """A made-up workbook with one sheet, 'Summary'."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Summary" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
    return data.getvalue()


def test_comment_list_of_mixed_encodings(spark, scratch_dir):
    files = [("b.csv", 'Response ID,Text\r\n1,"a, ""b""\r\nc"\r\n\r\n2,\r\n3,NA\r\n'.encode()),
             ("a.csv", "Text,Question\r\n café ,Q30\r\n".encode("latin-1")),
             ("c.csv", b"\xef\xbb\xbfText\r\n" + "café\r\n".encode())]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{scratch_dir}/comment_files.parquet")
    rows = intake.load_comment_files(spark, scratch_dir, f"{scratch_dir}/list").orderBy("case").collect()
    assert [tuple(r) for r in rows] == [
        (1, "a.csv", 1, "Latin-1", " café "), (2, "b.csv", 1, "UTF-8", 'a, "b"\r\nc'), (3, "b.csv", 2, "UTF-8", ""),
        (4, "b.csv", 3, "UTF-8", "NA"), (5, "c.csv", 1, "UTF-8", "café")]


def test_refreshed_comment_list(spark, scratch_dir, tmp_path):
    # Comment exports made up for the test.
    def refresh():
        files = spark.read.format("binaryFile").load(str(tmp_path))
        changes = {r["path"][-5:]: r["change"] for r in intake.file_changes(files, scratch_dir).collect()}
        return changes, [(r["case"], r["path"][-5:], r["text"]) for r in intake.refresh_comments(files, scratch_dir).orderBy("case").collect()]

    (tmp_path / "a.csv").write_text("Text\none\ntwo\n")
    (tmp_path / "c.csv").write_text("Text\nthree\n")
    assert refresh() == ({"a.csv": "new", "c.csv": "new"}, [(1, "a.csv", "one"), (2, "a.csv", "two"), (3, "c.csv", "three")])
    (tmp_path / "b.csv").write_text("Text\nfour\n")
    (tmp_path / "a.csv").write_text("Text\nfive\n")
    then = [(1, "a.csv", "five"), (2, "b.csv", "four"), (3, "c.csv", "three")]
    assert refresh() == ({"a.csv": "changed", "b.csv": "new", "c.csv": "same"}, then)
    assert refresh() == ({"a.csv": "same", "b.csv": "same", "c.csv": "same"}, then)
    assert not (tmp_path / scratch_dir / "comments" / "version=3").exists()
    (tmp_path / "a.csv").unlink()
    assert refresh() == ({"a.csv": "vanished", "b.csv": "same", "c.csv": "same"}, [(1, "b.csv", "four"), (2, "c.csv", "three")])


def test_comment_file_without_the_column():
    with pytest.raises(ValueError, match="Text"):
        intake.comment_records(b"Question\r\nQ30\r\n")


def test_workbook_rows_and_unreadable_files(spark, scratch_dir):
    good = workbook('<row r="1"><c r="B1" t="inlineStr"><is><r><t>a </t></r><r><t>b</t></r></is></c><c r="C1" s="1"/></row>'
                    '<row r="3"><c r="A3"><v>23.0</v></c></row><row r="4"><c r="A4" s="1"/></row>')
    files = [("x/good.xlsx", good), ("x/cut.xlsx", good[:200]), ("x/note.txt", b"note")]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{scratch_dir}/workbook_files.parquet")
    rows = intake.read_workbooks(spark, scratch_dir, f"{scratch_dir}/bad").orderBy("row_no").collect()
    assert [tuple(r) for r in rows] == [("x/good.xlsx", "Summary", 1, [None, "a b"], 3),
                                        ("x/good.xlsx", "Summary", 2, [], 3), ("x/good.xlsx", "Summary", 3, ["23"], 3)]
    assert [r["path"] for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["x/cut.xlsx"]


def test_delimited_text_keeps_every_value(spark, scratch_dir):
    values = [None, "", " a ", '"', '""', 'a,"b"\nc', "a\r\nb", "a\rb", "\\", '\\"', "é", "#x", "NA", "\t", ","]
    df = spark.createDataFrame(list(enumerate(values)), "id long, text string")
    write_delimited(df, f"{scratch_dir}/t")
    back = read_delimited(spark, f"{scratch_dir}/t", schema=df.schema).orderBy("id").collect()
    assert [r["text"] for r in back] == values


def test_appended_rows_share_one_header(spark, scratch_dir):
    df = spark.createDataFrame([(1, ""), (2, "a")], "id long, code string")
    for _ in range(2):
        write_under_one_header(df, f"{scratch_dir}/rows")
    lines = [r["value"] for p in ("rows", "rows/_header") for r in spark.read.text(f"{scratch_dir}/{p}").collect()]
    assert sorted(lines) == sorted(['1,""', "2,a"] * 2 + ["id,code"])


def test_short_export_rows_keep_their_missing_cells(spark):
    grid = [("f", 1, ["Name", "Age", "City"]), ("f", 2, [None, None, None]), ("f", 3, ["Ann"]), ("f", 4, ["Bo", "3", "X"])]
    df = spark.createDataFrame(grid, "path string, row_no int, cells array<string>")
    rows = exports.merge_header_rows_long(df).orderBy("row_no", "position").collect()
    assert [(r["row_no"], r["column_name"], r["value"]) for r in rows] == [
        (3, "name", "Ann"), (3, "age", None), (3, "city", None), (4, "name", "Bo"), (4, "age", "3"), (4, "city", "X")]
