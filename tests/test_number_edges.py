"""Edges of significance tests, labels, bins, cells and code checks."""

from __future__ import annotations

from tallyho.functions.numbers import percent_label, whole_number
from tallyho.operators.stats import cell_flags, chi_square_test, histogram_by_group


def test_a_zero_row_total_skips_the_table(spark):
    cells = spark.createDataFrame([("a", "x", 0.0), ("a", "y", 0.0), ("b", "x", 3.0), ("b", "y", 4.0)], "r string, c string, count double")
    assert chi_square_test(cells, [], "r", "c").first()["skipped"]
    assert {r["flag"] for r in cell_flags(cells, [], "r", "c").collect()} == {9}


def test_percent_labels_round_the_exact_share(spark):
    shares = spark.createDataFrame([(57 / 200,), (0.125,), (0.284,)], "s double")
    assert [r[0] for r in shares.select(percent_label("s")).collect()] == ["29%", "13%", "28%"]


def test_whole_numbers_in_cells(spark):
    cells = spark.createDataFrame([("1,000",), ("12.0",), ("1.2E3",), ("n/a",), (None,)], "c string")
    assert [r[0] for r in cells.select(whole_number("c")).collect()] == [1000, 12, 1200, None, None]


def test_a_value_on_an_edge_opens_its_bin(spark):
    rows = spark.createDataFrame([("g", 0.3), ("g", 2.3)], "g string, v double")
    assert sorted(r["bin"] for r in histogram_by_group(rows, "v", "g").collect()) == [0, 2]
