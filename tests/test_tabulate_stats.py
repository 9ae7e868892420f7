"""Crosstabs, significance and histograms on hand-worked cases, and the
significance jobs against a brute-force NumPy computation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.functions import split_options
from tallyho.operators import stats
from tallyho.operators.tabulate import crosstab_cells, item_crosstab, multi_freq
from tallyho.plans import survey
from tallyho.sources.tables import submissions


def _cells(df, row, col):
    return {(r[row], r[col], r["is_overall"]): (r["count"], r["base"]) for r in df.collect()}


def test_multi_select_example(spark):
    rows = [("F", "A,B,C,D"), ("F", "B,D"), ("F", "D"), ("F", "A,D"),
            ("M", "A,C"), ("M", "A,B"), ("M", "A"), ("M", "A,D"), ("M", "A,B,D")]
    df = spark.createDataFrame(rows, "gender string, ms string")
    out = crosstab_cells(df, "gender", "ms", col_options=split_options("ms"), col_name="option")
    got = _cells(out, "gender", "option")
    expected = {None: (9, [7, 4, 2, 6]), "F": (4, [2, 2, 1, 4]), "M": (5, [5, 2, 1, 2])}
    for g, (base, counts) in expected.items():
        for opt, n in zip("ABCD", counts):
            assert got[(g, opt, g is None)] == (n, base)
    assert len(got) == 12
    share = {r["option"]: r["pct"] for r in multi_freq(df, split_options("ms")).collect()}
    assert share == pytest.approx({"A": 7 / 9, "B": 4 / 9, "C": 2 / 9, "D": 6 / 9})
    yes_no = {(r["gender"], r["answer"]): r["count"]
              for r in item_crosstab(df, split_options("ms"), "A", "gender").collect()}
    assert yes_no == {(None, "Yes"): 7, (None, "No"): 2, ("F", "Yes"): 2, ("F", "No"): 2,
                      ("M", "Yes"): 5, ("M", "No"): 0}


def test_weights_and_two_multi_response_variables(spark):
    rows = [(1, "X,Y", "A,B", 1.5), (2, "X", "A", 1.0), (3, "Y", "B,B", 2.0),
            (4, "X", None, 4.0), (5, "Y", "A", None), (6, "X", "", 8.0)]
    df = spark.createDataFrame(rows, "id int, r string, c string, w double")
    out = crosstab_cells(df, "r", "c", weight="w", row_options=split_options("r"),
                         col_options=split_options("c"))
    got = _cells(out, "r", "c")
    assert got == {("X", "A", False): (2.5, 2.5), ("X", "B", False): (1.5, 2.5),
                   ("Y", "A", False): (1.5, 3.5), ("Y", "B", False): (3.5, 3.5),
                   (None, "A", True): (2.5, 4.5), (None, "B", True): (3.5, 4.5)}


CHI_CASES = [
    ([[30, 10], [15, 25]], 9.955556, 1, 0.001604, [1, -1]),
    ([[30, 20, 10], [18, 22, 20]], 6.428571, 2, 0.040184, [1, 0, -1]),
    ([[20, 5, None], [5, 20, 6]], 23.628387, 2, 0.000007, [1, -1, 0]),
]


@pytest.mark.parametrize("table,chi2,df,p,flags", CHI_CASES)
def test_chi_square_cases(spark, table, chi2, df, p, flags):
    rows = [(f"r{i}", f"c{j}", float(v)) for i, r in enumerate(table) for j, v in enumerate(r) if v is not None]
    cells = spark.createDataFrame(rows, "r string, c string, count double")
    t = stats.chi_square_test(cells, [], "r", "c").first()
    assert t["chi2"] == pytest.approx(chi2, abs=1e-6)
    assert t["df"] == df
    assert t["p_value"] == pytest.approx(p, abs=5e-7)
    f = {r["c"]: r["flag"] for r in stats.cell_flags(cells, [], "r", "c").filter("r = 'r0'").collect()}
    assert [f[f"c{j}"] for j in range(len(table[0]))] == flags


def test_single_row_table_is_skipped(spark):
    cells = spark.createDataFrame([("r0", "a", 3.0), ("r0", "b", 4.0)], "r string, c string, count double")
    t = stats.chi_square_test(cells, [], "r", "c").first()
    assert t["skipped"] and t["chi2"] is None and t["p_value"] is None


def _chi2_sf(x: float, k: int) -> float:
    """Chi-square upper tail by its closed forms (even and odd degrees)."""
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= (x / 2) / i
            total += term
        return math.exp(-x / 2) * total
    total = math.erfc(math.sqrt(x / 2))
    term = math.sqrt(x / 2) * math.exp(-x / 2) / math.sqrt(math.pi) * 2
    for i in range(1, (k + 1) // 2):
        total += term
        term *= x / (2 * i + 1)
    return total


def _brute_tables(cells_rows):
    """Per survey: grid, statistics and flags from a crosstab cell list."""
    by_survey = {}
    for r in cells_rows:
        if not r["is_overall"]:
            by_survey.setdefault(r["survey_code"], {})[(r["campus"], r["q1"])] = r["count"]
    out = {}
    for s, cells in by_survey.items():
        rows = sorted({k[0] for k in cells})
        cols = sorted({k[1] for k in cells})
        o = np.array([[cells.get((a, b), 0.0) for b in cols] for a in rows])
        rt, ct, n = o.sum(1), o.sum(0), o.sum()
        e = np.outer(rt, ct) / n
        skipped = len(rows) < 2 or len(cols) < 2 or rt.min() <= 0
        if skipped:
            out[s] = (None, None, None, {}, True)
            continue
        y = min(0.5, np.abs(o - e).min()) if o.shape == (2, 2) else 0.0
        chi2 = float((((np.abs(o - e) - y) ** 2) / e).sum())
        dof = (len(rows) - 1) * (len(cols) - 1)
        p = _chi2_sf(chi2, dof)
        z = (o - e) / np.sqrt(e * (1 - rt[:, None] / n) * (1 - ct[None, :] / n))
        flags = {}
        for i, a in enumerate(rows):
            for j, b in enumerate(cols):
                if p > 0.05:
                    f = 9
                elif e[i, j] < 5:
                    f = 0
                else:
                    f = 1 if z[i, j] >= 2 else (-1 if z[i, j] <= -2 else 0)
                flags[(a, b)] = (o[i, j], e[i, j], z[i, j], f)
        out[s] = (chi2, dof, p, flags, False)
    return out


@pytest.mark.parametrize("where", ["small", "odd"])
def test_significance_jobs_match_brute_force(spark, small_dir, odd_dir, where):
    data_dir = small_dir if where == "small" else odd_dir
    brute = _brute_tables(survey.crosstab_grouped(spark, data_dir).collect())
    tests = {r["survey_code"]: r for r in survey.chi_square(spark, data_dir).collect()}
    assert set(tests) == set(brute)
    for s, (chi2, dof, p, flags, skipped) in brute.items():
        t = tests[s]
        assert t["skipped"] == skipped
        if skipped:
            continue
        assert t["chi2"] == pytest.approx(chi2, rel=1e-9)
        assert t["df"] == dof
        assert t["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-12)
    cells = survey.cell_significance(spark, data_dir).collect()
    assert len(cells) == sum(len(b[3]) for b in brute.values() if not b[4]) + \
        sum(1 for r in cells if brute[r["survey_code"]][4])
    for r in cells:
        chi2, dof, p, flags, skipped = brute[r["survey_code"]]
        if skipped:
            assert r["flag"] == 9
            continue
        o, e, z, f = flags[(r["campus"], r["q1"])]
        assert r["observed"] == pytest.approx(o) and r["expected"] == pytest.approx(e)
        assert r["z"] == pytest.approx(z) and r["flag"] == f


def test_crosstab_report_flags_pooled_table(spark, small_dir):
    rows = survey.crosstab(spark, small_dir).withColumn("survey_code", F.lit("all")).collect()
    brute = _brute_tables(rows)["all"]
    for r in survey.crosstab_report(spark, small_dir).collect():
        if r["is_overall"]:
            assert r["flag"] == 10
        else:
            assert r["flag"] == brute[3][(r["campus"], r["q1"])][3]
        assert r["pct_rounded"] == pytest.approx(round(r["pct"], 2), abs=0.0051)


def test_banner_crosstabs_match_per_demographic_crosstabs(spark, small_dir):
    banner = survey.banner_crosstabs(spark, small_dir)
    for demo in survey.BANNER_DEMOGRAPHICS:
        part = {(r["value"], r["q1"], r["is_overall"]): (r["count"], r["base"], r["flag"])
                for r in banner.filter(F.col("demo") == demo).collect()}
        ref = crosstab_cells(submissions(spark, small_dir), demo, "q1", weight="weight")
        ref_rows = ref.collect()
        assert len(part) == len(ref_rows)
        brute = _brute_tables([dict(r.asDict(), campus=r[demo], survey_code="x") for r in ref_rows])["x"]
        for r in ref_rows:
            count, base, flag = part[(r[demo], r["q1"], r["is_overall"])]
            assert count == pytest.approx(r["count"]) and base == pytest.approx(r["base"])
            if r["is_overall"]:
                assert flag == 10
            elif not brute[4]:
                assert flag == brute[3][(r[demo], r["q1"])][3]


def test_histogram_breaks_case(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 1.5, 2.0, 5.0]], "x double")
    rows = stats.histogram_breaks(df, "x", 0.0, 2.0, 1.0).orderBy("bin").collect()
    assert [(r["bin"], r["count"]) for r in rows] == [(1, 2), (2, 2)]
    assert [r["share"] for r in rows] == [0.5, 0.5]


def test_histogram_discrete_has_empty_bins(spark):
    df = spark.createDataFrame([(v,) for v in [2, 2, 5, None]], "x int")
    rows = stats.histogram_discrete(df, "x").orderBy("bin").collect()
    assert [(r["bin"], r["count"]) for r in rows] == [(2, 2), (3, 0), (4, 0), (5, 1)]


def test_switches_reproduce_substring_total_and_response_bases(spark):
    from tallyho.functions import substring_options
    from tallyho.operators.tabulate import freq_table
    df = spark.createDataFrame([("Art,Music",), ("Arts",)], "ms string")
    exact = {r["option"]: r["count"] for r in multi_freq(df, split_options("ms")).collect()}
    loose = {r["option"]: r["count"] for r in multi_freq(df, substring_options("ms", ["Art", "Music"])).collect()}
    assert exact["Art"] == 1 and loose["Art"] == 2
    g = spark.createDataFrame([("A", "x", 1.0), ("A", "y", 1.0), ("B", "x", 2.0)], "g string, a string, w double")
    within = {(r["g"], r["a"]): r["pct"] for r in freq_table(g, "a", weight="w", by=["g"]).collect()}
    overall = {(r["g"], r["a"]): r["pct"] for r in freq_table(g, "a", weight="w", by=["g"], base="total").collect()}
    assert within[("A", "x")] == 0.5 and overall[("A", "x")] == 0.25 and overall[("B", "x")] == 0.5
    m = spark.createDataFrame([("r", "A,B"), ("r", "A")], "g string, ms string")
    resp = {r["option"]: r["pct"] for r in crosstab_cells(m, "g", "ms", col_options=split_options("ms"),
                                                          col_name="option").filter("not is_overall").collect()}
    by_responses = {r["option"]: r["pct"] for r in crosstab_cells(
        m, "g", "ms", col_options=split_options("ms"), col_name="option", base="responses")
        .filter("not is_overall").collect()}
    assert resp == {"A": 1.0, "B": 0.5} and by_responses == pytest.approx({"A": 2 / 3, "B": 1 / 3})


def test_overall_row_left_in_the_test(spark):
    # Passing the Overall row as an ordinary row reproduces a test that keeps it.
    table = [[30, 20, 10], [18, 22, 20], [48, 42, 30]]
    rows = [(f"r{i}", f"c{j}", float(v)) for i, r in enumerate(table) for j, v in enumerate(r)]
    cells = spark.createDataFrame(rows, "r string, c string, count double")
    t = stats.chi_square_test(cells, [], "r", "c").first()
    assert (round(t["chi2"], 6), t["df"], round(t["p_value"], 6)) == (6.428571, 4, 0.169347)
    z = {r["c"]: r["z"] for r in stats.cell_flags(cells, [], "r", "c").filter("r = 'r0'").collect()}
    assert [round(z[c], 4) for c in ("c0", "c1", "c2")] == [1.8257, -0.3125, -1.7213]
    flags = {r["flag"] for r in stats.cell_flags(cells, [], "r", "c").collect()}
    assert flags == {9}


def test_crosstab_wide_orders_labels_and_rounds(spark):
    from tallyho.operators.tabulate import crosstab_wide
    rows = [("F", "A,B,C,D"), ("F", "B,D"), ("F", "D"), ("F", "A,D"),
            ("M", "A,C"), ("M", "A,B"), ("M", "A"), ("M", "A,D"), ("M", "A,B,D")]
    df = spark.createDataFrame(rows, "gender string, ms string")
    cells = crosstab_cells(df, "gender", "ms", col_options=split_options("ms"), col_name="option")
    by_base = crosstab_wide(cells, "gender", "option", ["D", "A", "Z"]).orderBy("row_order").collect()
    assert [r["label"] for r in by_base] == ["Overall (N = 9)", "M (N = 5)", "F (N = 4)"]
    assert by_base[0]["d"] == pytest.approx(6 / 9) and by_base[2]["a"] == 0.5 and by_base[1]["z"] is None
    fixed = crosstab_wide(cells, "gender", "option", ["A"], row_levels=["F", "M"], decimals=0,
                          with_count=True).orderBy("row_order").collect()
    assert [(r["label"], r["count"], r["a"]) for r in fixed] == [
        ("Overall (N = 9)", 9.0, 0.78), ("F (N = 4)", 4.0, 0.5), ("M (N = 5)", 5.0, 1.0)]


def test_histogram_centred_bins(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.4, 2.0, 3.0, 5.0, None]], "x double")
    rows = stats.histogram_centred(df, "x", 2).orderBy("bin").collect()
    # Width 2: centres 1, 3, 5; 1.4 is nearest 1, 2.0 sits halfway and goes up.
    assert [(r["bin"], r["center"], r["count"]) for r in rows] == [(0, 1.0, 2), (1, 3.0, 2), (2, 5.0, 1)]
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    ints = spark.createDataFrame([(v,) for v in [2, 2, 5]], "x int")
    per_integer = stats.histogram_centred(ints, "x", 3).orderBy("bin").collect()
    assert [(r["center"], r["count"]) for r in per_integer] == [(2.0, 2), (3.0, 0), (4.0, 0), (5.0, 1)]


def test_chart_series_modes(spark):
    from tallyho.operators.tabulate import chart_series
    df = spark.createDataFrame([("N", "Yes", 1.0), ("N", "No", 3.0), ("S", "Yes", 2.0)], "g string, a string, w double")
    cells = crosstab_cells(df, "g", "a", weight="w")
    col = {(r["a"], r["g"]): r["value"] for r in chart_series(cells, "g", "a").collect()}
    row = {(r["a"], r["g"]): r["value"] for r in chart_series(cells, "g", "a", "row").collect()}
    cnt = {(r["a"], r["g"]): r["value"] for r in chart_series(cells, "g", "a", "count").collect()}
    assert col == pytest.approx({("Yes", "N"): 1 / 3, ("Yes", "S"): 2 / 3, ("No", "N"): 1.0})
    assert row == pytest.approx({("Yes", "N"): 0.25, ("No", "N"): 0.75, ("Yes", "S"): 1.0})
    assert cnt == {("Yes", "N"): 1.0, ("No", "N"): 3.0, ("Yes", "S"): 2.0}
