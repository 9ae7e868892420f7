"""Properties of the tabulation operators on generated tables: shares of a
single-response question sum to 1, an integer weight equals repeating the
row, no cell exceeds its base, and the results do not depend on how the
rows are partitioned."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyho.functions import split_options
from tallyho.operators.tabulate import crosstab_cells, freq_table, multi_freq

ANSWERS = st.sampled_from(["Yes", "No", "Unsure", "yes", None])
GROUPS = st.sampled_from(["North", "South", "East", None])
OPTIONS = st.lists(st.sampled_from(["A", "B", "C", "Yes, often"]), max_size=3).map(",".join)
WEIGHTS = st.sampled_from([0.5, 1.0, 1.25, 2.0, 3.0, None])

ROWS = st.lists(st.tuples(GROUPS, ANSWERS, OPTIONS, WEIGHTS), min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "g string, a string, ms string, w double"


def _map(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


@SETTINGS
@given(rows=ROWS)
def test_single_response_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    shares = [r["pct"] for r in freq_table(df, "a", weight="w").collect() if r["pct"] is not None]
    if shares:
        assert sum(shares) == pytest.approx(1.0)
    cells = crosstab_cells(df, "g", "a", weight="w").filter(~F.col("is_overall"))
    per_row: dict = {}
    for r in cells.collect():
        if r["pct"] is not None:
            per_row[r["g"]] = per_row.get(r["g"], 0.0) + r["pct"]
    for total in per_row.values():
        assert total == pytest.approx(1.0)


@SETTINGS
@given(rows=ROWS, k=st.integers(min_value=2, max_value=3))
def test_integer_weight_equals_repeated_rows(spark, rows, k):
    weighted = spark.createDataFrame([(g, a, ms, float(k)) for g, a, ms, _ in rows], SCHEMA)
    repeated = spark.createDataFrame([(g, a, ms, 1.0) for g, a, ms, _ in rows for _ in range(k)], SCHEMA)
    keys = ["g", "a", "is_overall"]
    for value in ["count", "base", "pct"]:
        a = _map(crosstab_cells(weighted, "g", "a", weight="w"), keys, value)
        b = _map(crosstab_cells(repeated, "g", "a", weight="w"), keys, value)
        assert a.keys() == b.keys()
        for key in a:
            assert a[key] == pytest.approx(b[key])


@SETTINGS
@given(rows=ROWS)
def test_no_cell_exceeds_its_base(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    cells = crosstab_cells(df, "g", "ms", weight="w", col_options=split_options("ms"), col_name="option")
    for r in cells.collect():
        assert r["count"] <= r["base"] + 1e-9
    for r in multi_freq(df, split_options("ms"), weight="w", by=["g"]).collect():
        assert r["count"] <= r["cases"] + 1e-9


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    shuffled = df.repartition(parts)
    keys = ["g", "option", "is_overall"]

    def cells(d):
        return _map(crosstab_cells(d, "g", "ms", weight="w", col_options=split_options("ms"), col_name="option"),
                    keys, "count")

    a, b = cells(df), cells(shuffled)
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key])


@SETTINGS
@given(ids=st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40, unique=True),
       slices=st.integers(min_value=1, max_value=9), groups=st.integers(min_value=1, max_value=3))
def test_numbering_equals_sorted_positions(spark, ids, slices, groups):
    from tallyho.operators.windows import number_rows
    df = spark.createDataFrame([(i, f"g{abs(i) % groups}") for i in ids], "id long, g string")
    out = number_rows(number_rows(df, ["id"], name="n", slices=slices), ["id"], by=["g"], name="ng",
                      slices=slices)
    got = {r["id"]: (r["n"], r["ng"]) for r in out.collect()}
    order = sorted(ids)
    for i in ids:
        same = [j for j in order if abs(j) % groups == abs(i) % groups]
        assert got[i] == (order.index(i) + 1, same.index(i) + 1)


def _options(cell):
    """Python reading of a select-all cell: split at commas not followed by white space."""
    import re
    if cell is None:
        return None
    out = []
    for piece in re.split(r",(?!\s)", cell.strip()):
        piece = piece.strip()
        if piece and piece not in out:
            out.append(piece)
    return out


@SETTINGS
@given(rows=st.lists(st.tuples(OPTIONS | st.none(), OPTIONS | st.none(), WEIGHTS), min_size=1, max_size=25))
def test_multi_by_multi_crosstab_matches_direct_sums(spark, rows):
    df = spark.createDataFrame(rows, "r string, c string, w double")
    got = {(x["r"], x["c"], x["is_overall"]): (x["count"], x["base"]) for x in crosstab_cells(
        df, "r", "c", weight="w", row_options=split_options("r"), col_options=split_options("c")).collect()}
    want: dict = {}
    kept = [(_options(r), _options(c), w) for r, c, w in rows
            if w is not None and _options(r) and _options(c)]
    total = sum(w for _, _, w in kept)
    for rs, cs, w in kept:
        for r in rs:
            for c in cs:
                want[(r, c, False)] = want.get((r, c, False), 0.0) + w
        for c in cs:
            want[(None, c, True)] = want.get((None, c, True), 0.0) + w
    bases = {}
    for rs, _, w in kept:
        for r in rs:
            bases[r] = bases.get(r, 0.0) + w
    assert set(got) == set(want)
    for key, count in want.items():
        base = total if key[2] else bases[key[0]]
        assert got[key][0] == pytest.approx(count) and got[key][1] == pytest.approx(base)


WORDS = st.lists(st.text(alphabet="abcdefghij-é", min_size=1, max_size=35), max_size=12)
SPACES = st.sampled_from([" ", "  ", "\t", "\n", " \r\n "])


@SETTINGS
@given(words=WORDS, gaps=st.lists(SPACES, min_size=13, max_size=13))
def test_wrap_words_matches_greedy_wrap(spark, words, gaps):
    from tallyho.functions import wrap_words
    text = gaps[0] + "".join(w + g for w, g in zip(words, gaps[1:]))
    lines: list = []
    for w in words:
        if lines and len(lines[-1]) + 1 + len(w) < 30:
            lines[-1] += " " + w
        else:
            lines.append(w)
    got = spark.createDataFrame([(text,)], "t string").select(wrap_words("t").alias("w")).first()["w"]
    assert got == "\n".join(lines)


NUMBER_TEXT = st.text(alphabet="0123456789,.% abc-", max_size=12)


@SETTINGS
@given(values=st.lists(NUMBER_TEXT, min_size=1, max_size=20))
def test_parse_value_matches_python(spark, values):
    import re
    from tallyho.functions import parse_value

    def py(v):
        if v is None or not re.search(r"\d", v):
            return None
        m = re.search(r"(\d[\d,]*(?:\.[\d,]*)?|\.\d[\d,]*)", v)
        try:
            n = float(m.group(1).replace(",", ""))
        except ValueError:
            return None
        return n / 100.0 if "%" in v else n

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_value("v").alias("p")).collect()}
    for i, v in enumerate(values):
        want = py(v)
        assert (got[i] is None and want is None) or got[i] == pytest.approx(want), (v, got[i], want)
