"""Scans over long sequences against plain loops."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.operators.scans import fill_down, in_slices, row_number, running_sum
from tallyho.operators.stats import describe_numeric


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Values with long gaps, so that some gaps cover whole slices."""
    rng = random.Random(2)
    return [(i, rng.choice(["a", "b", None]), rng.choice([None] * 40 + ["x", "y"]), rng.randint(0, 9)) for i in range(600)]


@pytest.fixture(scope="module")
def sliced(spark, rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return in_slices(spark.createDataFrame(shuffled, "id int, g string, v string, n long"), ["id"], slices=7)


def test_values_carry_over_slice_borders(sliced, rows):
    assert sliced.select("_slice").distinct().count() == 7
    for by in ([], ["g"]):
        above, want = {}, {}
        for i, g, v, _ in rows:
            key = g if by else None
            above[key] = v or above.get(key)
            want[i] = above[key]
        assert {r["id"]: r["v"] for r in fill_down(sliced, ["v"], ["id"], by).collect()} == want


def test_sums_and_numbers_carry_over_slice_borders(sliced, rows):
    out = running_sum(sliced, "n", ["id"], "upto", by=["g"])
    out = row_number(row_number(out, ["id"], "no"), ["id"], "in_group", by=["g"])
    sums, numbers = {}, {}
    found = {r["id"]: (r["upto"], r["no"], r["in_group"]) for r in out.collect()}
    for i, g, _, n in rows:
        sums[g], numbers[g] = sums.get(g, 0) + n, numbers.get(g, 0) + 1
        assert found[i] == (sums[g], i + 1, numbers[g])


def test_empty_and_single_row_tables(spark):
    empty = in_slices(spark.range(0).withColumn("v", F.lit("x")), ["id"])
    assert row_number(fill_down(empty, ["v"], ["id"]), ["id"], "no").count() == 0
    one = in_slices(spark.range(1).withColumn("v", F.lit(None).cast("string")), ["id"])
    assert [tuple(r) for r in row_number(fill_down(one, ["v"], ["id"]), ["id"], "no").select("v", "no").collect()] == [(None, 1)]


def test_quantiles_of_continuous_columns(spark):
    # Random values made up for the test; "same" holds one value only, "few" a single row, "none" no value.
    rng = np.random.default_rng(4)
    rows = [(float(a), float(b), 7.0, 1.5 if i == 0 else None, None) for i, (a, b) in enumerate(zip(rng.normal(size=3001), rng.integers(0, 5, 3001)))]
    got = {r["column_name"]: r for r in describe_numeric(spark.createDataFrame(rows, "x double, y double, same double, few double, none double"),
                                                         ["x", "y", "same", "few", "none"]).collect()}
    assert set(got) == {"x", "y", "same", "few"}
    for at, name in enumerate(["x", "y", "same", "few"]):
        values = [r[at] for r in rows if r[at] is not None]
        expected = [len(values), min(values), *np.quantile(values, [0.25, 0.5, 0.75]), np.mean(values), max(values)]
        assert np.allclose([got[name][c] for c in ("n", "min", "q1", "median", "q3", "mean", "max")], expected)
