"""Every job that has a DuckDB statement of its result beside it is compared
with that statement over the same Parquet files, at the smallest scale and
on the copy of the tables with NULLs, repeats and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from oracle import check_against_sql
from tallyho.plans import admissions, comments, exports, labelling, preparation, requests, studies, survey
from tallyho.streaming import feeds

MODULES = [survey, studies, preparation, admissions, requests, exports, comments, labelling, feeds]


def _jobs():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is None or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out.append(pytest.param(fn, sql, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{name}"))
    return out


JOBS = _jobs()


def test_every_module_has_stated_jobs():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("fn,sql", JOBS)
def test_small_scale(spark, small_dir, fn, sql):
    check_against_sql(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("fn,sql", JOBS)
def test_odd_rows(spark, odd_dir, fn, sql):
    check_against_sql(fn(spark, odd_dir), odd_dir, sql)
