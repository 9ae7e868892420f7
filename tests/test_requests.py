"""Cohort reports by request: the stored tables don't multiply with the requests."""

from __future__ import annotations

import datetime as dt

from tallyho.plans import requests


def test_requests_for_one_area_share_its_stored_rows(spark, monkeypatch):
    terms = ["Fall", "Winter", None]
    asked = [(10 * i + j, "Port", college, terms[i], [str(2020 + j)])
             for i in range(3) for j in range(5) for college in ([None] if j % 2 else ["A"])]
    day = dt.datetime(2024, 1, 1)
    tables = [
        spark.createDataFrame(asked, "request_id long, area string, college string, term string, years array<string>"),
        spark.createDataFrame([("s1", "North", "PORT")], "mident string, school_name string, city string"),
        spark.createDataFrame([(i, "s1") for i in range(100)], "applicant_id long, mident_code string"),
        spark.createDataFrame([(i, "Fall", str(2020 + i % 5), "Application", "1", "A", "p", "Title", day) for i in range(100)],
                              "applicant_id long, term string, app_cycle string, enrolment_stage string, entry_level string, "
                              "college_name string, mcu_code string, mcu_title string, recorded_at timestamp_ntz")]
    rows, stored = {}, requests.stored

    def counting(df, name):
        table = stored(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(requests, "stored", counting)
    found = {(r["request_id"], r["key"]): r["count"] for r in requests.requested_sections(*tables).filter("section = 'headline'").collect()}
    # 15 requests; with every request's own copy of the cohort, 1,500 rows.
    assert max(rows.values()) == 100
    assert [found[i, "applications"] for i in (0, 1, 10, 20, 21)] == [20, 20, 0, 20, 20]
    assert [found[i, "prospects"] for i in (0, 1, 10, 20, 21)] == [20, 100, 0, 20, 100]
