"""Imported openings and the drivers of applications on made-up rows."""

import datetime as dt
import math
import random
import tempfile
from decimal import Decimal

import numpy as np
import pytest

from hireflow.operators import drivers
from hireflow.plans import opening_import
from tests.helpers import table, ts

NOW = dt.datetime(2026, 3, 1)


def opening(job_id, **more):
    return {"job_id": job_id, "job_title": "Clerk", "company": "Acme", "status": "Open", "post_enabled": True, "city": "Ulm",
            "created_at": ts("2026-01-01 00:00:00"), "modified_at": ts("2026-01-02 00:00:00"), **more}


def test_lines_apply_in_order_and_bad_ones_are_set_aside(spark):
    odd = ' two\r\nlines, "quoted" and \\ spaced '
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = [(1, "J1", "Clerk", None, "Acme", "Open", None, None), (2, "J1", odd, "", "Acme", "Open", "10", "20.5"),
             (3, "J2", "New", None, "Acme", "OPEN", "x", None), (4, "J2", "New", None, "Acme", "On Hold", "n/a", None),
             (5, "J2", "New", None, "Acme", "On Hold", None, None), (6, "J1", odd, "", "Acme", "Open", "10.00", "20.5"),
             (7, "J2", "New", "", "Acme", "On Hold", None, None), (8, "J2", "New", None, "Acme", None, None, None)]
    folder = tempfile.mkdtemp(prefix="openings-", dir="/tmp")
    for part, rows in enumerate((lines[::2], lines[1::2])):
        with open(f"{folder}/part-{part}.csv", "w", newline="", encoding="utf-8") as out:
            out.write("line,job_id," + ",".join(opening_import.EDITED) + "\n")
            out.writelines(f"{row[0]}," + ",".join(map(quoted, row[1:])) + "\n" for row in rows)
    openings = table(spark, "openings", [opening("J1"), opening("J3", description="")])
    got = opening_import.import_openings(spark, folder, openings, NOW, f"{folder}/first").orderBy("line").collect()
    assert [r.outcome for r in got] == ["unchanged", "updated", "bad_status", "bad_amount", "inserted", "unchanged", "updated", "bad_status"]
    assert (got[1].job_title, got[1].description, float(got[1].upper_range)) == (odd, "", 20.5)
    assert got[2].job_id == "J2" and got[2].job_title is None
    bad = spark.read.parquet(f"{folder}/first/quarantine").orderBy("line").collect()
    assert [(r.line, r.reason, r.lower_range) for r in bad] == [(3, "bad_status", "x"), (4, "bad_amount", "n/a"), (8, "bad_status", None)]
    after = spark.read.parquet(f"{folder}/first/openings")
    assert after.columns == openings.columns
    rows = {r.job_id: r for r in after.collect()}
    assert (rows["J1"].job_title, rows["J1"].city, rows["J1"].post_enabled) == (odd, "Ulm", True)
    assert (rows["J2"].description, rows["J2"].post_enabled, rows["J2"].created_at) == ("", False, NOW)
    assert rows["J3"] == openings.where("job_id = 'J3'").first()
    again = opening_import.import_openings(spark, f"{folder}/*.csv", after, NOW, f"{folder}/second")
    assert again.where("outcome = 'inserted'").count() == 0


def test_narrow_ranges_of_lines_change_no_outcome(spark):
    rng = random.Random(4)
    rows = [(i, f"J{rng.choice([1, 1, 1, 2, 3])}", rng.choice("ab"), None, "Acme", rng.choice(["Open", "Closed", "closed"]), None, "5") for i in range(200)]
    lines = spark.createDataFrame(rows, opening_import.FILE_SCHEMA.replace("line string", "line long"))
    state, expected = {"J1": ("Clerk", None, "Acme", "Open", None, None)}, {}
    for line, job, *values in rows:
        if values[3] == "closed":
            expected[line] = "bad_status"
            continue
        expected[line] = "inserted" if job not in state else "unchanged" if state[job] == tuple(values) else "updated"
        state[job] = tuple(values)
    judged = opening_import.judge_lines(lines, table(spark, "openings", [opening("J1")]), range_width=7)
    assert {r.line: r.outcome for r in judged.collect()} == expected


def test_drivers_equal_a_plain_newton_fit(spark):
    rng = np.random.default_rng(3)
    rows = [(f"J{i}", float(rng.poisson(3 + i % 5)), float(rng.normal(3, 1)), float(rng.normal(0, 0.3)), float(i % 4 == 0),
             *[float(i % 7 == k) for k in range(3)], 0.0) for i in range(300)]
    observed = spark.createDataFrame(rows, "job_id string, applications double, " + ", ".join(f"{f} double" for f in drivers.FEATURES))
    x = np.array([[*r[2:], 1.0] for r in rows])
    y, held, b = np.array([r[1] for r in rows]), np.diag([1.0] * 7 + [0.0]), np.zeros(8)
    b[-1] = math.log(y.mean())
    for _ in range(50):
        m = np.exp(x @ b)
        b += np.linalg.solve(x.T @ (x * m[:, None]) + held, x.T @ (y - m) - held @ b)
    got = {r.feature: r.ratio for r in drivers.application_drivers(observed).collect()}
    assert got == pytest.approx(dict(zip((*drivers.FEATURES, "intercept"), np.exp(b), strict=True)), rel=1e-4)


def test_features_of_openings(spark):
    openings = table(spark, "openings", [
        opening("J1", currency="EUR", lower_range=Decimal(10), upper_range=Decimal(30), employment_type="Contract"), opening("J2", currency="EUR", lower_range=Decimal(40), upper_range=Decimal(40)),
        opening("J3", lower_range=Decimal(0), upper_range=Decimal(9)), opening("J4", lower_range=Decimal(5), upper_range=Decimal(5))])
    applicants = table(spark, "applicants", [{"applicant_id": str(i), "job_id": "J1", "applied_title": "", "status": "Open", "created_at": NOW} for i in range(2)])
    views = table(spark, "views", [{"job_id": "J1", "day": NOW.date(), "views": 4}, {"job_id": "J1", "day": NOW.date(), "views": 5}])
    got = {r.job_id: r for r in drivers.opening_features(openings, applicants, views).collect()}
    assert (got["J1"].applications, got["J1"].CONTRACT, got["J2"].CONTRACT) == (2, 1, 0)
    assert (got["J1"].log_views, got["J1"].salary, got["J2"].salary) == pytest.approx((math.log(10), -math.log(2) / 2, math.log(2) / 2))
    assert [(got[j].salary, got[j].unknown_salary) for j in ("J3", "J4")] == [(0, 1), (0, 0)]
    assert {r.feature: r.ratio for r in drivers.application_drivers(drivers.opening_features(openings, applicants.limit(0), views)).collect()}["intercept"] == 0
