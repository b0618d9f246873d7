"""A/B test validation, variants, chi-square verdicts and promotion."""

import datetime as dt

import pytest

from hireflow.operators import experiments as ab
from tests.helpers import table, ts


def campaign(cid, **kw):
    row = {"campaign_id": cid, "test_name": "t", "status": "Active", "test_variable": "Job Title",
           "start_date": dt.date(2024, 1, 5), "end_date": dt.date(2024, 1, 25), "traffic_split": 50,
           "base_job_id": "J1", "a_title": "A", "b_title": "B", "created_at": ts("2024-01-01 00:00:00")}
    row.update(kw)
    return row


def opening(job_id, title="Base", description="Desc"):
    return {"job_id": job_id, "job_title": title, "description": description, "company": "Acme", "status": "Open",
            "post_enabled": False, "created_at": ts("2024-01-01 00:00:00")}


@pytest.mark.parametrize("a,b,va,vb,chi2,winner,confidence", [
    (30, 10, 100, 100, 10.0, "Variant A", 95.0),
    (0, 4, 100, 100, 4.0, "Variant B", 95.0),
    (12, 8, 100, 100, 0.8, "No Significant Difference", 19.791667),
    (324, 276, 1000, 1000, 3.84, "No Significant Difference", 95.0),
    (20, 20, 100, 300, 13.333333, "Variant A", 95.0),
    (0, 0, 100, 100, None, "No Significant Difference", 0.0),
    (5, 0, 100, 0, None, "No Significant Difference", 0.0),
])
def test_chi_square_verdicts(spark, a, b, va, vb, chi2, winner, confidence):
    rate = lambda n, v: 100.0 * n / v if v else 0.0
    metrics = spark.createDataFrame(
        [("C", "A", "JA", a, va, rate(a, va)), ("C", "B", "JB", b, vb, rate(b, vb))],
        "campaign_id string, variant string, job_id string, applications bigint, views bigint, rate double")
    r = ab.ab_significance(metrics).collect()[0]
    assert (None if r.chi2 is None else round(r.chi2, 6)) == chi2
    assert r.winner == winner and round(r.confidence, 6) == confidence
    assert r.significant == (winner != "No Significant Difference")


def test_validation_rules(spark):
    c = table(spark, "campaigns", [
        campaign("s9", traffic_split=9), campaign("s10", traffic_split=10), campaign("s90", traffic_split=90),
        campaign("s91", traffic_split=91), campaign("dates", end_date=dt.date(2024, 1, 5)),
        campaign("title", a_title=None, b_title=None), campaign("desc", test_variable="Job Description"),
        campaign("base", base_job_id="missing")])
    got = sorted((r.campaign_id, r.rule) for r in ab.validate_campaigns(c, table(spark, "openings", [opening("J1")]))
                 .collect())
    assert got == [("base", "no_base"), ("dates", "dates"), ("desc", "same_description"), ("s9", "split"),
                   ("s91", "split"), ("title", "same_title")]


def test_default_variants_only_when_a_title_is_empty(spark):
    c = table(spark, "campaigns", [campaign("c1", a_title="", b_title=None), campaign("c2", a_title=None, b_title="Kept"),
                                   campaign("c3", a_title="Own", b_title=None), campaign("c4", a_title=None,
                                                                                         base_job_id="gone")])
    got = {r.campaign_id: (r.a_title, r.a_description, r.b_title) for r in
           ab.default_variants(c, table(spark, "openings", [opening("J1")])).collect()}
    assert got == {"c1": ("Base", "Desc", "Base (Variant B)"), "c2": ("Base", "Desc", "Kept"),
                   "c3": ("Own", None, None), "c4": (None, None, "B")}


def test_spawn_two_variant_openings(spark):
    openings = table(spark, "openings", [opening("J1")])
    ready, rejected = ab.launchable(table(spark, "campaigns", [campaign("c1"), campaign("c2", base_job_id="gone")]),
                                    openings)
    rows = ab.spawn_variants(ab.default_variants(ready, openings), openings).collect()
    assert sorted((r.variant, r.job_title, r.post_enabled, r.campaign_id, r.base_job_id) for r in rows) == [
        ("Variant A", "A", True, "c1", "J1"), ("Variant B", "B", True, "c1", "J1")]
    assert len({r.job_id for r in rows} | {"J1"}) == 3
    assert [r.campaign_id for r in rejected.collect()] == ["c2"]


def test_variant_metrics_window_and_missing_variant(spark):
    c = table(spark, "campaigns", [campaign("c1", a_job_id="VA", b_job_id=None)])
    apps = table(spark, "applicants", [
        {"applicant_id": "1", "job_id": "VA", "applied_title": "x", "status": "Open",
         "created_at": ts("2024-01-26 00:00:00"), "application_date": dt.date(2024, 1, 25)},
        {"applicant_id": "2", "job_id": "VA", "applied_title": "x", "status": "Open",
         "created_at": ts("2024-01-04 23:59:00")},
        {"applicant_id": "3", "job_id": "VA", "applied_title": "x", "status": "Open",
         "created_at": ts("2024-01-05 00:00:00")}])
    got = {r.variant: (r.applications, r.views, r.rate) for r in ab.variant_metrics(c, apps).collect()}
    assert got == {"A": (2, 100, 2.0), "B": (0, 0, 0.0)}


def test_transitions_between_snapshots(spark):
    prev = table(spark, "campaigns", [campaign("a", status="Planning"), campaign("b", status="Active"),
                                      campaign("c", status="Active")])
    cur = table(spark, "campaigns", [campaign("a", status="Active"), campaign("b", status="Active"),
                                     campaign("c", status="Completed"), campaign("d", status="Completed"),
                                     campaign("e", status="Cancelled")])
    got = sorted(tuple(r) for r in ab.campaign_transitions(prev, cur).collect())
    assert got == [("a", "launch"), ("c", "complete"), ("d", "complete")]


def test_promotion_copies_the_winner(spark):
    verdicts = spark.createDataFrame([("c1", "Variant B", "VA", "VB"), ("c2", "No Significant Difference", "VA", "VB"),
                                      ("c3", "Variant A", "gone", "VB")],
                                     "campaign_id string, winner string, a_job_id string, b_job_id string")
    outcomes, copies = ab.promote_winners(verdicts, table(spark, "openings", [opening("VA"), opening("VB", "Win")]))
    got = {r.campaign_id: (r.promoted, r.source_job_id, r.job_title) for r in outcomes.collect()}
    assert got == {"c1": (True, "VB", "Win (Optimized)"), "c2": (False, None, None), "c3": (False, None, None)}
    assert [(r.job_title, r.campaign_id, r.variant) for r in copies.collect()] == [("Win (Optimized)", None, None)]
