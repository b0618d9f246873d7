"""Waiting times, change points, early stops of A/B tests, past offers and unanswered postings on made-up rows."""

import datetime as dt
import random
import tempfile
import time

import pytest

from hireflow.operators import experiments, snapshots, trends
from hireflow.schemas import schema
from hireflow.sources.storage import new_folder
from hireflow.streaming import jobs as streams
from tests.helpers import table, ts


def opening(job_id, created="2026-01-01 12:00:00", **more):
    return {"job_id": job_id, "job_title": job_id, "company": "Acme", "status": "Open", "post_enabled": True,
            "created_at": ts(created), "modified_at": ts(created), **more}


def applicant(i, job_id, created, status="Open", **more):
    return {"applicant_id": f"A{i}", "job_id": job_id, "applied_title": "", "status": status, "created_at": ts(created), **more}


def test_waiting_share_counts_openings_that_still_wait(spark):
    openings = table(spark, "openings", [opening("J1"), opening("J2"), opening("J3", status="Closed", modified_at=ts("2026-01-04 01:00:00")),
                                         opening("J4", "2026-02-01 00:00:00")])
    applicants = table(spark, "applicants", [
        applicant(1, "J1", "2026-01-06 01:00:00", "Accepted"), applicant(2, "J1", "2026-01-03 23:00:00", "Accepted"),
        applicant(3, "J2", "2026-01-06 00:00:00", "Accepted"), applicant(4, "J2", "2025-12-31 00:00:00", "Accepted"), applicant(5, "J3", "2026-01-01 13:00:00")])
    got = trends.time_to_accept_curve(openings, applicants, dt.datetime(2026, 2, 1)).orderBy("age_days").collect()
    assert [tuple(r)[:4] for r in got] == [("Acme", 2, 3, 1), ("Acme", 5, 1, 1)]
    assert [r.waiting_share for r in got] == pytest.approx([2 / 3, 0])


def test_change_point_of_a_dried_up_opening(spark):
    rows = [applicant(10 * day + k, "J1", f"2026-01-{day:02d} 08:00:00") for day in range(1, 11) for k in range(3)]
    rows += [applicant(500 + day, "steady", f"2026-01-{day:02d} 08:00:00") for day in range(1, 21)]
    got = trends.application_change_points(table(spark, "openings", [opening("J1"), opening("steady"), opening("none")]),
                                           table(spark, "applicants", rows), dt.date(2026, 1, 20)).collect()
    assert [(r.job_id, r.change_day, r.mean_before, r.mean_after) for r in got] == [("J1", dt.date(2026, 1, 11), 3, 0)]
    assert got[0].evidence == pytest.approx(41.589, abs=1e-3)


def test_tests_stop_with_the_eleventh_one_sided_application(spark):
    campaign = {"test_name": "T", "status": "Active", "test_variable": "Job Title", "start_date": dt.date(2026, 1, 1), "end_date": dt.date(2026, 1, 30),
                "traffic_split": 50, "created_at": ts("2026-01-01 00:00:00")}
    campaigns = table(spark, "campaigns", [{**campaign, "campaign_id": "C1", "a_job_id": "A", "b_job_id": "B"},
                                           {**campaign, "campaign_id": "C2", "a_job_id": "A", "b_job_id": None}])
    views = table(spark, "views", [{"job_id": j, "day": dt.date(2026, 1, d), "views": 5} for j in "AB" for d in range(1, 13) for _ in range(2) if (j, d) != ("B", 3)])
    # The third day has views of one variant only, so its applications don't count.
    applicants = table(spark, "applicants", [applicant(d, "A", f"2026-01-{d:02d} 09:00:00") for d in range(1, 13)])
    got = {r.campaign_id: r for r in experiments.sequential_ab_verdicts(campaigns, applicants, views).collect()}
    assert (got["C1"].stop_day, got["C1"].winner, got["C1"].applications) == (dt.date(2026, 1, 12), "Variant A", 11)
    assert got["C1"].log_evidence == pytest.approx(3.372, abs=1e-3)
    assert tuple(got["C2"])[1:] == (None, "No Significant Difference", 0, 0.0)


def test_offers_are_those_in_force(spark):
    """Against a search through all changes; times meet exactly and run against the order of seq."""
    rng, base = random.Random(8), dt.datetime(2026, 6, 1)
    moment = lambda: base + dt.timedelta(minutes=30 * rng.randrange(200))
    openings = [opening(f"J{k}", currency=None if k % 2 else "EUR", modified_at=moment()) for k in range(6)]
    changes = [{**opening(f"J{rng.randrange(9)}"), "seq": seq, "origin": "user", "change_type": "update", "changed_at": moment(),
                "job_title": rng.choice("xy"), "currency": rng.choice([None, "EUR"])} for seq in range(80)]
    came = [(f"E{k}", f"J{rng.randrange(11)}", moment()) for k in range(300)]
    got = snapshots.opening_at_application(
        spark.createDataFrame(came, "envelope_id string, job_id string, received_at timestamp_ntz"), table(spark, "openings", openings),
        table(spark, "opening_changes", changes + changes[:9])).collect()
    offer = lambda row: tuple(row.get(c) for c in snapshots.OFFERED) if row else (None,) * 5
    want = {}
    for envelope, job, at in came:
        own, stored = [c for c in changes if c["job_id"] == job], next((o for o in openings if o["job_id"] == job), None)
        met = max((c for c in own if c["changed_at"] <= at), key=lambda c: c["seq"], default=None)
        now = max(own, key=lambda c: c["seq"], default=stored)
        want[envelope] = (job, at, met and met["seq"], *offer(met or stored), bool(met or (stored and at >= stored["modified_at"])),
                          offer(met or stored) != offer(now))
    assert {r.envelope_id: tuple(r)[1:] for r in got} == want


def test_late_responses_withdraw_reports(spark):
    at = lambda day: ts(f"2026-01-{day:02d} 00:00:00")
    postings = table(spark, "postings", [{"posting_id": p, "job_id": "J", "status": "Draft", "method": m, "feed_included": False, "created_at": at(1)}
                                         for p, m in (("P1", "API"), ("P2", "API"), ("P3", "API"), ("P4", "XML_FEED"))])
    answer = lambda p, day: {"request_id": f"{p}{day}", "posting_id": p, "job_id": "J", "status_code": 500, "received_at": at(day)}
    sources = [tempfile.mkdtemp(prefix="stream-src-", dir="/tmp") + f"/{name}" for name in ("postings", "responses")]
    postings.repartition(2).write.parquet(sources[0])
    store = new_folder(spark, "test_missing_responses")

    def missing():
        posted, answered = (spark.readStream.schema(schema(name)).option("maxFilesPerTrigger", 1).parquet(folder)
                            for name, folder in zip(("postings", "responses"), sources, strict=True))
        streams.watch_board_responses(spark, posted, answered, store)
        return sorted(r.posting_id for r in streams.missing_responses(spark, store, dt.timedelta(days=5)).collect())

    table(spark, "responses", [answer("P1", 6), answer("P2", 7)]).coalesce(1).write.parquet(sources[1])
    assert missing() == ["P2", "P3"]
    time.sleep(1.1)
    table(spark, "responses", [answer("P3", 2)]).coalesce(1).write.mode("append").parquet(sources[1])
    assert missing() == ["P2"]
