"""Hand-derived cases for posting-ledger health."""

import datetime as dt

from hireflow.config import Period
from hireflow.operators import health
from tests.helpers import table, ts

PERIOD = Period(dt.date(2024, 1, 1), dt.date(2024, 1, 30))


def posting(pid, status, created, company="Acme", posted=None):
    return {"posting_id": pid, "job_id": "J" + pid, "status": status, "method": "XML_FEED", "company": company,
            "feed_included": False, "created_at": ts(created), "posted_at": ts(posted) if posted else None}


def test_health_counts_both_status_vocabularies(spark):
    p = table(spark, "postings", [posting("1", "Posted", "2024-01-02 00:00:00"),
                                  posting("2", "Active", "2024-01-02 00:00:00"),
                                  posting("3", "Error", "2024-01-02 00:00:00"),
                                  posting("4", "Draft", "2024-01-02 00:00:00")])
    r = health.posting_health(health.filter_postings(p, PERIOD)).collect()[0]
    assert (r.total, r.successful, r.active, r.failed, r.pending, r.success_rate) == (4, 1, 2, 1, 1, 25.0)


def test_health_of_empty_scope_is_one_zero_row(spark):
    p = table(spark, "postings", [posting("1", "Posted", "2023-01-02 00:00:00")])
    rows = health.posting_health(health.filter_postings(p, PERIOD)).collect()
    assert [tuple(r) for r in rows] == [(None, 0, 0, 0, 0, 0, 0.0)]


def test_latency_keeps_negative_hours(spark):
    p = table(spark, "postings", [posting("1", "Posted", "2024-01-02 00:00:00", posted="2024-01-02 03:00:00"),
                                  posting("2", "Error", "2024-01-02 00:00:00", posted="2024-01-01 23:00:00"),
                                  posting("3", "Draft", "2024-01-02 00:00:00")])
    r = health.posting_latency(health.filter_postings(p, PERIOD)).collect()[0]
    assert (r.mean_hours, r.counted) == (1.0, 2)


def test_daily_activity_shows_zero_days(spark):
    p = table(spark, "postings", [posting("1", "Expired", "2024-01-10 05:00:00"),
                                  posting("2", "Failed", "2024-01-11 05:00:00"),
                                  posting("3", "Posted", "2024-01-01 05:00:00")])
    rows = health.daily_activity(p, dt.datetime(2024, 1, 12), days=7).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 11), 0, 1, 0), (dt.date(2024, 1, 10), 0, 0, 0)]


def test_failure_summary_only_when_failures(spark):
    p = table(spark, "postings", [posting("1", "Error", "2024-01-11 05:00:00")])
    as_of = dt.datetime(2024, 1, 12)
    rows = health.failure_summary(health.failure_alerts(p, as_of), as_of).collect()
    assert [(r.failed, r.message) for r in rows] == [(1, "Failed jobs in last 24hrs: 1")]
    assert health.failure_summary(health.failure_alerts(p, dt.datetime(2024, 2, 1)), as_of).count() == 0


def test_gaps_and_repeats_of_webhook_deliveries(spark):
    times = ["10:00", "10:29", "10:59", "11:30", "11:30", "13:00", "13:01"]
    rows = [{"envelope_id": e, "received_at": ts(f"2024-01-02 {t}")} for e, t in zip("abcddac", times, strict=True)]
    envelopes = table(spark, "envelopes", rows)
    gaps = {tuple(r) for r in health.delivery_gaps(envelopes, dt.timedelta(minutes=30)).collect()}
    at = lambda t: ts(f"2024-01-02 {t}")
    assert gaps == {(at("10:59"), at("11:30")), (at("11:30"), at("13:00"))}
    assert [tuple(r) for r in health.delivery_repeats(envelopes).collect()] == [(dt.date(2024, 1, 2), 4, 3, 2, 7)]
    assert health.delivery_gaps(envelopes.limit(0), dt.timedelta(minutes=30)).count() == 0
