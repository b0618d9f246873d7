"""Hand-derived cases for the applicant reports."""

import datetime as dt

from hireflow.config import Period, ReportScope
from hireflow.operators import reports
from tests.helpers import table, ts

JAN = Period(dt.date(2024, 1, 1), dt.date(2024, 1, 30))


def scope(**kw):
    return ReportScope(period=JAN, channel="JobBoard", **kw)


def opening(job_id, created, company="Acme", title="Role"):
    return {"job_id": job_id, "job_title": title, "company": company, "status": "Open", "post_enabled": True,
            "created_at": ts(created)}


def applicant(app_id, job_id, created, source="JobBoard", email=None, title="Role"):
    return {"applicant_id": app_id, "job_id": job_id, "applied_title": title, "status": "Open",
            "source": source, "email": email, "created_at": ts(created)}


def test_time_to_apply_drops_negative_lags_and_unknown_openings(spark):
    openings = table(spark, "openings", [opening("J1", "2024-01-10 12:00:00")])
    apps = table(spark, "applicants", [
        applicant("A1", "J1", "2024-01-09 12:00:00"),
        applicant("A2", "J1", "2024-01-10 18:00:00"),
        applicant("A3", "J1", "2024-01-15 08:00:00"),
        applicant("A4", "NOPE", "2024-01-15 08:00:00"),
    ])
    row = reports.time_to_apply(apps, openings, scope()).collect()[0]
    assert (row.company, row.mean_days, row.counted) == ("Acme", 2.5, 2)


def test_time_to_apply_counts_calendar_days(spark):
    openings = table(spark, "openings", [opening("J1", "2024-01-10 23:59:00")])
    apps = table(spark, "applicants", [applicant("A1", "J1", "2024-01-11 00:01:00")])
    assert reports.time_to_apply(apps, openings, scope()).collect()[0].mean_days == 1.0


def test_weekly_trend_uses_monday_weeks(spark):
    openings = table(spark, "openings", [opening("J1", "2023-12-01 00:00:00")])
    apps = table(spark, "applicants", [
        applicant("A1", "J1", "2024-01-07 10:00:00"),
        applicant("A2", "J1", "2024-01-08 10:00:00", source="Referral"),
    ])
    rows = reports.weekly_trend(apps, openings, scope()).collect()
    assert [(r.week_start, r.total, r.channel) for r in rows] == [
        (dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 1, 8), 1, 0)]


def test_source_share_groups_null_as_unknown(spark):
    openings = table(spark, "openings", [opening("J1", "2023-12-01 00:00:00")])
    apps = table(spark, "applicants", [
        applicant("A1", "J1", "2024-01-05 10:00:00"),
        applicant("A2", "J1", "2024-01-05 11:00:00"),
        applicant("A3", "J1", "2024-01-05 12:00:00", source="Referral"),
        applicant("A4", "J1", "2024-01-05 13:00:00", source=None),
    ])
    rows = {r.source: (r.percent, r.rank) for r in reports.source_share(apps, openings, scope()).collect()}
    assert rows == {"JobBoard": (50.0, 1), "Referral": (25.0, 2), "Unknown": (25.0, 3)}


def test_top_jobs_needs_opening_and_application_in_period(spark):
    openings = table(spark, "openings", [opening("OLD", "2023-12-20 00:00:00"), opening("NEW", "2024-01-03 00:00:00")])
    apps = table(spark, "applicants", [
        applicant("A1", "OLD", "2024-01-05 10:00:00"),
        applicant("A2", "NEW", "2024-01-05 10:00:00"),
        applicant("A3", "NEW", "2024-01-06 10:00:00", source="jobboard"),
    ])
    rows = reports.top_jobs(apps, openings, scope()).collect()
    assert [(r.rank, r.job_id, r.applications, r.channel_applications, r.channel_percent) for r in rows] == [
        (1, "NEW", 2, 1, 50.0)]


def test_recommendations_without_applications(spark):
    openings = table(spark, "openings", [opening("J1", "2023-12-01 00:00:00")])
    apps = table(spark, "applicants", [])
    rows = reports.recommendations(apps, openings, scope()).orderBy("position").collect()
    assert [r.code for r in rows] == ["low_channel_share", "low_volume", "fast_to_apply"]


def test_recommendations_keep_monitoring_at_the_thresholds(spark):
    openings = table(spark, "openings", [opening("J1", "2024-01-01 00:00:00")])
    rows = [applicant(f"A{i}", "J1", "2024-01-15 10:00:00", source="JobBoard" if i < 2 else "Referral")
            for i in range(10)]
    apps = table(spark, "applicants", rows)
    codes = [r.code for r in reports.recommendations(apps, openings, scope()).collect()]
    assert codes == ["keep_monitoring"]


def test_company_filter_with_unknown_company_gives_no_rows(spark):
    openings = table(spark, "openings", [opening("J1", "2023-12-01 00:00:00")])
    apps = table(spark, "applicants", [applicant("A1", "J1", "2024-01-05 10:00:00")])
    assert reports.filter_applicants(apps, openings, scope(company="Nobody")).count() == 0


def test_kpis_keep_applicants_without_opening_in_a_null_row(spark):
    openings = table(spark, "openings", [opening("J1", "2023-12-01 00:00:00"), opening("J2", "2023-12-01 00:00:00",
                                                                                      company="Idle")])
    apps = table(spark, "applicants", [
        applicant("A1", "J1", "2024-01-05 10:00:00"),
        applicant("A2", "Lead Driver", "2024-01-05 10:00:00", source="JobBoard "),
    ])
    rows = {r.company: (r.total, r.channel, r.channel_share) for r in
            reports.application_kpis(apps, openings, scope()).collect()}
    assert rows == {"Acme": (1, 1, 100.0), "Idle": (0, 0, 0.0), None: (1, 0, 0.0)}


def test_unique_candidates_is_close_to_exact(spark):
    openings = table(spark, "openings", [opening("J1", "2023-12-01 00:00:00")])
    rows = [applicant(f"A{i}", "J1", "2024-01-05 10:00:00", email=f" User{i % 700}@Example.com ")
            for i in range(2000)] + [applicant("B", "J1", "2024-01-05 10:00:00", email="")]
    est = reports.unique_candidates_approx(table(spark, "applicants", rows), openings).collect()[0].candidates
    assert abs(est - 700) / 700 <= 0.05


def test_results_do_not_depend_on_partition_count(spark):
    openings = table(spark, "openings", [opening(f"J{i}", "2024-01-02 00:00:00", company=f"C{i % 3}")
                                         for i in range(30)])
    apps = table(spark, "applicants", [applicant(f"A{i}", f"J{i % 30}", "2024-01-05 10:00:00") for i in range(300)])
    one = sorted(reports.top_jobs_per_company(apps.repartition(1), openings.repartition(1), scope()).collect())
    many = sorted(reports.top_jobs_per_company(apps.repartition(7), openings.repartition(5), scope()).collect())
    assert one == many and len(one) == 9


def test_shares_sum_to_one_hundred(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    openings = table(spark, "openings", [opening(f"J{i}", "2023-12-01 00:00:00", company=f"C{i % 2}")
                                         for i in range(4)])

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["JobBoard", "Referral", None, "jobboard", " x"])),
                    min_size=1, max_size=40))
    def check(rows):
        apps = table(spark, "applicants", [applicant(f"A{n}", f"J{j}", "2024-01-05 10:00:00", source=s)
                                           for n, (j, s) in enumerate(rows)])
        shares = reports.source_share(apps, openings, scope()).collect()
        assert abs(sum(r.percent for r in shares) - 100.0) < 1e-9
        assert sorted(r.rank for r in shares) == list(range(1, len(shares) + 1))
        kpis = reports.application_kpis(apps, openings, scope()).collect()
        assert sum(r.total for r in kpis) == len(rows)

    check()
