"""Hand-made rows with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

from hireflow.config import Period, Settings
from hireflow.operators import candidates, experiments, health, reports, snapshots, syndication
from hireflow.plans import experiments as ab_plan
from hireflow.plans import feed as feed_plan
from hireflow.plans import repost, retention
from hireflow.sources.feed_xml import read_written_jobs
from hireflow.sources.storage import new_folder
from tests.helpers import table, ts

JAN = ts("2026-01-01 00:00:00")


def openings(spark, *rows):
    return table(spark, "openings", [{"job_title": "T", "company": "Acme", "status": "Open", "post_enabled": True,
                                      "created_at": JAN, "modified_at": JAN} | r for r in rows])


def postings(spark, *rows):
    return table(spark, "postings", [{"status": "Posted", "method": "XML_FEED", "feed_included": True, "created_at": JAN} | r
                                     for r in rows])


def applicants(spark, *rows):
    return table(spark, "applicants", [{"job_id": "J1", "applied_title": "T", "status": "Open", "created_at": JAN} | r
                                       for r in rows])


def test_newest_rows_first(spark):
    days = [ts(f"2026-01-{d:02d} 00:00:00") for d in range(1, 8)]
    people = applicants(spark, *[{"applicant_id": f"A{i}", "source": "JobBoard", "created_at": d} for i, d in enumerate(days)],
                        {"applicant_id": "other", "source": "jobboard", "created_at": ts("2026-02-01 00:00:00")})
    assert [r.applicant_id for r in reports.recent_applicants(people, "JobBoard", k=2).collect()] == ["A6", "A5"]
    ledger = postings(spark, *[{"posting_id": f"P{i}", "job_id": "J", "created_at": d} for i, d in enumerate(days)])
    assert [r.posting_id for r in health.recent_postings(ledger, k=3).collect()] == ["P6", "P5", "P4"]


def test_headline_counts(spark):
    ledger = postings(spark, {"posting_id": "1", "job_id": "a"}, {"posting_id": "2", "job_id": "b", "status": "Error"},
                      {"posting_id": "3", "job_id": "c", "status": "Draft"})
    people = applicants(spark, {"applicant_id": "1", "source": "JobBoard"}, {"applicant_id": "2", "source": None})
    assert sorted(reports.integration_stats(ledger, people, "JobBoard").first()) == [1, 1, 1, 3]


def test_ledger_against_openings(spark):
    jobs = openings(spark, {"job_id": "J1"}, {"job_id": "J2", "status": "Closed"}, {"job_id": "J3"})
    ledger = postings(spark, {"posting_id": "1", "job_id": "J1"}, {"posting_id": "2", "job_id": "J2"},
                      {"posting_id": "3", "job_id": "gone"}, {"posting_id": "4", "job_id": "J2", "status": "Removed"})
    assert [r.posting_id for r in health.orphan_postings(ledger, jobs).collect()] == ["3"]
    assert [r.posting_id for r in health.closed_but_live(ledger, jobs).collect()] == ["2"]
    assert {r.job_id for r in health.posting_status(jobs, ledger).collect()} == {"J1", "J2", "J3"}


def test_failed_rows_of_flagged_openings_wait_for_a_retry(spark):
    jobs = openings(spark, {"job_id": "J1"}, {"job_id": "J2", "post_enabled": False})
    ledger = postings(spark, {"posting_id": "1", "job_id": "J1", "status": "Error"}, {"posting_id": "2", "job_id": "J2", "status": "Error"},
                      {"posting_id": "3", "job_id": "J1"})
    responses = table(spark, "responses", [{"request_id": str(i), "posting_id": "1", "job_id": "J1", "status_code": 500 + i, "body": "no",
                                            "received_at": ts(f"2026-01-0{i + 1} 00:00:00")} for i in range(2)])
    rows = syndication.posting_retry_queue(ledger, jobs, syndication.api_results(responses)).collect()
    assert [(r.posting_id, r.attempts, r.last_message) for r in rows] == [("1", 2, "HTTP 501: no")]


def test_stored_people_who_applied_twice(spark):
    people = applicants(spark, {"applicant_id": "1", "email": "A@x.test "}, {"applicant_id": "2", "email": "a@x.test", "job_id": "J2"},
                        {"applicant_id": "3", "email": "a@x.test", "applied_title": "Other"}, {"applicant_id": "4", "email": None},
                        {"applicant_id": "5", "email": None})
    rows = reports.duplicate_applicant_groups(people).collect()
    assert [(r.email, r.rows, r.first_applicant_id, r.job_ids) for r in rows] == [("a@x.test", 2, "1", ["J1", "J2"])]
    # One candidate counts once per company, however many openings they applied to.
    jobs = openings(spark, {"job_id": "J1"}, {"job_id": "J2"})
    assert [(r.company, round(r.candidates)) for r in reports.unique_candidates_approx(people, jobs).collect()] == [("Acme", 1)]


def test_newest_change_of_an_opening_wins(spark):
    change = lambda seq, job, title: {"seq": seq, "job_id": job, "job_title": title, "origin": "user", "change_type": "update", "company": "Acme",
                                      "changed_at": ts("2026-02-01 00:00:00"), "status": "Open", "post_enabled": True, "created_at": JAN}
    changes = table(spark, "opening_changes", [change(1, "J1", "one"), change(3, "J1", "three"), change(2, "J1", "two"),
                                               change(3, "J1", "three"), change(4, "J9", "new")])
    merged = snapshots.merge_opening_changes(openings(spark, {"job_id": "J1"}, {"job_id": "J2"}), changes)
    assert {r.job_id: r.job_title for r in merged.collect()} == {"J1": "three", "J2": "T", "J9": "new"}


def test_report_counts_every_application_of_an_opening(spark):
    jobs = openings(spark, {"job_id": "J1"}, {"job_id": "J2", "created_at": ts("2025-01-01 00:00:00")})
    people = applicants(spark, {"applicant_id": "1", "source": "JobBoard"}, {"applicant_id": "2", "source": "Fair"})
    rows = reports.integration_report(jobs, postings(spark, {"posting_id": "P", "job_id": "J1"}), people,
                                      Period(dt.date(2026, 1, 1), dt.date(2026, 1, 31)), "JobBoard").collect()
    assert [(r.job_id, r.posting_id) for r in rows] == [("J1", "P")] and {1, 2} <= set(rows[0])


def test_conclusions_follow_the_chi_square_rule(spark):
    day = dt.date(2026, 1, 1)
    campaigns = table(spark, "campaigns", [{"campaign_id": "C", "test_name": "n", "status": "Completed", "test_variable": "Job Title", "traffic_split": 50,
                                            "a_job_id": "JA", "b_job_id": "JB", "start_date": day, "end_date": day, "created_at": JAN}])
    people = applicants(spark, *[{"applicant_id": f"{j}{i}", "job_id": j} for j, n in (("JA", 30), ("JB", 10), ("J1", 5)) for i in range(n)])
    metrics = experiments.variant_metrics(campaigns, people)
    row = experiments.ab_conclusions(campaigns, experiments.ab_significance(metrics)).first()
    assert (row.a_applications, row.b_applications, row.winner, row.gap, row.advice) == (30, 10, "Variant A", 20.0, "use_variant_a")


def test_applications_of_one_address_make_one_profile(spark):
    jobs = openings(spark, {"job_id": "J1"}, {"job_id": "J2", "company": "Beta"})
    later = ts("2026-01-05 00:00:00")
    people = applicants(spark, {"applicant_id": "1", "email": "Ann@x.test", "phone": "1", "applicant_name": "Ann"},
                        {"applicant_id": "2", "email": " ann@x.test", "job_id": "J2", "created_at": later, "applicant_name": "Ann B", "status": "Accepted"},
                        {"applicant_id": "3", "email": "ann@X.test ", "job_id": "gone"}, {"applicant_id": "4", "email": " "}, {"applicant_id": "5"})
    rows = candidates.candidate_profiles(people, jobs).collect()
    assert [tuple(r) for r in rows] == [("ann@x.test", "Ann B", "1", None, 3, ["Acme", "Beta"], JAN, later, True)]


def test_traffic_is_compared_with_the_split(spark):
    day, other = dt.date(2026, 1, 2), dt.date(2026, 2, 1)
    test = lambda i, split: {"campaign_id": i, "test_name": "n", "status": "Active", "test_variable": "Job Title", "traffic_split": split,
                             "a_job_id": f"A{i}", "b_job_id": f"B{i}", "start_date": day, "end_date": day, "created_at": JAN}
    campaigns = table(spark, "campaigns", [test("1", 50), test("2", 50), test("3", 50), test("4", 100), test("5", 100)])
    counts = [("A1", day, 300), ("A1", day, 300), ("B1", day, 400), ("B1", other, 200), ("A2", day, 520), ("B2", day, 480), ("A4", day, 5), ("A5", day, 5), ("B5", day, 1)]
    views = table(spark, "views", [{"job_id": j, "day": d, "views": n} for j, d, n in counts])
    got = {(r.campaign_id, r.variant): (r.views, r.share, r.configured, r.chi2 and round(r.chi2, 9), r.mismatch) for r in experiments.traffic_split_check(campaigns, views).collect()}
    assert got["1", "A"] == (600, 60.0, 50, 40.0, True) and got["1", "B"] == (400, 40.0, 50, 40.0, True)
    assert got["2", "A"][3:] == (1.6, False) and got["3", "B"] == (0, None, 50, None, False)
    assert got["4", "A"] == (5, 100.0, 100, None, False) and got["5", "B"][2:] == (0, None, True) and len(got) == 10


def test_chosen_and_failed_openings_are_posted_once(spark):
    jobs = openings(spark, {"job_id": "J1", "post_enabled": False}, {"job_id": "J2"}, {"job_id": "J3"}, {"job_id": "J4"})
    ledger = postings(spark, {"posting_id": "1", "job_id": "J2", "status": "Error", "error_message": "first"},
                      {"posting_id": "2", "job_id": "J2", "status": "Failed", "error_message": "second"},
                      {"posting_id": "3", "job_id": "J3", "status": "Error"}, {"posting_id": "4", "job_id": "J3", "status": "Removed"})
    cfg, as_of, money = Settings(site="https://x.test"), dt.datetime(2026, 6, 1), table(spark, "currencies", [])
    chosen = spark.createDataFrame([("J1",), ("J1",), ("J2",), ("none",)], "job_id string")
    first, second, third = (new_folder(spark, "test_repost") for _ in range(3))
    got = {r.job_id: (r.success, r.outcome, r.board_job_id) for r in repost.post_chosen_openings(spark, chosen, jobs, ledger, money, cfg, as_of, first).collect()}
    assert got == {"J1": (True, "posted", "J1"), "J2": (False, "already_posted", None), "none": (False, "unknown_opening", None)}
    assert [r.referencenumber for r in read_written_jobs(spark, f"{first}/feed").collect()] == ["J1"]
    rows = repost.retry_failed_postings(spark, jobs, ledger, money, cfg, as_of, second).collect()
    assert [(r.job_id, r.attempts, r.last_posting_id, r.last_error, r.status) for r in rows] == [("J2", 2, "2", "second", "Posted")]
    grown = spark.read.parquet(f"{second}/postings")
    assert grown.count() == 5 == grown.select("posting_id").distinct().count()
    assert repost.retry_failed_postings(spark, jobs, grown, money, cfg, as_of, third).count() == 0


def test_views_turn_into_accepted_candidates(spark):
    day, period = dt.date(2026, 1, 1), Period(dt.date(2026, 1, 1), dt.date(2026, 1, 31))
    jobs = openings(spark, {"job_id": "J1"}, {"job_id": "J2"}, {"job_id": "J3", "company": "acme"}, {"job_id": "J4", "company": "None"})
    views = table(spark, "views", [{"job_id": j, "day": d, "views": n} for j, d, n in (
        ("J1", day, 4), ("J1", day, 4), ("J2", dt.date(2026, 1, 31), 2), ("J2", dt.date(2026, 2, 1), 50), ("gone", day, 9))])
    people = applicants(spark, {"applicant_id": "1"}, {"applicant_id": "2", "status": "Accepted"}, {"applicant_id": "3", "status": "Replied"},
                        {"applicant_id": "4", "job_id": "J2"}, {"applicant_id": "5", "job_id": "J3"}, {"applicant_id": "6", "job_id": "gone"},
                        {"applicant_id": "7", "created_at": ts("2026-02-01 00:00:00")})
    got = {tuple(r) for r in reports.conversion_funnel(jobs, views, people, period).collect()}
    assert got == {("Acme", 10, 4, 2, 1, 40.0, 50.0, 25.0), ("acme", 0, 1, 0, 0, 0.0, 0.0, 0.0), ("None", 0, 0, 0, 0, 0.0, 0.0, 0.0)}


def test_every_missing_job_has_its_first_reason(spark):
    full = {"description": "d", "city": "Ulm"}
    jobs = openings(spark, *[full | {"job_id": f"J{i}"} | more for i, more in enumerate((
        {}, {"post_enabled": False}, {"status": "Closed"}, {}, {}, {}, {"city": ""}, {}, {}))])
    later = ts("2026-01-02 00:00:00")
    ledger = postings(spark, {"posting_id": "a", "job_id": "J4", "status": "Removed"},
                      {"posting_id": "b", "job_id": "J4", "status": "Error", "error_message": "no", "created_at": later},
                      {"posting_id": "c", "job_id": "J5", "status": "Error"}, {"posting_id": "d", "job_id": "J5", "status": "Removed"},
                      {"posting_id": "e", "job_id": "J6"}, {"posting_id": "f", "job_id": "J7"},
                      {"posting_id": "g", "job_id": "J8"}, {"posting_id": "h", "job_id": "J8", "status": "Error", "created_at": later})
    listed = spark.createDataFrame([("J0",), (None,)], "referencenumber string")
    got = {r.job_id: tuple(r)[1:] for r in health.explain_missing_jobs(jobs, ledger, listed).collect()}
    assert got == {"J1": ("not_flagged", None, None, None), "J2": ("not_open", None, None, None), "J3": ("never_posted", None, None, None),
                   "J4": ("failed", "b", "Error", "no"), "J5": ("not_live", "d", "Removed", None), "J6": ("incomplete", "e", "Posted", None),
                   "J7": ("feed_outdated", "f", "Posted", None), "J8": ("feed_outdated", "h", "Error", None)}


def test_audit_trail_lists_each_changed_field(spark):
    jobs = openings(spark, {"job_id": "J1", "city": "Ulm"}, {"job_id": "J2"})
    change = lambda seq, job, **more: {"seq": seq, "origin": "user", "change_type": "update", "changed_at": JAN, "job_id": job, "job_title": "T",
                                       "company": "Acme", "status": "Open", "post_enabled": True, "created_at": JAN, "city": "Ulm"} | more
    changes = table(spark, "opening_changes", [
        change(3, "J1", city=""), change(1, "J1", lower_range=Decimal("10.00")), change(1, "J1", lower_range=Decimal("10.00")),
        change(2, "J1", lower_range=Decimal("10.00"), post_enabled=False), change(9, "J1", city=None), change(4, "J9", city=None)])
    expected = {(1, "lower_range", None, "10.00"), (2, "post_enabled", "true", "false"), (3, "post_enabled", "false", "true"),
                (3, "lower_range", "10.00", None), (3, "city", "Ulm", ""), (9, "city", "", None), (4, "job_title", None, "T"),
                (4, "company", None, "Acme"), (4, "status", None, "Open"), (4, "post_enabled", None, "true")}
    for width in (1, 2, 100):
        rows = snapshots.opening_audit_trail(jobs, changes, width).collect()
        assert len(rows) == len(expected) and {(r.seq, r.field, r.old_value, r.new_value) for r in rows} == expected


def test_old_personal_data_is_stripped_everywhere(spark):
    cutoff, before = ts("2026-03-03 00:00:00"), ts("2026-03-02 23:59:59")
    people = applicants(spark, *[{"applicant_id": i, "email": "ann@x.test", "phone": "1", "source": "Fair", "created_at": t} for i, t in (("1", before), ("2", cutoff))])
    log = table(spark, "envelopes", [{"envelope_id": i, "body": b"{}", "received_at": t} for i, t in (("1", before), ("2", cutoff))])
    files = table(spark, "resume_files", [{"resume_url": "u", "path": i, "size_bytes": 1, "fetched_at": t} for i, t in (("1", before), ("2", cutoff))])
    for _ in range(2):
        folder = new_folder(spark, "test_retention")
        rows = retention.anonymize_applicants(spark, people, log, files, dt.datetime(2026, 6, 1), 90, folder).collect()
        assert {(r.applicant_id, r.anonymized, r.email, r.phone, r.source) for r in rows} == {("1", True, None, None, "Fair"), ("2", False, "ann@x.test", "1", "Fair")}
        people, log = (spark.read.parquet(f"{folder}/{name}") for name in ("applicants", "envelopes"))
        assert {(r.envelope_id, bytes(r.body)) for r in log.collect()} == {("1", b""), ("2", b"{}")}
        assert [r.path for r in spark.read.parquet(f"{folder}/resume_files_to_delete").collect()] == ["1"]


def test_a_day_of_ab_tests_can_run_twice(spark):
    day = dt.date(2026, 1, 1)
    test = lambda i, **more: {"campaign_id": i, "test_name": "n", "test_variable": "Job Title", "traffic_split": 50, "base_job_id": "J1",
                              "start_date": day, "end_date": day, "created_at": JAN} | more
    campaigns = table(spark, "campaigns", [test("1", status="Active"), test("2", status="Active", base_job_id="gone"), test("4", status="Planning"),
                                           test("3", status="Completed", a_job_id="JA", b_job_id="JB"), test("5", status="Completed")])
    people = applicants(spark, *[{"applicant_id": f"{j}{i}", "job_id": j} for j, n in (("JA", 30), ("JB", 10)) for i in range(n)])
    views = table(spark, "views", [{"job_id": j, "day": d, "views": 50} for j, d in (("JA", day), ("JA", day), ("JB", day), ("JB", dt.date(2026, 1, 2)))])
    jobs = openings(spark, {"job_id": "J1"})
    for first in (True, False):
        folder = new_folder(spark, "test_ab_day")
        rows = {r.campaign_id: r for r in ab_plan.run_ab_tests(spark, campaigns, jobs, people, views, folder).collect()}
        assert {i: r.action for i, r in rows.items()} == {"1": "launched" if first else None, "2": "rejected", "3": "completed", "4": None, "5": "completed"}
        done = rows["3"]
        assert (done.a_views, done.a_conversion, done.b_views, done.b_conversion, done.winner, done.significant) == (100, 30.0, 50, 20.0, "No Significant Difference", False)
        # Expected 26.67 and 13.33 applications: chi-square 3.33^2 / 26.67 + 3.33^2 / 13.33 = 1.25.
        assert abs(done.confidence - 1.25 / 3.84 * 95) < 1e-9 and rows["5"].a_views == 0 and rows["4"].winner is None
        campaigns, jobs = spark.read.parquet(f"{folder}/campaigns"), spark.read.parquet(f"{folder}/launch/openings")
        assert jobs.count() == 3 and rows["1"].a_job_id != rows["1"].b_job_id


def test_nightly_sync_lists_changed_and_new_jobs(spark):
    jobs = openings(spark, {"job_id": "J1"}, {"job_id": "J2", "post_enabled": False})
    changes = table(spark, "opening_changes", [{"seq": i, "origin": "import", "change_type": "insert", "changed_at": JAN, "job_id": j, "job_title": t, "company": "Acme",
                                                "status": "Closed", "post_enabled": True, "created_at": JAN} for i, j, t in ((1, "J1", "new title"), (2, "J3", "third"))])
    ledger = postings(spark, {"posting_id": "1", "job_id": "J1"}, {"posting_id": "2", "job_id": "J1", "status": "Active"}, {"posting_id": "3", "job_id": "gone"})
    for added in (True, False):
        folder = new_folder(spark, "test_sync")
        rows = feed_plan.sync_board(spark, jobs, changes, ledger, table(spark, "currencies", []), Settings(), dt.datetime(2026, 7, 1), folder).collect()
        assert {(r.referencenumber, r.posting_id, r.added, r.title) for r in rows} == {
            ("J1", "1", False, "new title"), ("J1", "2", False, "new title"), ("J3", None if added else "JBP-J3", added, "third")}
        jobs, ledger = spark.read.parquet(f"{folder}/posted/openings"), spark.read.parquet(f"{folder}/board/postings")
        assert {r.job_id: r.board_job_id for r in jobs.collect()} == {"J1": None, "J2": None, "J3": "J3"}
