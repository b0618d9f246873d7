"""Feed rows, XML round trips, audits, board API payloads and ledger updates."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hireflow.config import Settings
from hireflow.operators import syndication
from hireflow.plans.feed import regenerate_feed
from hireflow.sources import feed_xml
from hireflow.sources.storage import new_folder
from tests.conftest import rows_of
from tests.helpers import table, ts

CFG = Settings(site="https://careers.example.com", publisher="Careers Portal")
AS_OF = dt.datetime(2026, 6, 1)


def opening(job_id, **kw):
    row = {"job_id": job_id, "job_title": "Role", "company": "Acme", "status": "Open", "post_enabled": True,
           "created_at": ts("2026-06-01 00:00:00")}
    row.update(kw)
    return row


def test_location_skips_empty_parts(spark):
    o = table(spark, "openings", [opening("J1", city="", state=None, country="Peru")])
    assert syndication.normalize_openings(o, CFG).collect()[0].location == "Peru"


def test_feed_row_without_salary_when_a_bound_is_zero(spark):
    from decimal import Decimal

    o = table(spark, "openings", [opening("J1", lower_range=Decimal("0.00"), upper_range=Decimal("80000.00")),
                                  opening("J2", lower_range=Decimal("50000.00"), upper_range=Decimal("80000.50"))])
    p = table(spark, "postings", [
        {"posting_id": "P1", "job_id": "J1", "status": "Posted", "method": "XML_FEED", "feed_included": False,
         "created_at": ts("2026-06-01 00:00:00")},
        {"posting_id": "P2", "job_id": "J2", "status": "Active", "method": "XML_FEED", "feed_included": False,
         "created_at": ts("2026-06-01 00:00:00")},
        {"posting_id": "P3", "job_id": "GONE", "status": "Active", "method": "XML_FEED", "feed_included": False,
         "created_at": ts("2026-06-01 00:00:00")}])
    rows = {r.posting_id: r for r in syndication.build_feed(p, o, CFG).collect()}
    assert set(rows) == {"P1", "P2"}
    assert rows["P1"].salary is None and rows["P2"].salary == "50000.00-80000.50"
    assert rows["P1"].date == "Mon, 01 Jun 2026 00:00:00 GMT"


def _feed_rows(spark):
    data = [("R&D <b>", "Mon, 01 Jun 2026 00:00:00 GMT", "007", "u", "A & B", "", "line one\n\nline three\r\nend ",
             "Full-time", None),
            ("  Padded title  ", "d", "HR-2", "u2", "C", "Peru", "", "Contract", "1.00-2.00"),
            ("]]> & <![CDATA[x]]>", "d", "HR-3", "u3", "C", "Lima, Peru", "ünïcødé ✓", "Part-time", None)]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in (
        "title", "date", "referencenumber", "url", "company", "city", "description", "jobtype", "salary")))


def test_written_feed_reads_back_unchanged(spark):
    rows = _feed_rows(spark)
    folder = new_folder(spark, "test_feed")
    docs = feed_xml.write_feed(spark, rows.repartition(3), folder, "Pub & Co", "https://x", AS_OF)
    assert docs.agg(F.sum("jobs")).collect()[0][0] == 3
    back = feed_xml.read_feed(feed_xml.read_documents(spark, folder)).select(*rows.columns)
    assert rows_of(back) == rows_of(rows.withColumn("salary", F.col("salary")))
    audit = feed_xml.audit_feeds(feed_xml.read_documents(spark, folder)).collect()
    assert all(r.parsed for r in audit)
    assert all(r.ok for r in audit if r.jobs > 0)


def test_empty_feed_still_has_a_header(spark):
    folder = new_folder(spark, "test_empty_feed")
    docs = feed_xml.write_feed(spark, _feed_rows(spark).where("false"), folder, "P", "https://x", AS_OF).collect()
    assert len(docs) >= 1 and all(d.jobs == 0 for d in docs)
    audit = feed_xml.audit_feeds(feed_xml.read_documents(spark, folder)).collect()
    assert all((r.parsed, r.passed, r.total) == (True, 4, 5) for r in audit)


def test_audit_flags_broken_documents(spark):
    # Made-up feed documents, some deliberately cut off or malformed for the test.
    docs = spark.createDataFrame([
        ("header_only", "<source><publisher>p</publisher><publisherurl/><lastBuildDate>d</lastBuildDate></source>"),
        ("cut", "<source><publisher>p</publisher><job><title>t</ti"),
        ("rss", "<rss><publisher>p</publisher><publisherurl>u</publisherurl><lastBuildDate>d</lastBuildDate>"
                "<job><title>t</title><date>d</date><referencenumber>1</referencenumber><url>u</url>"
                "<company>c</company><city></city></job></rss>"),
    ], "path string, xml string")
    got = {r.path: (r.parsed, r.jobs, r.passed, r.total, r.ok) for r in feed_xml.audit_feeds(docs).collect()}
    assert got["header_only"] == (True, 0, 4, 5, False)
    assert got["cut"] == (False, 0, 0, 12, False)
    assert got["rss"] == (True, 1, 10, 12, False)


def test_read_feed_strips_escaped_cdata(spark):
    docs = spark.createDataFrame([
        ("d", "<source><job><title>&lt;![CDATA[Nurse]]&gt;</title><city></city></job></source>")],
        "path string, xml string")
    r = feed_xml.read_feed(docs).collect()[0]
    assert (r.title, r.city, r.salary, r.jobs) == ("Nurse", "", None, 1)


def test_regenerate_feed_round_trips_the_ledger(spark, sf):
    from hireflow.sources.tables import read_table

    postings, openings = read_table(spark, sf, "postings"), read_table(spark, sf, "openings")
    got = regenerate_feed(spark, postings, openings, CFG, AS_OF, new_folder(spark, "test_regenerate"))
    assert rows_of(got) == rows_of(syndication.build_feed(postings, openings, CFG))


def test_api_payload_maps_employment_types(spark):
    from decimal import Decimal

    o = table(spark, "openings", [
        opening("J1", employment_type="Freelance", lower_range=Decimal("1.00"), upper_range=Decimal("2.50")),
        opening("J2", employment_type=None), opening("J3", employment_type="Part-time"),
        opening("J4", employment_type="full time")])
    got = {r.job_id: json.loads(r.payload) for r in syndication.api_requests(o, CFG).collect()}
    assert {k: v["employmentType"] for k, v in got.items()} == {
        "J1": "FULL_TIME", "J2": "FULL_TIME", "J3": "PART_TIME", "J4": "FULL_TIME"}
    assert got["J1"]["salary"] == {"min": 1.0, "max": 2.5, "currency": "USD"}
    assert "salary" not in got["J2"]


def test_api_results_classification(spark):
    ok = json.dumps({"data": {"createJob": {"job": {"id": "b1", "sourcedPostingId": "s1", "status": "ACTIVE",
                                                    "jobUrl": "u"}, "errors": []}}})
    bad = json.dumps({"data": {"createJob": {"job": None, "errors": [{"message": "a"}, {"message": "b"}]}}})
    r = table(spark, "responses", [
        {"request_id": "1", "posting_id": "P", "job_id": "J", "status_code": 200, "body": ok},
        {"request_id": "2", "posting_id": "P", "job_id": "J", "status_code": 200, "body": bad},
        {"request_id": "3", "posting_id": "P", "job_id": "J", "status_code": 500, "body": None},
        {"request_id": "4", "posting_id": "P", "job_id": "J", "status_code": 200, "body": "{\"data\": {"},
    ])
    got = {x.request_id: (x.success, x.board_job_id, x.message) for x in syndication.api_results(r).collect()}
    assert got == {"1": (True, "b1", None), "2": (False, None, "a; b"), "3": (False, None, "HTTP 500: "),
                   "4": (False, None, "Invalid response")}


def test_any_ledger_row_blocks_posting(spark):
    o = table(spark, "openings", [opening("J1"), opening("J2"), opening("J3", post_enabled=False)])
    p = table(spark, "postings", [{"posting_id": "P1", "job_id": "J1", "status": "Error", "method": "API",
                                   "feed_included": False, "created_at": ts("2026-01-01 00:00:00")}])
    assert [r.job_id for r in syndication.posting_candidates(o, p, CFG).collect()] == ["J2"]
    retry = syndication.posting_candidates(o, p, CFG, retry_statuses=["Error"])
    assert sorted(r.job_id for r in retry.collect()) == ["J1", "J2"]
    off = Settings(auto_post=False)
    assert syndication.posting_candidates(o, p, off).count() == 0
    assert syndication.posting_candidates(o, p, off, manual=True).count() == 2


def test_feed_changes_between_the_two_newest_documents(spark):
    def doc(jobs):
        body = "".join(f"<job><title>{t}</title><referencenumber>{r}</referencenumber></job>" for r, t in jobs)
        return f"<source><publisher>p</publisher>{body}</source>"

    docs = spark.createDataFrame([
        ("a", ts("2026-06-01 00:00:00"), doc([("1", "x"), ("2", "y"), ("3", "z")])),
        ("b", ts("2026-06-02 00:00:00"), doc([("1", "x"), ("2", "Y"), ("4", "w")])),
        # A newer document cut off mid-write, made up for the test; it is ignored.
        ("c", ts("2026-06-03 00:00:00"), "<source><job><title>"),
        ("0", ts("2026-05-01 00:00:00"), doc([("9", "old")])),
    ], "path string, fetched_at timestamp_ntz, xml string")
    got = sorted(tuple(r) for r in feed_xml.feed_changes(docs).collect())
    assert got == [("2", "changed", "Y"), ("3", "removed", "z"), ("4", "added", "w")]


def test_delivery_methods_of_new_ledger_rows(spark):
    import dataclasses

    o = table(spark, "openings", [opening("J1", city="Lima"), opening("J2")])
    drafts = syndication.draft_postings(o, table(spark, "currencies", []), CFG)
    xml = {r.job_id: r for r in syndication.posted_ledger_rows(drafts, CFG, AS_OF).collect()}
    assert all((r.status, r.board_job_id, r.feed_included, r.posted_at, r.error_message) ==
               ("Posted", j, True, AS_OF, None) for j, r in xml.items())
    third = dataclasses.replace(CFG, method="THIRD_PARTY")
    rows = syndication.posted_ledger_rows(syndication.draft_postings(o, table(spark, "currencies", []), third),
                                          third, AS_OF).collect()
    assert all(r.status == "Error" and not r.feed_included and r.error_message for r in rows)
    api = dataclasses.replace(CFG, method="API", api_token="t")
    ok = json.dumps({"data": {"createJob": {"job": {"id": "B1", "jobUrl": "U"}, "errors": []}}})
    responses = table(spark, "responses", [{"request_id": "r1", "posting_id": "JBP-J1", "job_id": "J1",
                                            "status_code": 200, "body": ok, "received_at": ts("2026-06-01 00:00:00")}])
    got = {r.job_id: (r.status, r.board_job_id) for r in syndication.posted_ledger_rows(
        syndication.draft_postings(o, table(spark, "currencies", []), api), api, AS_OF,
        syndication.api_results(responses)).collect()}
    assert got == {"J1": ("Posted", "B1"), "J2": ("Draft", None)}



def test_feed_stays_well_formed_with_control_characters(spark):
    # Text with stray control characters, made up for the test.
    rows = spark.createDataFrame([("Bell\x07 title", "d", "R1", "u", "C", "", "tab\tand\x00nul", "Full-time", None)],
                                 ", ".join(f"{c} string" for c in (
                                     "title", "date", "referencenumber", "url", "company", "city", "description",
                                     "jobtype", "salary")))
    folder = new_folder(spark, "test_control_chars")
    feed_xml.write_feed(spark, rows, folder, "P", "https://x", AS_OF)
    back = feed_xml.read_feed(feed_xml.read_documents(spark, folder)).collect()
    assert [(r.title, r.description) for r in back] == [("Bell title", "tab\tandnul")]


def test_current_feed_is_the_newest_well_formed_document(spark):
    def doc(ref):
        return f"<source><job><title>t</title><referencenumber>{ref}</referencenumber></job></source>"

    docs = spark.createDataFrame([
        ("a", ts("2026-06-01 00:00:00"), doc("A")),
        ("b", ts("2026-06-02 00:00:00"), doc("B")),
        ("c", ts("2026-06-02 00:00:00"), doc("C")),
        # A newer document cut off mid-write, made up for the test.
        ("d", ts("2026-06-03 00:00:00"), "<source><job>"),
    ], "path string, fetched_at timestamp_ntz, xml string")
    assert [r.referencenumber for r in feed_xml.current_feed(docs).collect()] == ["C"]


def test_open_only_candidates(spark):
    o = table(spark, "openings", [opening("J1"), opening("J2", status="Closed")])
    p = table(spark, "postings", [])
    assert sorted(r.job_id for r in syndication.posting_candidates(o, p, CFG).collect()) == ["J1", "J2"]
    assert [r.job_id for r in syndication.posting_candidates(o, p, CFG, open_only=True).collect()] == ["J1"]


def test_touch_sync_stamps_only_rows_with_a_board_id(spark):
    p = table(spark, "postings", [
        {"posting_id": "P1", "job_id": "J1", "board_job_id": "B1", "status": "Posted", "method": "API",
         "feed_included": False, "created_at": ts("2026-01-01 00:00:00"), "last_sync_at": ts("2026-01-02 00:00:00")},
        {"posting_id": "P2", "job_id": "J1", "board_job_id": None, "status": "Error", "method": "API",
         "feed_included": False, "created_at": ts("2026-01-05 00:00:00")},
        {"posting_id": "P3", "job_id": "J2", "board_job_id": "", "status": "Draft", "method": "API",
         "feed_included": False, "created_at": ts("2026-01-01 00:00:00"), "last_sync_at": ts("2026-01-03 00:00:00")},
    ])
    as_of = dt.datetime(2026, 7, 1)
    outcomes, ledger = syndication.touch_sync(p, p.select("job_id"), as_of)
    got = {r.job_id: (r.posting_id, r.success, r.last_sync_at) for r in outcomes.collect()}
    assert got == {"J1": ("P1", True, as_of), "J2": ("P3", False, ts("2026-01-03 00:00:00"))}
    stamps = {r.posting_id: r.last_sync_at for r in ledger.collect()}
    assert stamps == {"P1": as_of, "P2": None, "P3": ts("2026-01-03 00:00:00")}


def test_chosen_number_of_documents_each_with_a_header(spark):
    rows = _feed_rows(spark)
    folder = new_folder(spark, "test_three_docs")
    docs = feed_xml.write_feed(spark, rows, folder, "P", "https://x", AS_OF, documents=3).collect()
    assert len(docs) == 3 and sum(d.jobs for d in docs) == 3
    audit = feed_xml.audit_feeds(feed_xml.read_documents(spark, folder)).collect()
    assert all(r.parsed and r.passed >= 4 for r in audit)


def test_regenerate_feed_flags_the_included_ledger_rows(spark, sf):
    from hireflow.sources.tables import read_table

    postings, openings = read_table(spark, sf, "postings"), read_table(spark, sf, "openings")
    folder = new_folder(spark, "test_regenerate_flags")
    got = regenerate_feed(spark, postings, openings, CFG, AS_OF, folder)
    included = {r.posting_id for r in got.collect()}
    ledger = {r.posting_id: r.feed_included for r in spark.read.parquet(f"{folder}/postings").collect()}
    stored = {r.posting_id: r.feed_included for r in postings.collect()}
    assert set(ledger) == set(stored)
    assert all(ledger[p] for p in included)
    assert all(ledger[p] == stored[p] for p in ledger if p not in included)
