"""Erasure at a candidate's request, on made-up people."""

import json

from hireflow.plans import retention
from hireflow.sources.storage import new_folder
from tests.helpers import table, ts

NOW = ts("2026-03-01 00:00:00")


def test_everything_about_a_person_is_found_and_erased_once(spark):
    person = lambda i, email, **more: {"applicant_id": i, "job_id": "J", "applied_title": "", "status": "Open", "created_at": NOW, "email": email, "phone": "1", **more}
    people = table(spark, "applicants", [person("1", " Ann@x.test "), person("2", "ann@x.test", resume_path="f1"), person("3", "bob@x.test", resume_path="f2"),
                                         person("4", None), person("5", " ")])
    bodies = [("a", {"candidate_email": "ANN@x.test", "resume_url": "u3"}), ("a", {"candidate_email": "ANN@x.test", "resume_url": "u3"}),
              ("a", {"candidate_email": "bob@x.test"}), ("b", {"candidate": {"email": "bob@x.test", "resume_url": "u3"}}), ("c", {"candidate_email": ""})]
    log = table(spark, "envelopes", [{"envelope_id": i, "body": json.dumps(b).encode(), "received_at": NOW} for i, b in bodies] +
                [{"envelope_id": "d", "body": b"ann@x.test", "received_at": NOW}])
    files = table(spark, "resume_files", [{"resume_url": f"u{i}", "path": f"f{i}", "size_bytes": 1, "fetched_at": NOW} for i in (1, 2, 3, 3)])
    asked = spark.createDataFrame([("ann@X.test ",), ("ANN@x.test",), (None,), ("",), ("nobody@x.test",)], "email string")

    folder = new_folder(spark, "test_erasure")
    found = retention.erase_candidates(spark, asked, people, log, files, folder).collect()
    expected = {("applicants", "1"), ("applicants", "2"), ("envelopes", "a"), ("resume_files", "f1"), ("resume_files", "f3")}
    assert len(found) == 5 and {tuple(r) for r in found} == {("ann@x.test", *r) for r in expected}

    next_people, next_log = (spark.read.parquet(f"{folder}/{t}") for t in ("applicants", "envelopes"))
    assert next_people.columns == people.columns and next_log.columns == log.columns
    assert {r.applicant_id: (r.email, r.phone) for r in next_people.collect()} == {
        "1": (None, None), "2": (None, None), "3": ("bob@x.test", "1"), "4": (None, "1"), "5": (" ", "1")}
    left = sorted((r.envelope_id, bytes(r.body)) for r in next_log.collect())
    assert left == sorted([("a", b""), ("a", b""), *[(i, json.dumps(b).encode()) for i, b in bodies[2:]], ("d", b"ann@x.test")])
    assert {r.path for r in spark.read.parquet(f"{folder}/resume_files_to_delete").collect()} == {"f1", "f3"}
    assert retention.erase_candidates(spark, asked, next_people, next_log, files, new_folder(spark, "test_erasure")).count() == 0
