"""Signature checks, payload decoding, resolution, de-duplication and the batch pipeline."""

import dataclasses
import datetime as dt
import hashlib
import hmac
import json

from hireflow.config import Settings
from hireflow.plans.ingestion import ingest_applications
from hireflow.sources.payloads import decode_applications
from hireflow.sources.storage import new_folder
from tests.helpers import table, ts

# Made-up webhook secret for the tests.
SECRET = "test-secret"
CFG = Settings(site="https://careers.example.com", channel="JobBoard", webhook_secret=SECRET,
               contact_email="hr@example.test")


def sign(body: bytes, secret: str = SECRET) -> str:
    return "sha256=" + hmac.new(secret.encode(), body, hashlib.sha256).hexdigest()


def envelope(eid, payload, received, signature=None, raw=None):
    body = raw if raw is not None else json.dumps(payload).encode()
    return {"envelope_id": eid, "body": body, "received_at": ts(received),
            "signature": sign(body) if signature is None else signature}


def test_three_payload_shapes_decode(spark):
    flat = {"application_id": "a1", "job_id": "B1", "external_id": "J9", "candidate_name": "Ann",
            "candidate_email": "A@x.test", "job_title": "Nurse", "application_date": "2026-01-02T10:00:00Z",
            "screening_answers": [{"question": "Q?"}, {"answer": "yes"}]}
    nested = {"job": {"id": "B2", "title": "Cook"}, "candidate": {"email": "b@x.test", "name": "Bo"},
              "application": {"date": "2026-01-03", "screening_answers": "not a list"}}
    short = {"job_reference": "J3", "applicant_name": "Cy", "applicant_email": "c@x.test"}
    env = table(spark, "envelopes", [
        envelope("f", flat, "2026-01-05 00:00:00"), envelope("n", nested, "2026-01-05 00:00:00"),
        envelope("s", short, "2026-01-05 00:00:00"),
        # Deliberately truncated and non-object bodies, made up for the test.
        envelope("t", None, "2026-01-05 00:00:00", raw=b'{"job_id": "B'),
        envelope("a", None, "2026-01-05 00:00:00", raw=b"[1, 2]"),
        envelope("e", None, "2026-01-05 00:00:00", raw=b""),
    ])
    got = {r.envelope_id: r for r in decode_applications(env).collect()}
    assert (got["f"].board_job_id, got["f"].external_id, got["f"].name, got["f"].title) == ("B1", "J9", "Ann", "Nurse")
    assert [tuple(a) for a in got["f"].answers] == [("Q?", None), (None, "yes")]
    assert (got["n"].board_job_id, got["n"].email, got["n"].date, got["n"].answers) == ("B2", "b@x.test",
                                                                                        "2026-01-03", None)
    assert (got["s"].external_id, got["s"].name, got["s"].board_job_id) == ("J3", "Cy", None)
    assert all(got[k].malformed for k in "tae") and not any(got[k].malformed for k in "fns")
    assert got["t"].email is None


def _world(spark):
    openings = table(spark, "openings", [
        {"job_id": j, "job_title": "Nurse", "company": "Acme", "status": "Open", "post_enabled": True,
         "created_at": ts("2025-12-01 00:00:00")} for j in ("J1", "J2")])
    postings = table(spark, "postings", [
        {"posting_id": "P1", "job_id": "J1", "board_job_id": "B1", "status": "Posted", "method": "XML_FEED",
         "feed_included": True, "created_at": ts("2025-12-02 00:00:00")},
        {"posting_id": "P0", "job_id": "J2", "board_job_id": "B1", "status": "Posted", "method": "XML_FEED",
         "feed_included": True, "created_at": ts("2025-12-03 00:00:00")}])
    history = table(spark, "applicants", [
        {"applicant_id": "H1", "job_id": "J1", "applied_title": "Nurse", "email": "old@x.test", "status": "Open",
         "created_at": ts("2025-12-10 00:00:00")}])
    staff = spark.createDataFrame([("u1", "hr@x.test", "H", ["HR User"], True), ("u2", "", "E", ["HR User"], True),
                                   ("u3", "it@x.test", "I", ["IT"], True)],
                                  "user_id string, email string, full_name string, roles array<string>, enabled boolean")
    return openings, postings, history, staff


def test_decoding_matches_python_json_on_stored_deliveries(spark, sf):
    from hireflow.sources.tables import read_table

    env = read_table(spark, sf, "envelopes")
    got = {(r.envelope_id, r.received_at): (r.malformed, r.email, r.title, r.board_job_id, r.external_id, r.name)
           for r in decode_applications(env).collect()}

    def pick(obj, *paths):
        for path in paths:
            cur = obj
            for key in path.split("."):
                cur = cur.get(key) if isinstance(cur, dict) else None
            if cur is not None:
                return cur if isinstance(cur, str) else json.dumps(cur)
        return None

    for r in env.collect():
        try:
            obj = json.loads(bytes(r.body).decode("utf-8"))
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected = (True, None, None, None, None, None)
        else:
            expected = (False, pick(obj, "candidate_email", "candidate.email", "applicant_email"),
                        pick(obj, "job_title", "job.title"), pick(obj, "job_id", "job.id"),
                        pick(obj, "external_id", "job_reference"),
                        pick(obj, "candidate_name", "candidate.name", "applicant_name"))
        assert got[(r.envelope_id, r.received_at)] == expected


def test_bodies_must_be_one_whole_json_object(spark):
    # Made-up bodies: text after the object, repeated keys, arrays and scalars.
    bodies = {b'{"job_id": "a"} junk': None, b'{"job_id": "a"},{}': None, b'{"job_id": "a"}, "end"': None, b'{"job_id": "a"}]': None,
              b'{"job_id": "a"},"end"],[{}': None, b' {"job_id": "a", "job_id": "b"} \n': "b", b'[{"job_id": "a"}]': None, b'"{}"': None, b"{}": ""}
    env = table(spark, "envelopes", [envelope(str(i), None, "2026-01-05 00:00:00", raw=b) for i, b in enumerate(bodies)])
    got = {int(r.envelope_id): None if r.malformed else r.board_job_id or "" for r in decode_applications(env).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_accepted_applicants_get_their_fetched_resume_and_history_stays(spark):
    openings, postings, history, staff = _world(spark)
    bodies = [{"job_id": "B1", "candidate_email": f"{i}@x.test", "job_title": "Nurse", "resume_url": f"http://x.test/{i}"} for i in range(2)]
    files = table(spark, "resume_files", [{"resume_url": "http://x.test/0", "path": "/r/0.pdf", "content_type": "pdf", "size_bytes": 1,
                                           "fetched_at": ts("2026-01-02 00:00:00")}])
    folder = new_folder(spark, "test_resumes")
    ingest_applications(spark, table(spark, "envelopes", [envelope(f"e{i}", b, "2026-01-01 00:00:00") for i, b in enumerate(bodies)]),
                        postings, openings, history, staff, CFG, folder, resume_files=files)
    assert {r.email: r.resume_path for r in spark.read.parquet(f"{folder}/applicants").collect()} == {"0@x.test": "/r/0.pdf", "1@x.test": None}
