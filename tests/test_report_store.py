"""Daily figures that deliveries add to, on made-up applications."""

import datetime as dt
import random

from hireflow.config import Period
from hireflow.plans import report_store as store
from hireflow.sources.storage import new_folder
from tests.helpers import table

MAY = Period(dt.date(2026, 5, 1), dt.date(2026, 5, 31))


def expected(applicants, openings, period):
    """The report by plain counting."""
    owner = {o["job_id"]: o for o in openings}
    rows = [(owner[a["job_id"]], a) for a in applicants
            if a["job_id"] in owner and period.start <= a["created_at"].date() <= period.end]
    out = {}
    for company in {o["company"] for o, _ in rows}:
        mine = [(o, a) for o, a in rows if o["company"] == company]
        days = sorted(d for o, a in mine if (d := (a["created_at"].date() - o["created_at"].date()).days) >= 0)
        at = lambda percent: days[-(-len(days) * percent // 100) - 1] if days else None
        people = {a["email"].strip().lower() for _, a in mine if (a["email"] or "").strip()}
        out[company] = (len(mine), sum(a["source"] == "Board" for _, a in mine), len(people), at(50), at(90))
    return out


def report(spark, folder, period=MAY):
    rows = store.period_report(store.stored_figures(spark, folder), period).collect()
    return {r.company: (r.applications, r.channel_applications, round(r.candidates), r.median_days, r.p90_days) for r in rows}


def test_reports_equal_plain_counts_after_every_delivery(spark):
    rng = random.Random(4)
    noon = lambda month, day: dt.datetime(2026, month, day, rng.randint(0, 23), 59)
    openings = [{"job_id": f"J{i}", "company": f"C{i % 3}", "created_at": noon(rng.choice([4, 5]), rng.randint(1, 30))} for i in range(8)]
    openings.append({"job_id": "late", "company": "Only early applications", "created_at": noon(6, 1)})
    rows = [{"applicant_id": f"A{i}", "job_id": rng.choice([f"J{i % 9}", "J0", "late"]), "created_at": noon(rng.choice([4, 5, 5, 6]), rng.randint(1, 30)),
             "email": rng.choice([None, "", f" X{rng.randint(0, 60)}@x.test", f"x{rng.randint(0, 60)}@X.test"]), "source": rng.choice([None, "Board", "board"])}
            for i in range(400)]
    jobs, folder = table(spark, "openings", openings), new_folder(spark, "test-report-store")
    assert report(spark, folder) == {}
    for k in range(4):
        new = table(spark, "applicants", rows[k::4])
        assert store.add_delivery(folder, f"day/{k}", new, jobs, "Board")
        assert not store.add_delivery(folder, f"day/{k}", new, jobs, "Board")
        if k in (1, 2):
            store.merge(spark, folder)
        arrived = [r for i, r in enumerate(rows) if i % 4 <= k]
        assert report(spark, folder) == expected(arrived, openings, MAY)
    assert not store.add_delivery(folder, "day/0", table(spark, "applicants", rows[::4]), jobs, "Board")
    week = Period(dt.date(2026, 4, 6), dt.date(2026, 4, 12))
    assert report(spark, folder, week) == expected(rows, openings, week)
    assert expected(rows, openings, MAY)["Only early applications"][3] is None


def test_unfinished_writes_do_not_count(spark):
    jobs = table(spark, "openings", [{"job_id": "J", "company": "C", "created_at": dt.datetime(2026, 5, 1)}])
    one = table(spark, "applicants", [{"applicant_id": "A", "job_id": "J", "created_at": dt.datetime(2026, 5, 3)}])
    folder = new_folder(spark, "test-report-store")
    # What a job leaves that was lost between its files and its end.
    figures = store.daily_figures(one, jobs, "Board")
    for place in ("deliveries/a/lost", "merged/1/lost"):
        figures.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/{place}")
    assert report(spark, folder) == {}
    assert store.add_delivery(folder, "a", one, jobs, "Board")
    store.merge(spark, folder)
    assert report(spark, folder) == {"C": (1, 0, 0, 2, 2)}
