"""The same person under several addresses, on made-up applications."""

import random
import re

from hireflow.operators.candidates import candidate_matches
from tests.helpers import table, ts


def people(rows):
    """Brute force: merge the groups of every two rows that match."""
    plain = lambda v: (v or "").strip(" ").lower()
    features = {r["applicant_id"]: {("e", plain(r["email"])), ("p", r["profile_url"] or ""), ("n", (re.sub("[^0-9]", "", r["phone"] or ""), plain(r["applicant_name"])))}
                for r in rows}
    group = {i: {i} for i in features}
    for a in features:
        for b in features:
            if any(f[1] and all(f[1]) for f in features[a] & features[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
    emails = {r["applicant_id"]: plain(r["email"]) for r in rows}
    return {(i, min(g), len(g), len({emails[k] for k in g} - {""})) for i, g in group.items()}


def test_people_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    pick = lambda *some: rng.choice([None, "", *some])
    rows = [{"applicant_id": f"A{i}", "email": pick(f" M{rng.randint(0, 90)}@x.test", f"m{rng.randint(0, 90)}@x.test "), "profile_url": pick(f"u{rng.randint(0, 150)}"),
             "phone": pick(f"+1 {rng.randint(0, 9)}", f"1-{rng.randint(0, 9)}", "none"), "applicant_name": pick(" ", f"Bo {rng.randint(0, 9)}", f"bo {rng.randint(0, 9)} ")}
            for i in range(150)]
    # A chain in which each only matches the next.
    rows += [{"applicant_id": f"C{i}", "email": f"c{i // 2}@x.test", "profile_url": f"c{(i + 1) // 2}", "phone": None, "applicant_name": None} for i in range(60)]
    rows = [r | {"job_id": "J", "applied_title": "", "status": "Open", "created_at": ts("2026-01-01 00:00:00")} for r in rows]
    got = candidate_matches(table(spark, "applicants", rows)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == people(rows)
    assert ("C7", "C0", 60, 30) in people(rows)
    assert candidate_matches(table(spark, "applicants", [])).count() == 0
