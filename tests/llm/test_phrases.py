"""Phrase mining against counts in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from hireflow.llm import phrases
from hireflow.llm.phrases import MisraGries, collocations

DOCS = "lang string, text string"


def plainly_mined(rows, longest, least, percent, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            own.update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, own in counts.items():
        common = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in common.items():
            if any(100 * b >= percent * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in common.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def made_up_texts(seed, n):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "New", "york", "CITY", "été", "x", "a-b", "漢字", "\x1c", "don't"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "!", " : ", " "]
    return [(rng.choice(["en", "en", "fr", None, ""]), "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for _ in range(n)]


def test_phrases_equal_plain_counts(spark, monkeypatch):
    # Small partitions, so that summaries overflow.
    monkeypatch.setattr(phrases, "PARTITION_MASS", 500)
    rows = [*made_up_texts(1, 300), ("en", None), ("en", ""), (None, "new york city " * 2000), *[("de", "guten Morgen zusammen")] * 12]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], f"{DOCS}, n long, phrase string").repartition(5)
    for longest, top in ((3, 2000), (4, 7)):
        got = sorted(tuple(r) for r in collocations(docs, longest, 10, 50, top).collect())
        assert got == plainly_mined(rows, longest, 10, 50, top)


def test_large_counts_stay_exact(spark):
    """Products of counts beyond 64 bits, as whole numbers."""
    a, left, right = 3_000_000_019, 3_000_000_037, 3_000_000_091
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (left * right)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(spark.createDataFrame([("en", None), ("en", "one two")], DOCS)).count() == 0


def test_summaries_keep_frequent_items():
    rng = np.random.default_rng(2)
    items = np.concatenate([rng.integers(0, 10**6, 20_000), np.repeat(np.arange(30), 101)]).astype(np.uint64)
    rng.shuffle(items)
    summary = MisraGries(len(items) // 101 + 1)
    for part in np.array_split(items, 60):
        summary.merge(*np.unique(part, return_counts=True))
        assert summary.held <= 2 * summary.capacity + len(part)
    found = summary.frequent(101)
    assert set(range(30)) == set(found.tolist())
