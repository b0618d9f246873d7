"""Repeated passages, near duplicates and components against plain Python."""

import hashlib
import random
from collections import Counter
from glob import glob
from itertools import combinations

from hireflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from hireflow.llm.repeated_text import repeated_text_digest, without_repeated_text
from hireflow.operators.components import components
from hireflow.sources.storage import shared_dir

DOCS = "doc_id long, text string"


def repeats(rows, length):
    """n_bytes, n_removed, n_spans and the hash of what is kept, by counting all strings of the length."""
    data = {i: (text or "").encode() for i, text in rows}
    seen = Counter(b[k:k + length] for b in data.values() for k in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        cut = set()
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                cut.update(range(k, k + length))
        kept = bytes(x for k, x in enumerate(b) if k not in cut)
        out[i] = (len(b), len(cut), sum(k - 1 not in cut for k in cut), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_text_equals_a_count_of_all_strings(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("ab cé") for _ in range(1800))
    rows = [(0, base), (1, base[50:800] + "x" + base[800:]), (2, "a" * 700), (3, "ab" * 500), (4, None), (5, ""),
            (6, base[300:550]), (7, "q" + base[900:1105] + "z"), (8, "short"), (9, base)]
    rows += [(10 + i, "".join(rng.choice("xyz ") for _ in range(90)) + base[400 + i * 13:610 + i * 14] + str(i)) for i in range(25)]
    got = {r.doc_id: tuple(r)[1:5] for r in repeated_text_digest(spark.createDataFrame(rows, DOCS), 200).collect()}
    assert got == repeats(rows, 200)


def test_only_tables_that_the_result_needs_stay(spark):
    """Found ranges of four rounds and the texts they lie in; the ranges looked at go as soon as they are judged."""
    tables = lambda: set(glob(f"{shared_dir(spark).removeprefix('file:')}/hireflow/repeated-text/*"))
    before, text = tables(), "".join(random.Random(2).choices("abcdef ", k=900))
    docs = spark.createDataFrame([(1, text), (2, text[100:700]), (3, text[:300])], DOCS)
    got = {r.doc_id: r.n_removed for r in repeated_text_digest(docs, 400).collect()}
    assert got == {1: 600, 2: 600, 3: 0} and len(tables() - before) == 5


def test_repeated_rows_are_copies_of_each_other(spark):
    text = "".join(random.Random(1).choice("abcdef ") for _ in range(500))
    docs = spark.createDataFrame([(1, text, 7), (1, text, 8), (None, "once", 9)], f"{DOCS}, row long")
    got = sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in without_repeated_text(docs, 400).collect())
    assert got == [(0, 4, b"once"), (1, 500, b""), (1, 500, b"")]


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert repeated_text_digest(none).count() == 0
    assert near_duplicates(none).count() == 0


def runs_of(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def linked_groups(rows, size, percent):
    """Smallest id that each document reaches, by comparing all pairs."""
    sets, top = {i: runs_of(t, size) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return {i: (len(sets[i]), top[i], top[i] == i) for i in sets}


def changed_copies(rng, n, words, edits):
    vocabulary = [f"w{k}" for k in range(400)]
    base = [rng.choice(vocabulary) for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words)] = rng.choice(vocabulary)
        yield " ".join(copy)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    texts = [t for n, words in ((60, 120), (8, 300), (4, 40), (3, 15)) for t in changed_copies(rng, n, words, 6)]
    texts += [t for _ in range(40) for t in changed_copies(rng, 1, 80, 0)]
    # Made-up odd texts: null, blank, shorter than a run, equal but for case and spaces.
    texts += [None, "", " \n\t", "One two", "one  TWO", "one", "a b c d", "A b\nc d", "x " * 3000, "x " * 2000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, DOCS), 4, 80).collect()}
    assert got == linked_groups(rows, 4, 80)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, "something else altogether and more words", "c"), (None, text, "d")],
                                 f"{DOCS}, component_id string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.component_id for r in left.collect()) == ["a", "c", "d"]


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(k, 7) for k in range(8, 60)]
    edges = spark.createDataFrame(path + star + [(500, 500)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)}
