"""Personal data, quality rules, toxicity, decontamination, URLs and WARC derivatives."""

import gzip
import hashlib
import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from hireflow.llm import decontamination
from hireflow.llm.decontamination import benchmark_overlaps, without_benchmarks
from hireflow.llm.personal_data import find_values, personal_data, personal_data_digest, sanitised
from hireflow.llm.quality_rules import quality, text_counts, without_common_lines
from hireflow.llm.toxicity import toxicity
from hireflow.llm.url_filter import cut, judge_urls, split_names
from hireflow.llm.warc_derivatives import build_record, derivatives, digest, page_text, payload, split_headers

DOCS = "doc_id long, text string"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+".replace("-]", r"\-]"), "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1]))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_values_equal_those_of_the_plain_patterns(spark):
    rng = random.Random(5)
    # Made-up fragments of addresses and numbers.
    parts = ["a", "@", ".", "1", "23", "+4", "-", " ", "(", ")", "é", "😀", "_", "4111111111111111", "1.2.3.4", "x@y.zz", "+1 555 123 4567", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(800)]
    texts += [None, "", "9" * 30_000, "a" * 50_000, "a." * 20_000 + "@b" + ".c" * 20_000, "1." * 30_000]
    got = {r.doc_id: r for r in personal_data_digest(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for i, text in enumerate(texts):
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if valid(k, m.group())] for k, p in PLAIN.items()}
        places = ",".join(x for spans in found.values() for x in spans)
        assert tuple(got[i])[1:6] == (*map(len, found.values()), hashlib.sha256(places.encode()).hexdigest()), text


def test_words_that_stand_with_one_person_only_are_found_and_replaced(spark):
    # Made-up addresses and texts.
    rows = [(i, f"note {i} quokka writes to ann@x.test about plan {'abcdefghij'[i % 10] * 4}") for i in range(8)]
    rows += [(100 + i, f"other text number {i} writes about plan and {'klmnopqrst'[i % 10] * 5} {i}") for i in range(60)]
    found = personal_data(spark.createDataFrame(rows, DOCS))
    words = {r.doc_id: [w.value for w in r.words] for r in found.collect()}
    assert all("quokka" in words[i] and "plan" not in words[i] for i in range(8))
    assert not any(words[100 + i] for i in range(60))
    clean = {r.doc_id: r.text for r in sanitised(found).collect()}
    assert "quokka" not in clean[0] and "<email>" in clean[0] and "ann@" not in clean[0]
    assert clean[100] == rows[8][1]


def test_words_beside_values_of_a_single_text_are_judged(spark):
    # Made-up names, addresses and texts.
    rows = [(i, f"please write to {name} at {name[:2]}{i}@x.test about the plan") for i, name in enumerate(["quokka", "wombat", "numbat"])]
    rows += [(100 + i, f"please write to nobody at all about the plan {'rare' if i < 3 else 'often'}") for i in range(400)]
    rows += [(900, "the rare plan at zed@x.test")]
    found = {r.doc_id: {w.value: w.action for w in r.words} for r in personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i] for i in range(3)] == [{name: "remove"} for name in ("quokka", "wombat", "numbat")]
    assert not any(words for i, words in found.items() if i >= 100), "a word that mostly stands elsewhere tells nothing"


def test_numbers_and_short_names_give_values_away_but_values_do_not(spark):
    # Made-up customers, addresses and texts.
    rows = [(1, "customer 48213 ann@x.test wrote"), (2, "customer red_fox7 wrote from 10.1.2.3"), (3, "customer 李雷 or Xu, bob@x.test cid@y.test, wrote")]
    rows += [(100 + i, "a customer or an other wrote from here") for i in range(200)]
    found = {r.doc_id: {w.value for w in r.words} for r in personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i] for i in (1, 2, 3)] == [{"48213"}, {"red_fox7"}, {"李雷", "Xu"}]


def test_no_documents_and_clashing_columns(spark):
    assert personal_data(spark.createDataFrame([], DOCS)).count() == 0
    docs = spark.createDataFrame([(1, "mail a@b.cc", "x")], f"{DOCS}, email string")
    assert find_values(docs).first().email[0].value == "a@b.cc"


def counts(text):
    words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text := text or ""), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_text_counts_equal_plain_python(spark):
    rng = random.Random(2)
    parts = ["a", "b ", "\n", "\t", " ", "é", "😀", "#", "\x0b", "\xa0", "a b c ", "\r"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 200))) for _ in range(500)] + [None, "", " \n ", "a b " * 9000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], f"{DOCS}, source string")
    got = {r.doc_id: r for r in text_counts(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text)


def test_documents_of_common_lines_are_rejected_within_their_host(spark):
    menu = " ".join(f"item{k}" for k in range(60))
    own = lambda i, n: " ".join(f"word{i}x{k}" for k in range(n))
    rows = [(i, f"{menu}\n{own(i, 10)}", "shop") for i in range(25)] + [(50, f"{menu}\n{own(50, 100)}", "shop"), (51, f"{menu}\n{own(51, 10)}", "blog"), (52, f"{menu}\n{own(52, 10)}", None)]
    rows += [(100 + i, f"copied text {own(7, 60)}", "shop") for i in range(30)]
    got = {r.doc_id: r for r in quality(spark.createDataFrame(rows, f"{DOCS}, source string")).collect()}
    assert not any(got[i].kept for i in range(25)) and got[0].n_common_chars == len(menu.replace(" ", ""))
    assert got[50].kept and got[51].kept and got[52].kept
    assert all(got[100 + i].kept for i in range(30)), "copies of a text count once"


def test_common_lines_are_removed_from_texts_of_their_host(spark):
    rows = [(i, f"Menu {i % 10}\n\nown line {'abcdefghijklmnopqrstuvwxyz'[i]}\nmenu 1", "shop") for i in range(25)] + [(50, "Menu 1\nother", "blog"), (51, None, "shop"), (52, "menu 7", "shop")]
    docs = spark.createDataFrame(rows, f"{DOCS}, source string")
    got = {r.doc_id: r.text for r in without_common_lines(docs).collect()}
    assert got[0] == "\nown line a" and got[24] == "\nown line y"
    assert (got[50], got[51], got[52]) == ("Menu 1\nother", None, "")
    counted = {r.doc_id: r.word_chars - r.n_common_chars for r in quality(docs).collect()}
    assert counted == {i: len("".join((text or "").split())) for i, text in got.items()}


def test_toxicity_ranks_held_out_documents_and_never_reads_their_labels(spark):
    rng = random.Random(4)
    # Made-up insults among made-up words.
    make = lambda toxic: " ".join(rng.choice(["zork", "blarg"]) if toxic and rng.random() < 0.15 else f"w{rng.randint(0, 300)}" for _ in range(60))
    labels = [(i, int(rng.random() < 0.25)) for i in range(600)]
    rows = [(i, make(t)) for i, t in labels] + [(10_000, None), (10_001, ""), (10_002, "zork " * 50_000), (None, "w1 w2")]
    docs = spark.createDataFrame(rows, DOCS)
    scored = toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    got, truth = {r.doc_id: r for r in scored}, dict(labels)
    held = [i for i in truth if got[i].held_out]
    assert 0.1 < len(held) / len(truth) < 0.4
    assert np.mean([got[i].predicted == truth[i] for i in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored) and got[10_002].predicted == 1
    turned = [(i, 1 - t if got[i].held_out else t) for i, t in labels]
    again = toxicity(docs, spark.createDataFrame(turned, "doc_id long, toxic int")).collect()
    assert {r.doc_id: r.score for r in again} == {r.doc_id: r.score for r in scored}
    none = toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in none.collect()} == {0.0}


def test_benchmark_passages_are_found_with_replaced_words(spark):
    rng = random.Random(8)
    words = lambda n: [f"t{rng.randint(0, 2000)}" for _ in range(n)]
    items = {i: words(30) for i in range(20)} | {90: words(7), 91: words(3)}
    changed = list(items[3])
    for k in (6, 13, 21):
        changed[k] = "other"
    rows = [(1, words(50) + items[0] + words(40)), (2, words(9) + changed), (3, items[5][4:20]), (4, words(20) + items[5][:8] + words(20)),
            (5, items[90]), (6, items[91] + words(30)), (7, words(200)), (8, [])]
    docs = spark.createDataFrame([(i, " ".join(w).upper(), "x") for i, w in rows] + [(9, None, "x")], f"{DOCS}, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(99, None), (98, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(1, 0): (50, 30, 30), (2, 3): (9, 30, 27), (3, 5): (0, 16, 16), (5, 90): (0, 7, 7)}
    assert sorted(r.doc_id for r in without_benchmarks(docs, benchmark).collect()) == [4, 6, 7, 8, 9]
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_any_fifth_of_the_inner_words_may_be_replaced(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_PAIRS", 50)
    items, docs = [], []
    for size in range(5, 17):
        item = [f"w{size}x{k}" for k in range(size)]
        items.append((size, " ".join(item)))
        for places in itertools.chain.from_iterable(itertools.combinations(range(1, size - 1), k) for k in range(size // 5 + 1)):
            docs.append((len(docs), size, "before it " + " ".join("other" if k in places else w for k, w in enumerate(item)) + " after it"))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, size int, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found.collect()} == {(i, size, 2, size) for i, size, _ in docs}


def test_phrases_that_items_and_documents_repeat(spark):
    phrase = "which of the following is true "
    items = [(i, phrase * 3 + f"about subject{i}") for i in range(300)]
    docs = [(1, phrase * 400), (2, "which of the following is " + "another text " * 9), (1, phrase * 400)]
    found = benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(r.doc_id for r in found) == {1: 600} and {r.n_words for r in found} == {18}


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@pytest.mark.parametrize("url, host, path, rule", [
    ("https://WWW.Example.NET/en/1?x#y", "www.example.net", "/en/1", "example.net/en/"),
    ("http://example.net/de/", "example.net", "/de/", "net/"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None),
    ("http://a.example.com/de", "a.example.com", "/de", None),
    ("ftp://x.org/fr/a", "x.org", "/fr/a", "org/fr/"),
    ("http://x.net", "x.net", "", None),
    ("http://x.com?u=http://y.net/", "x.com", "", None),
    ("no scheme", "", "", None), ("", "", "", None), (None, "", "", None)])
def test_url_parts_and_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "<p>some words</p>")], "page_id long, url string, html string")
    got = judge_urls(pages, RULES).first()
    assert (got.host, got.path, got.rule) == (host, path, rule)
    assert got.verdict == (RULES[rule] if rule else "allow")


def test_run_together_names_are_split_and_blocked(spark):
    text = "<p>" + "the garden news cheap free win spring " * 20 + "</p>"
    urls = ["http://freecasino.com/a", "http://casinowin.com/b", "http://gardennews.com/c", "http://springgarden.com/news"]
    got = {r.host: r.verdict for r in judge_urls(spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string"), {}).collect()}
    assert got == {"freecasino.com": "block", "casinowin.com": "block", "gardennews.com": "allow", "springgarden.com": "allow"}
    assert cut("gardennews", {(0, 6): 50, (6, 4): 40, (6, 3): 90}, 1000) == ["garden", "news"]


def test_names_are_learnt_from_the_pages_behind_them(spark):
    # Made-up pages: some about gambling, whose addresses hold no listed word.
    rng = random.Random(3)
    bad, good = ["lucky", "spin", "roulette", "wheel", "dice"], ["garden", "news", "recipe", "school", "train"]
    prose = " ".join(bad + good + ["the", "and", "with"]) + " "
    pages, hidden = [], {}
    for i in range(120):
        words, topic = (bad, "casino jackpot poker ") if i % 3 == 0 else (good, "")
        host = "".join(rng.sample(words, 2))
        text = None if i >= 90 else f"<p>{prose * 3}{topic * 2}</p>"
        if text is None:
            hidden[i] = "block" if topic else "allow"
        pages.append((i, f"http://{host}.test/{rng.choice(words)}/{i}", text))
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {}).collect()}
    assert {i: got[i] for i in hidden} == hidden


def test_long_urls_and_long_words_are_split_whole(spark):
    long = "donaudampfschifffahrtsgesellschaft"
    names = ["the" + long + "news", "thedonaudampfschifffahrtx", "ab" * 50_000]
    texts = spark.createDataFrame([(f"the news {long} " * 9,)], "text string")
    got = {r.name: r.words for r in split_names(spark.createDataFrame([(n,) for n in names], "name string"), texts).collect()}
    assert got[names[0]] == ["the", long, "news"]
    assert got[names[1]][0] == "the" and got[names[2]] == [names[2]]
    urls = ["http://x.test/" + "a/" * 50_000, "http://x.test/" + "thenews" * 15_000, "http://x.test/a", "http://x.test/a"]
    rows = [(i, u, "the news", "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id string")
    assert [r.verdict for r in judge_urls(pages, {}).collect()] == ["allow"] * 4
    assert judge_urls(pages.limit(0), {}).count() == 0


def test_cut_finds_the_likeliest_of_all_ways():
    rng = random.Random(9)
    for _ in range(200):
        name = "".join(rng.choice("ab") for _ in range(rng.randint(1, 9)))
        counts = {(s, n): rng.randint(0, 50) for s in range(len(name)) for n in range(1, len(name) - s + 1) if rng.random() < 0.4}

        def odds(words):
            out, at = 0.0, 0
            for word in words:
                n = counts.get((at, len(word)))
                out += max(-2.5 * len(word), -math.inf if n is None else math.log(max(n, 3))) - math.log(110)
                at += len(word)
            return out

        ways = [[name[a:b] for a, b in itertools.pairwise([0, *places, len(name)])]
                for k in range(len(name)) for places in itertools.combinations(range(1, len(name)), k)]
        assert math.isclose(odds(cut(name, counts, 100)), max(map(odds, ways)))


def test_derivatives_lead_back_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title></head><body><h1>Head</h1><script>x()</script><p>One<b>two</b>\n three</p></body></html>".encode()
    packed = gzip.compress(page)
    chunked = b"".join(f"{len(c):x}\r\n".encode() + c + b"\r\n" for c in (packed[:20], packed[20:], b""))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n" + chunked
    fields = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Date", "2026-01-01T00:00:00Z"),
              ("WARC-Target-URI", "http://x.test/"), ("WARC-Payload-Digest", "sha1:SOURCE")]
    good = build_record(fields, http)
    other = build_record([("WARC-Type", "request"), *fields[1:]], b"GET / HTTP/1.1\r\n\r\n")
    rows = [(1, "a", good), (2, "b", other), (3, "c", None), (4, "d", b"broken"), (5, "e", b"")]
    out = {r.warc_type: r for r in derivatives(spark.createDataFrame(rows, "page_id long, content string, record binary")).collect()}
    assert set(out) == {"conversion", "metadata"} and {r.page_id for r in out.values()} == {1}
    assert out["conversion"].content == "Head\nOnetwo three"
    assert "title: A & B\r\n" in out["metadata"].content and "source-content-encoding: gzip\r\n" in out["metadata"].content
    for r in out.values():
        version, headers, block = split_headers(gzip.decompress(bytes(r.record)))
        headers = dict(headers)
        assert version == "WARC/1.1" and headers["WARC-Refers-To"] == r.refers_to == "<urn:uuid:1>" and r.source_digest == "sha1:SOURCE"
        assert headers["WARC-Block-Digest"] == r.block_digest == digest(block[:int(headers["Content-Length"])])
    assert dict(split_headers(gzip.decompress(bytes(out["metadata"].record)))[1])["WARC-Concurrent-To"] == out["conversion"].record_id


def test_page_without_end_of_head_keeps_its_text():
    assert page_text("<html><head><title>x</title><style>p {}</style><body><p>Whole article text</p></body></html>") == "Whole article text"
    assert page_text("<head><meta name=a><title>x</title></head><p>One</p>") == "One"


def test_all_members_of_a_gzip_body_are_read():
    headers = {"content-encoding": "gzip"}
    assert payload(headers, gzip.compress(b"one ") + gzip.compress(b"two") + b"\0\0") == b"one two"
    assert payload(headers, b"plain") == b"plain" and payload(headers, b"") == b""


def test_toxic_words_far_inside_a_text_are_learnt(spark):
    """Made-up words after 30,000 characters of prose mark the toxic documents."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    prose = lambda: " ".join(rng.choice(words) for _ in range(4400))
    rows = [(i, prose() + (" you zorkhead, you vilefool" * 40 if i % 3 == 0 else "")) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    assert {r.doc_id for r in toxicity(docs, labels).where("predicted = 1").collect()} == {i for i in range(150) if i % 3 == 0}


def test_a_text_of_very_many_addresses_takes_seconds(spark):
    # Made-up addresses.
    text = " ".join(f"n{i} é n{i}@x.test" for i in range(30_000))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "﻿nobody﻿")], DOCS)
    started = time.monotonic()
    found = personal_data(docs)
    got = {r.doc_id: r.text for r in sanitised(found).collect()}
    assert time.monotonic() - started < 60
    assert got == {1: " ".join(["  <email>"] * 30_000), 2: "﻿nobody﻿"}, "every other word stands beside these addresses only"
