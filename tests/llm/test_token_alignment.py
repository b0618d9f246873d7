"""Aligned tokens against a plain comparison of the two libraries' byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hireflow.llm.encoders import byte_level_encoder
from hireflow.llm.token_alignment import token_alignment, token_groups

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(sizes):
    out, at = [], 0
    for n in sizes:
        out.append((at, at + n))
        at += n
    return out


def plainly_aligned(rows, files):
    """Each document's numbers and groups, token pair by token pair."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    bytes_of = byte_level_encoder(open(files[0], "rb").read())[1]
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    tokens, links, counts = {}, {}, Counter()
    for key, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [bytes_of[i] for i in a], [piece(i) for i in b]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            a, b, parts = [], [], ([], [])
        at, bt = (ranges(map(len, p)) for p in parts)
        tokens[key] = a, b, at, bt
        links[key] = [(i, j) for i, (s, e) in zip(a, at) for j, (t, f) in zip(b, bt) if s < f and t < e]
        counts.update(links[key])
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    out = {}
    for key, (a, b, at, bt) in tokens.items():
        cuts = sorted({e for _, e in at} & {e for _, e in bt})
        groups = ["|".join(",".join(str(i) for i, (s, e) in zip(ids, own) if lo < e <= hi) for ids, own in ((a, at), (b, bt)))
                  for lo, hi in zip([0, *cuts], cuts)]
        text = ";".join(groups)
        out[key] = (len(a), len(b), len(groups), len(links[key]), sum(counts[p] == most[p[1]] for p in links[key]),
                    sum(counts[p] for p in links[key]), hashlib.sha256(text.encode()).hexdigest() if text else "", text)
    return out, counts


def test_alignment_equals_a_comparison_of_byte_ranges(spark, files):
    rng = random.Random(5)
    letters = "aeinrst éß漢🎉\n\t .,'12<|>"
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.randrange(90)))) for i in range(120)]
    # Made up: odd spaces, special tokens as text, the model's own letter for a space, and repeated documents.
    rows += [(200 + i, t) for i, t in enumerate([None, "", " ", "  ", " a", "a  b ", "\n \n  x", "<|endoftext|> </s><s>", "▁ a▁b", "the same words", "the same words",
                                                 "word " * 3000, "x" * 20000, "a  b　  c", "\x1c \x1f d"])]
    want, counts = plainly_aligned(rows, files)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], f"{DOCS}, n long, groups string").repartition(3)
    result, pairs = token_alignment(docs, *files)
    assert {r.doc_id: tuple(r)[1:] for r in result.collect()} == {k: v[:-1] for k, v in want.items()}
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts
    assert {r.doc_id: r.groups for r in token_groups(docs, *files).collect()} == {k: v[-1] for k, v in want.items()}


def test_no_tokens_at_all(spark, files):
    for rows in ([], [(1, None), (None, ""), (3, "▁")]):
        result, pairs = token_alignment(spark.createDataFrame(rows, DOCS), *files)
        assert [tuple(r)[1:] for r in result.collect()] == [(0, 0, 0, 0, 0, 0, "")] * len(rows)
        assert pairs.count() == 0
