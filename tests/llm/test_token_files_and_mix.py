"""Token files as an exact round trip, source mixing, and the whole pipeline on small tables."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hireflow.llm.source_mix import mix_sources, mixed_documents, source_targets
from hireflow.llm.steps import running_total, saved
from hireflow.llm.token_files import Encoder, read_token_ids, token_file_index, tokenized, write_token_files
from hireflow.sources.storage import new_folder

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_what_the_tokenizer_gives(spark, vocabulary):
    rng = random.Random(6)
    parts = ["the", " ", "  ", "\n", "\t ", "é", "😀", "don't", "\xa0", "\x1c", " \n ", "Word", "12", "...", "　", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 80))) for _ in range(300)] + [None, "", " ", "long text " * 20_000]
    rows = [(k * 7 % 1009, t) for k, t in enumerate(texts)]
    folder = new_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame(rows, DOCS), folder, vocabulary, 2)
    plain = Tokenizer.from_file(vocabulary)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}
    got, start = {r.doc_id: r for r in token_file_index(spark, folder).collect()}, 0
    for i in sorted(ids):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])
    some = [rows[0][0], rows[17][0], 5000]
    assert {r.doc_id: r.ids for r in read_token_ids(spark, folder, some).collect()} == {i: ids[i].tolist() for i in some[:2]}


def test_words_are_encoded_once(vocabulary):
    """Also when there are many, with or without a mark behind them."""
    with open(vocabulary, "rb") as f:
        encoder = Encoder(f.read())
    rng = random.Random(3)
    texts = ["".join(f" {''.join(rng.choices('aeinorstéÜ', k=9))}{rng.choice(['', '', ',', '.', '?!', "'s"])}" for _ in range(1000)) for _ in range(250)]
    first, learned = encoder.encode(texts), []
    encoder._learn = learned.extend
    assert encoder.encode(texts) == first and not learned
    plain = Tokenizer.from_file(vocabulary)
    assert first[:20] == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts[:20]]


def test_common_words_outlast_a_full_table(vocabulary, monkeypatch):
    """Words that keep occurring are encoded once, however many others come between."""
    monkeypatch.setattr("hireflow.llm.token_files.KEPT_CHARS", 5000)
    with open(vocabulary, "rb") as f:
        encoder = Encoder(f.read())
    rng, learned, learn = random.Random(8), [], encoder._learn
    encoder._learn = lambda new: (learned.extend(new), learn(new))
    for _ in range(50):
        encoder.encode([" common words stay" + "".join(f" {''.join(rng.choices('aeinorst', k=12))}" for _ in range(100))])
    assert len(encoder.pieces) < 1000 and learned.count(" common") == learned.count(" words") == 1


def test_plain_pieces_need_no_search_for_words(vocabulary):
    """Letters, digits, marks and single line breaks go to the model as they are."""
    plain = Tokenizer.from_file(vocabulary)
    encoder = Encoder(plain.to_str().encode())
    rng = random.Random(5)
    pieces = [" " + "\n".join("".join(rng.choices("theionÉß019.,$&!", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 3))) for _ in range(5000)]
    searched, search = [], encoder.tokenizer
    encoder.tokenizer = type("Search", (), {"encode_batch_fast": lambda _, texts, **options: searched.extend(texts) or search.encode_batch_fast(texts, **options)})()
    assert encoder.encode(["".join(pieces)]) == [np.array(plain.encode("".join(pieces), add_special_tokens=False).ids, "<u4").tobytes()]
    assert not "".join(searched)


def test_added_tokens_inside_words_are_found(vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    plain.add_tokens(["ionth"])
    text = "the nationthe, ionth1 and\nionthe"
    assert Encoder(plain.to_str().encode()).encode([text]) == [np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_token_files_of_odd_tables(spark, vocabulary):
    assert tokenized(spark.createDataFrame([], DOCS), vocabulary, 2).count() == 0
    odd = spark.createDataFrame([(1, "a b", 1), (1, "a b", 2), (None, "c", 3)], f"{DOCS}, n_tokens long")
    rows = sorted((r.start, r.doc_id, r.n_tokens) for r in tokenized(odd, vocabulary, 2).collect())
    assert [r[1] for r in rows] == [None, 1, 1] and rows[1][0] == rows[0][2]


def test_running_totals_follow_key_and_order(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", None]), rng.choice([0, 5, 1 << 61, rng.getrandbits(62)]), i, rng.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k long, i long, n long")
    got = {r.i: r.before for r in running_total(df, ["g"], F.col("k"), ["i"], "n", "before").collect()}
    sums = {}
    for g, _, i, n in sorted(rows, key=lambda r: (r[1], r[2])):
        assert got[i] == sums.get(g, 0)
        sums[g] = sums.get(g, 0) + n


def shared(sizes, weights, most):
    """Targets by repeated sharing: stop sources above their limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    stopped, total = {}, sum(sizes.values())
    while True:
        rest, open_ = total - sum(stopped.values()), [s for s in names if s not in stopped]
        targets = {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if targets[s] > most * sizes[s]}
        if not over:
            return stopped | targets
        stopped |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {rng.choice(["", "é", "Z", "a"]) + str(k): rng.choice([0, 1, 50, 1000, 100_000]) for k in range(12)} | {None: 70}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [5.0, 2.0, 1.0], 3.0).collect()
    assert {r.source: r.target for r in got} == pytest.approx(shared(sizes, [5, 2, 1], 3))


def test_mix_meets_targets_exactly_and_is_repeatable(spark):
    rng = random.Random(12)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["big"] * 8 + ["mid", "small", None])) for i in range(600)] + [(1000, None, "big"), (1001, " \n", None)]
    docs = spark.createDataFrame(rows, f"{DOCS}, source string")
    got = mix_sources(docs, [1.0, 2.0, 5.0]).collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert 0 <= own[0].target - sum(r.taken for r in own) < 1
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert sorted(map(str, mix_sources(docs.repartition(5), [1.0, 2.0, 5.0]).collect())) == sorted(map(str, got))
    taken = {r.doc_id: r for r in got}
    copies = {r.doc_id: r["count"] for r in mixed_documents(docs, [1.0, 2.0, 5.0]).groupBy("doc_id").count().collect()}
    assert all(abs(copies.get(i, 0) * r.size - r.taken) <= r.size / 2 for i, r in taken.items())
    assert mix_sources(docs.limit(0), [1.0]).count() == 0


def test_pipeline_drops_what_its_stages_reject(spark, tmp_path):
    """Made-up documents: one in four is toxic, ten are copies, and ten hold a benchmark item."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    item = prose(40)
    rows = [(i, prose(80) + (" you zorkhead vilefool blarghole, you zorkhead" * 3 if i % 4 == 0 else ""), "en", "web", 0) for i in range(800)]
    rows += [(1000 + i, rows[2 * i + 1][1] + " end", "en", "web", 0) for i in range(10)]
    rows += [(2000 + i, f"{prose(30)} {item} {prose(30)}", "en", "web", 0) for i in range(10)]
    folder = str(tmp_path)
    for name, data, schema in (("documents", rows, f"{DOCS}, lang string, source string, n_chars long"), ("benchmark", [(1, item)], "item_id long, text string"),
                               ("labels", [(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    docs = kept = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, kept, folder), "test-stage")
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    clean = {i for i, *_ in rows if i >= 800 or i % 4}
    assert left[0] == clean
    assert left[1] == clean - {1000 + i for i in range(10)}
    assert left[2] == {i for i in left[1] if i < 2000}
    assert left[3] and left[3] <= left[2]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left[3]


def test_stages_take_no_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
