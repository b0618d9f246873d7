"""Mine word pairs and longer phrases that occur together more often than their parts suggest.

Three passes over the texts. The first counts single words. The second finds phrases that can be frequent: phrases
of frequent words are dealt over hash partitions, and each partition keeps a Misra-Gries summary, a table of counters
from which all lose as much whenever it is full. With more counters than the partition's mass divided by the least
count, no phrase of that count is lost. The third pass counts the surviving phrases exactly. What earlier passes
found reaches the next one as a bitmap of fixed size: a false hit costs time, never a wrong count.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches, saved
from hireflow.llm.words import Words, in_slices, mix

#: Characters that end a piece of text; no phrase reaches over one.
ENDS = b".,;:!?\n\v\f\r"
#: Bits of the map that carries frequent words and phrases to the tasks (16 MB).
MAP_BITS = 1 << 27
#: Phrase occurrences in a hash partition, so that its summary stays small.
PARTITION_MASS = 4_000_000

_SUMMARIES = "bucket int, with_phrases boolean, mass long, phrases binary, counts binary"


class Phrases:
    """Words of a slice of texts, with runs of them inside a piece of text as phrases."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(batch.column("text"), gaps=b" \t" + ENDS)
        self.lang = batch.column("lang").to_pylist()
        self.text = np.repeat(np.arange(batch.num_rows), words.counts())
        codes = {lang: k for k, lang in enumerate(dict.fromkeys(self.lang))}
        seeds = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in codes], np.uint64)
        own = seeds[[codes[lang] for lang in self.lang]] if len(self.lang) else seeds
        self.hashes = mix(words.hashes + own[self.text])
        ended = np.cumsum(np.isin(words.data, np.frombuffer(ENDS, np.uint8)))
        self.piece = (ended[words.starts] if len(words.starts) else words.starts) + self.text
        self.flat = words.data.tobytes()

    def of(self, size: int, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all phrases of `size` words; with `known`, only those whose words it holds."""
        n = max(len(self.hashes) - size + 1, 0)
        fits = self.piece[:n] == self.piece[size - 1:]
        if known is not None:
            good = holds(known, self.hashes)
            for k in range(size):
                fits &= good[k:k + n]
        first = np.flatnonzero(fits)
        out = np.full(len(first), size, np.uint64)
        for k in range(size):
            out = mix(out * np.uint64(3) + self.hashes[first + k])
        return first, out if size > 1 else self.hashes[first]

    def written(self, first: np.ndarray, size: int) -> list[bytes]:
        """Phrases as text, their words joined by one space."""
        starts, ends = self.words.starts, self.words.ends
        return [b" ".join([self.flat[a:b] for a, b in zip(starts[i:i + size].tolist(), ends[i:i + size].tolist(), strict=True)]) for i in first.tolist()]


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each hash."""
    at = hashes & np.uint64(MAP_BITS - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(df: DataFrame, column: str):
    """A broadcast bitmap of the hashes in `column`, built by Spark in pieces of 4 KB."""
    place = F.col(column).bitwiseAND(MAP_BITS - 1) + 1
    pieces = df.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for piece in pieces.toLocalIterator():
        bits[(piece.bucket - 1) * 4096:piece.bucket * 4096] = np.frombuffer(piece.bits, np.uint8)
    return df.sparkSession.sparkContext.broadcast(bits)


def _counted(sizes: range, known):
    """Count phrases within each slice: those whose hash `known` holds, or all."""
    def job(batches):
        for batch in in_slices(batches):
            phrases = Phrases(batch)
            for size in sizes:
                first, hashes = phrases.of(size, None)
                if known:
                    found = holds(known.value, hashes)
                    first, hashes = first[found], hashes[found]
                hashes, at, n = np.unique(hashes, return_index=True, return_counts=True)
                first = first[at]
                yield {"lang": [phrases.lang[t] for t in phrases.text[first].tolist()], "phrase": pa.array(phrases.written(first, size), pa.binary()).cast(pa.string()),
                       "hash": hashes.view(np.int64), "n": n}

    return job


def exact_counts(docs: DataFrame, sizes: range, known=None) -> DataFrame:
    """How often each phrase of these sizes occurs in its language: lang, phrase, hash, n."""
    parts = map_batches(docs, _counted(sizes, known), "lang string, phrase string, hash long, n long")
    return parts.groupBy("lang", "phrase").agg(F.first("hash").alias("hash"), F.sum("n").alias("n"))


def _summaries(sizes: range, known, buckets: int):
    """Phrases of known words in each slice by hash partition, and the mass of each partition in a row before."""
    def job(batches):
        for batch in in_slices(batches):
            phrases = Phrases(batch)
            hashes, n = np.unique(np.concatenate([phrases.of(size, known.value)[1] for size in sizes]), return_counts=True)
            # The high half deals the phrases out, so a partition is a range of the sorted hashes. Inside one the low
            # half names them: two phrases that share it only seem more frequent until they are counted exactly.
            bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            own, start = np.unique(bucket, return_index=True)
            ends = [*start[1:].tolist(), len(hashes)][:len(own)]
            parts = [slice(a, b) for a, b in zip(start.tolist(), ends, strict=True)]
            masses = [int(n[p].sum()) for p in parts]
            yield {"bucket": own, "with_phrases": [False] * len(own), "mass": masses, "phrases": [b""] * len(own), "counts": [b""] * len(own)}
            yield {"bucket": own, "with_phrases": [True] * len(own), "mass": masses, "phrases": [hashes[p].astype("<u4").tobytes() for p in parts],
                   "counts": [n[p].astype("<u4").tobytes() for p in parts]}

    return job


class MisraGries:
    """Counters for at most `capacity` items. An item that occurs more than mass / capacity times keeps one."""

    def __init__(self, capacity: int):
        self.capacity, self.held, self.lost = capacity, 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Add the counters of another summary that has lost nothing."""
        self.parts.append((items, counts))
        self.held += len(items)
        if self.held > 2 * self.capacity:
            self._shrink()

    def _shrink(self) -> None:
        """Add equal items up; if too many are left, all lose what the first one beyond the capacity has."""
        items, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(items)
        items, counts = items[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]][:len(items)])
        items, counts = items[starts], np.add.reduceat(counts, starts)
        if len(items) > self.capacity:
            loss = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.lost += int(loss)
            items, counts = items[counts > loss], counts[counts > loss] - loss
        self.parts, self.held = [(items, counts)], len(items)

    def frequent(self, least: int) -> np.ndarray:
        """The items that may occur `least` times: with what all have lost, their counters reach it."""
        self._shrink()
        items, counts = self.parts[0]
        return items[counts + self.lost >= least]


def _survivors(least: int):
    """Phrases that may occur `least` times. Rows come by partition, those that only tell the mass first."""
    def job(batches):
        bucket, mass, summary = None, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    if summary:
                        yield {"hash": summary.frequent(least)}
                    bucket, mass, summary = row["bucket"], 0, None
                if not row["with_phrases"]:
                    mass += row["mass"]
                    continue
                summary = summary or MisraGries(mass // least + 1)
                summary.merge(np.frombuffer(row["phrases"], "<u4"), np.frombuffer(row["counts"], "<u4"))
        if summary:
            yield {"hash": summary.frequent(least)}

    return job


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Words of `docs` (lang, text), and phrases of 2 to `longest` words that occur `least` times: lang, phrase, n."""
    words = saved(exact_counts(docs, range(1, 2)), "phrase-words")
    mass = words.agg(F.sum("n")).first()[0] or 0
    sizes, buckets = range(2, longest + 1), max(1, math.ceil(mass * (longest - 1) / PARTITION_MASS))
    common = _bitmap(words.where(F.col("n") >= least), "hash")
    summaries = map_batches(docs, _summaries(sizes, common, buckets), _SUMMARIES)
    dealt = summaries.repartition(buckets, "bucket").sortWithinPartitions("bucket", "with_phrases")
    survivors = _bitmap(map_batches(dealt, _survivors(least), "hash long"), "hash")
    return words, saved(exact_counts(docs, sizes, survivors).drop("hash").where(F.col("n") >= least), "phrase-counts")


def _parts(column: str, start, size) -> Column:
    return F.array_join(F.slice(F.split(column, " "), start, size), " ")


def score(a: str, left: str, right: str) -> Column:
    """A million times the square of `a`, divided by `left` times `right` and rounded down; exact at any size."""
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language in `docs` (lang, text).

    Letters A-Z count as a-z. Texts are cut at ENDS, and the pieces into words at spaces and tabs; a phrase has 2 to
    `longest` words of one piece and occurs at least `least` times, overlaps included. Cutting it in two gives its
    score: a million times the square of its count `a`, by the product of the parts' counts `l` and `r`, rounded
    down; the cut with the lowest score counts, of equal ones the first. Phrases that lie inside a longer one with at
    least `percent` of their count are left out. Returns the first `top` of each language by score, count and text:
    lang, rank, phrase, a, l, r, n (all words of the language) and score. Null texts are empty; a null language is
    'und'. Repeated rows count each time."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, phrases = frequent_phrases(docs, longest, least)
    phrases = phrases.withColumn("size", F.size(F.split("phrase", " ")))
    known = words.where(F.col("n") >= least).drop("hash").unionByName(phrases.drop("size")).withColumnRenamed("phrase", "part")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _parts("phrase", F.lit(1), F.col("cut")), "right": _parts("phrase", F.col("cut") + 1, F.lit(longest))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("s"))
    inner = phrases.where("size > 2").select("lang", "phrase", "size", "n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "phrase", "n", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.groupBy("lang", _parts("phrase", F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "s.l", "s.r", "s.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of 64 parts of each language, so that no task sorts all its phrases.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    best = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
