"""Find benchmark passages in training documents, also with some words replaced.

A spaced seed is a fixed mask over consecutive words: the marked positions must be equal, the others may
differ. Words of benchmark items and of documents are hashed under the same masks; equal hashes line an item
up with a place in a document, and the words around it are then compared one by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches
from hireflow.llm.words import Words, in_slices, mix

#: 1: the word must be equal; 0: it may differ.
MASKS = ("1110101", "1011011", "11111")
#: Further masks for items of up to SHORT_ITEM words, in which a replaced word leaves no room for the others.
SHORT_MASKS = ("111", "11011")
SHORT_ITEM = 10
#: Words that an overlap needs, or the whole item where it is shorter, and the share of them that is equal.
LEAST_WORDS = 13
LEAST_EQUAL = 0.8
#: Items with fewer words are too short to tell from chance and never match.
SHORTEST_ITEM = 5
#: Bytes of benchmark text that are searched for in one pass over the documents; more text means more passes.
BLOCK_BYTES = 16_000_000

_FILTER_BITS = 24
#: Pairs of places with equal seeds that are compared at a time.
_PAIRS = 1_000_000


def _seeds(words: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the mask fits into a text, and the hash of the words that it marks."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    at = at[at + len(mask) <= bounds[np.searchsorted(bounds, at, "right")]]
    out = np.zeros(len(at), np.uint64)
    for k, marked in enumerate(mask):
        if marked == "1":
            out += words[at + k] * np.uint64((2 * k + 3) * 0x9E3779B97F4A7C15 % (1 << 64))
    return at, mix(out)


class _Items:
    """The words of a block of benchmark items, and their seeds sorted by hash."""

    def __init__(self, ids: list, texts: list[str]):
        words = Words(pa.array(texts, pa.string()))
        self.ids, self.words, self.bounds = ids, words.hashes, words.bounds
        self.seeds, places, n_places = [], [], 0
        for mask in MASKS + SHORT_MASKS:
            at, hashes = _seeds(self.words, self.bounds, mask)
            if mask in SHORT_MASKS:
                item = np.searchsorted(self.bounds, at, "right") - 1
                short = self.bounds[item + 1] - self.bounds[item] <= SHORT_ITEM
                at, hashes = at[short], hashes[short]
            if not len(at):
                continue
            order = np.argsort(hashes, kind="stable")
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((mask, hashes[order], n_places, known))
            places.append(at[order])
            n_places += len(at)
        self.places = np.concatenate(places) if places else np.zeros(0, np.int64)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, texts, held = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text)
        if held >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def _best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The longest stretch that begins and ends with an equal word and has LEAST_EQUAL of them: begin, end."""
    score = np.r_[0, np.cumsum(np.where(equal, round(1 - LEAST_EQUAL, 6), -LEAST_EQUAL))]
    begins, ends = np.flatnonzero(equal), np.flatnonzero(equal) + 1
    ahead = np.maximum.accumulate(score[ends][::-1])[::-1]
    # The last end whose score isn't below the begin's: `ahead` never rises.
    last = np.searchsorted(-ahead, -(score[begins] - 1e-9), "right") - 1
    best = int(np.argmax(ends[last] - begins))
    return int(begins[best]), int(ends[last[best]])


def _lined_up(words: Words, items: _Items) -> Iterator[np.ndarray]:
    """Where seeds line up documents with items: rows of document, item and distance, in bounded portions.

    A phrase that many items share, standing often in a document, gives far more pairs than either has words."""
    hits = [np.zeros((0, 3), np.int64)]
    for mask, hashes, offset, known in items.seeds:
        here, seen = _seeds(words.hashes, words.bounds, mask)
        maybe = known[seen >> np.uint64(64 - _FILTER_BITS)]
        here, seen = here[maybe], seen[maybe]
        first, last = np.searchsorted(hashes, seen, "left"), np.searchsorted(hashes, seen, "right")
        hits.append(np.stack([here, first + offset, last - first], axis=1)[last > first])
    hits = np.concatenate(hits)
    hits = hits[np.argsort(hits[:, 0], kind="stable")]
    for portion in np.split(hits, np.flatnonzero(np.diff(np.cumsum(hits[:, 2]) // _PAIRS)) + 1):
        here, first, many = portion.T
        there = items.places[np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
        here = np.repeat(here, many)
        doc = np.searchsorted(words.bounds, here, "right") - 1
        item = np.searchsorted(items.bounds, there, "right") - 1
        yield np.unique(np.stack([doc, item, here - there], axis=1), axis=0)


def _search(block):
    def job(batches):
        items = _Items(*block.value)
        for batch in in_slices(batches):
            words = Words(batch.column("text"))
            found: dict[tuple[int, int], tuple[int, int, int]] = {}
            for doc, item, shift in itertools.chain.from_iterable(_lined_up(words, items)):
                a, b = items.bounds[item], items.bounds[item + 1]
                lo, hi = max(a, words.bounds[doc] - shift), min(b, words.bounds[doc + 1] - shift)
                equal = items.words[lo:hi] == words.hashes[lo + shift:hi + shift]
                begin, end = _best_stretch(equal)
                if b - a >= SHORTEST_ITEM and end - begin >= min(LEAST_WORDS, b - a):
                    new = (end - begin, int(equal[begin:end].sum()), int(lo + begin + shift - words.bounds[doc]))
                    found[doc, item] = max(found.get((doc, item), new), new)
            ids = batch.column("doc_id").to_pylist()
            yield {"doc_id": [ids[d] for d, _ in found], "item_id": [items.ids[i] for _, i in found],
                   "first_word": [f for *_, f in found.values()], "n_words": [n for n, *_ in found.values()],
                   "n_equal": [e for _, e, _ in found.values()]}

    return job


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, a row per document and item.

    Takes doc_id and text of `docs`, item_id and text of `benchmark`, and returns doc_id, item_id, first_word
    (where in the document the longest overlap begins), n_words and n_equal. Words are compared with A-Z
    lower-cased. An overlap has LEAST_WORDS words, or all of a shorter item, and at least 80% are equal. Items
    of fewer than five words, null and empty texts match nothing; repeated items and documents each match.

    The benchmark is sent to the tasks in blocks of bounded size, one pass over the documents for each."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, first_word long, n_words long, n_equal long"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        out = out.unionByName(map_batches(docs, _search(docs.sparkSession.sparkContext.broadcast(block)), schema))
    return out


def without_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a passage of a benchmark item."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("_found"))
    return docs.join(found, docs["doc_id"] == F.col("_found"), "left_anti")
