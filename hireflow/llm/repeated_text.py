"""Remove long passages that occur more than once in a corpus.

A suffix array finds such passages as neighbouring suffixes with a long common prefix. Merging the sorted
suffixes of many shards by refining their interleave needs no new sort: suffixes that agree on their first
bytes form a block, each round splits the blocks by what follows, and a block with a single suffix is done.
Here the rounds run over all shards at once as grouped counts. A block is named by a fingerprint of its common
prefix instead of its place in an order, so blocks can be counted wherever they lie, and a round looks at a
whole range of neighbouring suffixes together: if all bytes of the range occur elsewhere, every suffix in it
repeats; if not even the bytes common to all of them do, none does; only the others go into the next round,
in shorter ranges.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches, saved, saved_step
from hireflow.llm.words import _BASE, _CODE, in_slices, mix, powers, text_bytes

#: Most suffixes in a range, by round. The last round looks at single ones.
WIDTHS = (192, 32, 6, 1)
#: Bytes whose hash decides where the ranges of the first round meet.
_GRAM = 8

_CELLS = "row long, lo int, hi int, anchor int, core long, full long"


class _Hashes:
    """Hashes of any byte ranges of an array, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODE[data] * powers(len(data)), out=self.sums[1:])
        self.back = powers(len(data) + 1, pow(_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _anchors(hashes: _Hashes, n: int, width: int) -> np.ndarray:
    """For each position, where the smallest of the next `width` gram hashes lies, the leftmost of equal ones."""
    at = np.arange(n, dtype=np.uint64)
    least = hashes.of(np.arange(n), np.minimum(np.arange(n) + _GRAM, n)) & np.uint64(0xFFFFFFFF00000000) | at
    done = 1
    while done < width:
        step = min(done, width - done)
        least[:n - step] = np.minimum(least[:n - step], least[step:])
        done += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _first_cells(length: int, width: int):
    """Ranges of suffixes that share an anchor. Equal strings of `length` bytes have their anchors at the same
    place, so they meet in equal ranges wherever they occur."""
    def job(batches):
        for batch in in_slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            if len(data) < length:
                continue
            hashes = _Hashes(data)
            anchor = _anchors(hashes, len(data), width)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            valid = np.arange(len(data)) + length <= bounds[1:][text]
            begins = valid.copy()
            begins[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            lo = np.flatnonzero(begins)
            ends = valid.copy()
            ends[:-1] &= begins[1:] | ~valid[1:]
            hi = np.flatnonzero(ends)
            a = anchor[lo]
            core = hashes.of(a, a + length - width + 1)
            full = mix(hashes.of(lo, hi + length) + (a - lo).astype(np.uint64) * np.uint64(1 << 20) + (hi - lo).astype(np.uint64))
            own, start = batch.column("row").to_numpy()[text[lo]], bounds[text[lo]]
            yield {"row": own, "lo": lo - start, "hi": hi - start, "anchor": a - start, "core": core.view(np.int64), "full": full.view(np.int64)}

    return job


def _next_cells(length: int, width: int):
    """Shorter ranges of the suffixes in `cells`, cut at multiples of `width` before the anchor."""
    def job(batches):
        for batch in in_slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            hashes = _Hashes(data)
            cells = batch.column("cells")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(cells.offsets.to_numpy()))
            flat = cells.flatten()
            lo, hi, anchor, core = (flat.field(c).to_numpy() for c in ("lo", "hi", "anchor", "core"))
            first, last = (anchor - hi) // width, (anchor - lo) // width
            part = np.repeat(np.arange(len(lo)), last - first + 1)
            step = first[part] + np.arange(len(part)) - np.repeat(np.r_[0, np.cumsum(last - first + 1)[:-1]], last - first + 1)
            new_lo = np.maximum(anchor[part] - step * width - width + 1, lo[part]).astype(np.int64)
            new_hi = np.minimum(anchor[part] - step * width, hi[part]).astype(np.int64)
            at = bounds[owner[part]]
            # The common bytes of the whole step, also where this range has only a part of it.
            inner = hashes.of(at + anchor[part] - step * width, at + anchor[part] - step * width - width + 1 + length) if width > 1 else 0
            block = mix(core[part].view(np.uint64) + step.astype(np.uint64) + np.uint64(1)) + inner
            full = mix(hashes.of(at + new_lo, at + new_hi + length) + (anchor[part] - new_lo).astype(np.uint64) * np.uint64(1 << 20)
                       + (new_hi - new_lo).astype(np.uint64))
            yield {"row": batch.column("row").to_numpy()[owner[part]], "lo": new_lo, "hi": new_hi, "anchor": anchor[part],
                   "core": block.view(np.int64), "full": full.view(np.int64)}

    return job


def _judged(cells: DataFrame, last: bool) -> DataFrame:
    """Ranges that repeat in full (repeated), and those to look at more closely (open).

    A block is open if one of its ranges occurs once and others differ. Of equal ranges, one is enough there.
    In the last round a range is a single suffix, and those that occur once are done."""
    kinds = cells.groupBy("core", "full").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    if last:
        return cells.join(kinds.where("n > 1").select("core", "full"), ["core", "full"]).select("row", "lo", "hi", F.lit(True).alias("repeated"))
    blocks = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    marks = kinds.join(blocks.select("core", F.lit(True).alias("mixed")), "core", "left").where("n > 1 or mixed")
    return cells.join(marks, ["core", "full"]).select(
        "row", "lo", "hi", "anchor", "core", (F.col("n") > 1).alias("repeated"),
        (F.col("mixed").isNotNull() & ((F.col("n") == 1) | (F.col("row") == F.col("first_row")))).alias("open"))


def _cleaned(batches):
    for batch in in_slices(batches):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = (text or "").encode()
            merged: list[list[int]] = []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["end"])
                else:
                    merged.append([s["start"], s["end"]])
            cuts = [0, *[x for m in merged for x in m], len(data)]
            out.append((len(data), merged, b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))))
        yield {"doc_id": batch.column("doc_id"), "n_bytes": [n for n, *_ in out],
               "spans": pa.array([[{"start": a, "end": b} for a, b in m] for _, m, _ in out], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
               "kept": [k for *_, k in out]}


def without_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes (over 192) which also starts anywhere else.

    Takes doc_id and text of `docs` and returns a row per document: doc_id, n_bytes, spans (array of start and
    end of each cut run of bytes) and kept (the other bytes; a cut may fall inside a character). Other starts
    count in the same text too, overlapping ones included, and all strings are judged on the input. Null and
    empty texts and those shorter than `length` stay as they are. Rows that are equal in doc_id and text are
    copies of each other."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    texts, spans = docs.select("row", "text"), None
    cells = map_batches(texts, _first_cells(length, WIDTHS[0]), _CELLS)
    for level, width in enumerate(WIDTHS):
        judged = saved_step(cells, partial(_judged, last=width == 1), "repeated-text", "zstd")
        found = judged.where("repeated").select("row", F.col("lo").alias("start"), (F.col("hi") + length).alias("end"))
        spans = found if spans is None else spans.unionByName(found)
        if level + 1 < len(WIDTHS):
            lists = judged.where("open").groupBy("row").agg(F.collect_set(F.struct("lo", "hi", "anchor", "core")).alias("cells"))
            work = texts.join(lists, "row")
            if not level:  # Later rounds look at some of these texts.
                work = saved(work.dropDuplicates(["row"]), "repeated-text", "zstd")
                texts = work.select("row", "text")
            cells = map_batches(work, _next_cells(length, WIDTHS[level + 1]), _CELLS)
    cuts = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = docs.join(cuts, "row", "left")
    cut = map_batches(joined.where("spans is not null"), _cleaned,
                      "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    # Most documents stay whole and needn't leave the JVM. Both halves read the same shuffled rows.
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    whole = joined.where("spans is null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"), text.alias("kept"))
    return cut.unionByName(whole)


def repeated_text_digest(docs: DataFrame, length: int = 400) -> DataFrame:
    """What `without_repeated_text` did to each document: doc_id, n_bytes, n_removed, n_spans and kept_sha256."""
    return without_repeated_text(docs, length).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
