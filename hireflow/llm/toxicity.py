"""Score documents for toxicity with boosted trees over a few dense features.

A lexicon is learnt from labelled documents: words and word beginnings that stand mostly in toxic ones. The
features are densities of lexicon entries, how near they are to a second-person word, capitals, punctuation,
and words that hide a lexicon entry behind digits, symbols or stretched letters. Boosted trees turn them into a
raw score, and an isotonic fit on folds that the trees haven't seen turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches
from hireflow.llm.words import in_slices

#: Labelled documents that the model is fitted on at most, those with the smallest hashes, and the characters of all
#: their texts. A text that would exceed that is left out, never cut.
SAMPLE = 6_000
SAMPLE_CHARS = 60_000_000
THRESHOLD = 0.3
FEATURES = ("word density", "word count", "stem density", "stem count", "weighted density", "near second person",
            "hidden density", "capitals", "capital words", "exclamation marks", "question marks", "punctuation",
            "symbols", "length")

#: Word beginnings of so many characters are lexicon entries too; they stand for inflected forms.
_STEM = (6, 5, 4)
_SECOND_PERSON = frozenset((
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
    "tú ti tus usted ustedes vosotros su sus").split())
#: Digits and symbols that are written for letters.
_DISGUISES = str.maketrans("013457@$!|", "oieastasil")
_TRIM = ".,;:!?\"'()[]{}*#%&|<>-_~"
_NEAR = 5

Lexicon = dict[str, float]


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> tuple[Lexicon, Lexicon]:
    """Words and stems with the log odds of standing in a toxic document; only strong and repeated ones."""
    words, stems = (Counter(), Counter()), (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        own = {w.strip(_TRIM) for w in text.lower().split()}
        words[label].update(own)
        stems[label].update({w[:n] for w in own for n in _STEM if len(w) >= n})
    bad, good = max(int(toxic.sum()), 1), max(len(toxic) - int(toxic.sum()), 1)

    def strong(counts: tuple[Counter, Counter], least: int, odds: float) -> Lexicon:
        found = ((w, math.log((n + 0.5) / (bad + 1)) - math.log((counts[0][w] + 0.5) / (good + 1)))
                 for w, n in counts[1].items() if w and n >= least)
        return {w: round(x, 3) for w, x in found if x >= odds}

    return strong(words, max(4, bad // 60), 2.5), strong(stems, max(5, bad // 25), 2.5)


def features(text: str, words: Lexicon, stems: Lexicon) -> list[float]:
    """The values of FEATURES for a whole text; zeros for an empty one."""
    tokens = text.lower().split()
    if not tokens:
        return [0.0] * len(FEATURES)
    n = len(tokens)
    plain = [t.strip(_TRIM) for t in tokens]
    hits = [i for i, w in enumerate(plain) if w in words]
    six, five, four = ([i for i, w in enumerate(plain) if w[:k] in stems and len(w) >= k] for k in _STEM)
    stem_hits = sorted({*six, *five, *four})
    weight = sum(words[plain[i]] for i in hits) + sum(max(stems.get(plain[i][:k], 0) for k in _STEM) for i in stem_hits)
    near = sum(any(w in _SECOND_PERSON for w in plain[max(0, i - _NEAR):i + _NEAR + 1]) for i in {*hits, *stem_hits})
    odd = [w for w in plain if not w.isalpha() and any(c.isalpha() for c in w)]
    hidden = sum(re.sub(r"(.)\1{2,}", r"\1", w.translate(_DISGUISES)).replace("*", "").replace(".", "") in words for w in odd)
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = [text.count(c) for c in "!?.,;:"]
    symbols = sum(map(text.count, "#*$%&|<>@"))
    shout = sum(len(w) > 2 and w.isupper() for w in text.split())
    size = len(text)
    return [len(hits) / n, min(len(hits), 20), len(stem_hits) / n, min(len(stem_hits), 20), weight / n, near / n, hidden / n,
            capitals / size, shout / n, marks[0] / n, marks[1] / n, sum(marks) / size, symbols / size, math.log(n)]


class BoostedTrees:
    """Gradient boosting of shallow regression trees for the logistic loss, over binned features."""

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.15, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = math.log(share / (1 - share))
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T, strict=True)])
        score, self.trees = np.full(len(y), self.start), []
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, y - p, p * (1 - p), np.arange(len(y)), self.depth)
            self.trees.append(tree)
            score += self._value(tree, binned)
        return self

    def _grow(self, binned, gradient, curve, rows, depth):
        """A leaf's value, or (feature, bin, left, right) of the split that lowers the loss most."""
        g, h = gradient[rows].sum(), curve[rows].sum()
        best = (1e-3, None, None)
        if depth:
            for k, column in enumerate(binned):
                size = len(self.edges[k]) + 1
                left_g = np.cumsum(np.bincount(column[rows], gradient[rows], size))[:-1]
                left_h = np.cumsum(np.bincount(column[rows], curve[rows], size))[:-1]
                gain = left_g**2 / (left_h + 1) + (g - left_g)**2 / (h - left_h + 1) - g**2 / (h + 1)
                gain[(left_h < 1) | (h - left_h < 1)] = 0
                if len(gain) and gain.max() > best[0]:
                    best = float(gain.max()), k, int(gain.argmax())
        if best[1] is None:
            return float(self.rate * g / (h + 1))
        goes = binned[best[1]][rows] <= best[2]
        return best[1], best[2], *(self._grow(binned, gradient, curve, part, depth - 1) for part in (rows[goes], rows[~goes]))

    def _value(self, tree, binned) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(binned.shape[1], tree)
        return np.where(binned[tree[0]] <= tree[1], self._value(tree[2], binned), self._value(tree[3], binned))

    def raw(self, x: np.ndarray) -> np.ndarray:
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T, strict=True)])
        return self.start + sum(self._value(t, binned) for t in self.trees)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function nearest to y: points to interpolate between. Neighbours that fall are pooled."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []
    for a, b in zip(x[order], y[order], strict=True):
        pools.append([b, 1, a, a])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2], last]
    points = [(edge, (total + 0.05) / (n + 0.5)) for total, n, first, last in pools for edge in ((first, last) if n > 1 else (first,))]
    at, to = np.array(points, float).reshape(-1, 2).T
    return at, np.maximum.accumulate(to)


class Model:
    """A fitted lexicon, trees and calibration."""

    def __init__(self, texts: list[str], toxic: np.ndarray, folds: int = 4):
        """Each fold's features and scores come from a lexicon and trees that haven't seen it: a lexicon fits its
        own documents too well to train or calibrate on them."""
        fold, size = np.arange(len(texts)) % folds, len(texts)
        x = np.zeros((size, len(FEATURES)))
        for k in range(folds):
            lexicon = learn_lexicon([t for t, f in zip(texts, fold, strict=True) if f != k], toxic[fold != k])
            for i in np.flatnonzero(fold == k):
                x[i] = features(texts[i], *lexicon)
        self.lexicon = learn_lexicon(texts, toxic)
        raw = np.zeros(size)
        for k in range(folds):
            if (fold == k).any() and (fold != k).any():
                raw[fold == k] = BoostedTrees().fit(x[fold != k], toxic[fold != k]).raw(x[fold == k])
        self.trees = BoostedTrees().fit(x, toxic)
        self.curve = isotonic(raw, toxic)

    def score(self, texts: list[str]) -> np.ndarray:
        x = np.array([features(t, *self.lexicon) for t in texts]).reshape(-1, len(FEATURES))
        raw = self.trees.raw(x)
        # Equal steps of the calibration keep a trace of the raw order, so scores still rank.
        return np.clip(np.interp(raw, *self.curve) * 0.999 + 0.001 / (1 + np.exp(-raw)), 0, 1)


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on at most SAMPLE labelled documents; None if there are none of either label."""
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(labels), "doc_id").withColumn("h", F.xxhash64("doc_id", "text"))
    # Lengths come first, so the driver only gets texts that fit.
    chosen, held = [], 0
    for r in known.select("doc_id", "h", F.length("text").alias("n")).orderBy(F.xxhash64("doc_id"), "doc_id", "h").limit(SAMPLE).collect():
        if held + r.n <= SAMPLE_CHARS:
            chosen.append((r.h,))
            held += r.n
    picked = F.broadcast(docs.sparkSession.createDataFrame(chosen, "h long").distinct())
    rows = sorted(known.join(picked, "h").dropDuplicates(["h"]).select("doc_id", "h", "text", "toxic").collect(), key=lambda r: (r.h, r.doc_id))
    toxic = np.array([int(r.toxic > 0) for r in rows], int)
    return Model([r.text for r in rows], toxic) if 0 < toxic.sum() < len(toxic) else None


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text of `docs` (doc_id, text) from 0 to 1, likelier toxic ones higher.

    `labels` holds doc_id and toxic (0 or 1). A quarter of documents, those whose crc32 of the doc_id as text
    leaves remainder 2 by 4, is held out: their labels are never read. Returns doc_id, held_out, score and
    predicted (1 from `threshold` on). Null texts count as empty and are scored like them; without usable
    labels every score is 0."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels.where(~held_out)))

    def job(batches):
        for batch in in_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                   "score": model.value.score(texts) if model.value and texts else np.zeros(len(texts))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_batches(docs.select("doc_id", held_out.alias("held_out"), "text"), job, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents that are predicted to be toxic."""
    gone = toxicity(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")
