"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cover the same bytes, so byte offsets where tokens of both end cut a text into groups, the
smallest parts that can be exchanged between them. Tokens never reach over a single space before a word. The work
is therefore done once for each distinct word of a slice of texts, on Arrow arrays: token lists are flattened, byte
ends are running sums, and a hash join on them finds the common ends. Each slice also counts how often its id pairs
overlap. Spark adds these partial counts up and hands each slice the totals of its own pairs only.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.encoders import byte_level_encoder
from hireflow.llm.steps import map_batches, saved
from hireflow.llm.words import in_slices

#: Bytes of text that are aligned together. Their row stays small enough for Spark to shuffle in bulk.
SLICE_BYTES = 500_000
#: A single space before a word. Neither tokenizer joins it to what stands before it.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: An id pair is one number: the first tokenizer's id times this, plus the second's id.
_SHIFT = 1 << 32

_BLOCK = ("block long, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, digests array<string>, "
          "sizes array<bigint>, words binary, links binary, link_sizes binary, pairs array<bigint>, counts array<bigint>")


class Aligner:
    """Two vocabularies: a byte-level BPE's JSON file, and a sentencepiece model that puts a space before texts."""

    def __init__(self, tokenizer: bytes, model: bytes):
        self.a, token_bytes = byte_level_encoder(tokenizer)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the model has pieces over several words")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        sizes = np.zeros(max(token_bytes) + 1, np.int64)
        sizes[list(token_bytes)] = [len(b) for b in token_bytes.values()]
        self.sizes = pa.array(sizes), pa.array([len(b) for b in self.b_bytes], pa.int64())

    def links(self, words: list[str]) -> tuple[pa.Table, np.ndarray]:
        """Overlapping tokens of each word with a space before it, in text order: word (its place in `words`), a, b,
        and last_a, last_b (whether the token ends there). Also returns which words both tokenizers keep whole;
        the others have no tokens."""
        a_ids = [self.a.encode_ordinary(" " + w) for w in words]
        b_ids = self.b.encode(words, num_threads=1)
        whole = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + w.encode() for w, ids in zip(words, b_ids, strict=True)], bool)
        sides = []
        for name, lists, sizes in (("a", a_ids, self.sizes[0]), ("b", b_ids, self.sizes[1])):
            ids = pa.array([x if w else [] for x, w in zip(lists, whole, strict=True)], pa.list_(pa.int64()))
            flat = pc.list_flatten(ids)
            sides.append((flat, pc.list_parent_indices(ids), pa.table({
                "end": pc.cumulative_sum(pc.take(sizes, flat)), name: pa.array(np.arange(len(flat)), pa.int64())})))
        (a, word, a_ends), (b, _, b_ends) = sides
        ends = a_ends.join(b_ends, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        at_a, at_b = pc.fill_null_backward(ends["a"]), pc.fill_null_backward(ends["b"])
        return pa.table({"word": pc.take(word, at_a), "a": pc.take(a, at_a), "b": pc.take(b, at_b),
                         "last_a": pc.is_valid(ends["a"]), "last_b": pc.is_valid(ends["b"])}), whole


@lru_cache(maxsize=1)
def _aligner(tokenizer: bytes, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def _joined(texts: pa.Array, sizes: np.ndarray, mark: str) -> pa.Array:
    """Join consecutive runs of `sizes` texts."""
    lists = pa.LargeListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int64()), texts)
    return pc.binary_join(lists, pa.scalar(mark, texts.type))


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name]
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def group_texts(links: pa.Table, n_words: int) -> pa.Array:
    """The groups of each word as text: ids joined by commas, the first tokenizer's before '|', groups by ';'."""
    last_a, last_b, word = (_column(links, c).to_numpy(zero_copy_only=False) for c in ("last_a", "last_b", "word"))
    closes = last_a & last_b
    group = np.cumsum(closes) - closes
    n = int(closes.sum())
    sides = [_joined(_column(links, c).filter(pa.array(last)).cast(pa.large_string()), np.bincount(group[last], minlength=n), ",")
             for c, last in (("a", last_a), ("b", last_b))]
    groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    return _joined(groups, np.bincount(word[closes], minlength=n_words), ";")


def _slices(tokenizer: bytes, model: bytes, batches):
    """Texts of each slice by their distinct words: the batch, words of each text, which texts count, and links."""
    aligner = _aligner(tokenizer, model)
    for batch in in_slices(batches, SLICE_BYTES):
        cut = [_CUT.split(t) if t else [] for t in batch.column("text").to_pylist()]
        sizes = np.array([len(c) for c in cut], np.int64)
        coded = pa.array([w for c in cut for w in c], pa.large_string()).dictionary_encode()
        codes, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        links, whole = aligner.links(words)
        text = np.repeat(np.arange(len(cut)), sizes)
        good = np.bincount(text[~whole[codes]], minlength=len(cut)) == 0
        yield batch, np.where(good, sizes, 0), codes[good[text]], len(words), links


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `sizes` values."""
    total = np.r_[0, np.cumsum(values)]
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor().compress(numbers.astype("<i4").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i4")


def _align_blocks(shared):
    def job(batches):
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch, sizes, codes, n_words, links in _slices(*shared.value, batches):
            word, a, b, last_a, last_b = (_column(links, c).to_numpy(zero_copy_only=False) for c in links.column_names)
            per_word = lambda which, word=word, n_words=n_words: np.bincount(word[which], minlength=n_words)
            texts = _joined(group_texts(links, n_words).take(pa.array(codes)), sizes, ";")
            used = pa.table({"pair": a * _SHIFT + b, "n": np.bincount(codes, minlength=n_words)[word]})
            counts = used.group_by("pair", use_threads=False).aggregate([("n", "sum")])
            counts = counts.filter(pc.greater(counts["n_sum"], 0))
            place = pc.index_in(used["pair"], value_set=_column(counts, "pair")).fill_null(0)
            yield {"block": [block], "doc_ids": [batch.column("doc_id").to_pylist()],
                   "n_a": [_sums(per_word(last_a)[codes], sizes)], "n_b": [_sums(per_word(last_b)[codes], sizes)],
                   "n_groups": [_sums(per_word(last_a & last_b)[codes], sizes)],
                   "digests": [[hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts.to_pylist()]],
                   "sizes": [sizes], "words": [_packed(codes)], "links": [_packed(place.to_numpy())], "link_sizes": [_packed(per_word(slice(None)))],
                   "pairs": [counts["pair"].to_numpy()], "counts": [counts["n_sum"].to_numpy()]}
            block += 1

    return job


def _scored(batches):
    """Add the totals of the linked pairs up for each document of a block."""
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name, batch=batch, row=row: batch.column(name)[row]
            array = lambda name, value=value: value(name).values.to_numpy()
            pairs, sizes = array("pairs"), array("sizes")
            codes, links, link_sizes = (_unpacked(value(c).as_py()) for c in ("words", "links", "link_sizes"))
            by_word = np.zeros((2, len(link_sizes)), np.int64)
            if len(pairs):
                totals = value("totals").values
                pair, *parts = (totals.field(c).to_numpy() for c in ("pair", "n", "best"))
                place = np.argsort(pair)[np.argsort(np.argsort(pairs))]
                by_word = [_sums(part[place][links], link_sizes) for part in parts]
            yield {"doc_id": value("doc_ids").values, **{c: array(c) for c in ("n_a", "n_b", "n_groups")},
                   "n_links": _sums(link_sizes[codes], sizes), "n_best": _sums(by_word[1][codes], sizes),
                   "count_sum": _sums(by_word[0][codes], sizes), "groups_sha256": value("digests").values}


def _shared(docs: DataFrame, tokenizer_file: str, model_file: str):
    return docs.sparkSession.sparkContext.broadcast((Path(tokenizer_file).read_bytes(), Path(model_file).read_bytes()))


def _pair_totals(blocks: DataFrame) -> DataFrame:
    return blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n"))


def token_groups(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """The groups of every whole text of `docs` (doc_id, text) as text, like '13,7|99;5|4,2': doc_id, groups."""
    shared = _shared(docs, tokenizer_file, model_file)

    def job(batches):
        for batch, sizes, codes, n_words, links in _slices(*shared.value, batches):
            yield {"doc_id": batch.column("doc_id"), "groups": _joined(group_texts(links, n_words).take(pa.array(codes)), sizes, ";")}

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), job, "doc_id long, groups string")


def token_alignment(docs: DataFrame, tokenizer_file: str, model_file: str) -> tuple[DataFrame, DataFrame]:
    """Align every whole text of `docs` (doc_id, text) with a space before it.

    Returns two tables. The first has a row per document: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of
    overlapping tokens), n_best (links whose pair is the commonest one of its second id), count_sum (of the links'
    pair totals) and groups_sha256 (of `token_groups`). The second counts the links of each id pair: a, b, n.
    Null and empty texts have no tokens, nor have those that one of the tokenizers doesn't keep byte for byte: zeros,
    and an empty digest. Special tokens inside texts are plain text."""
    shared = _shared(docs, tokenizer_file, model_file)
    blocks = saved(map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), _align_blocks(shared), _BLOCK), "token-alignment")
    totals = _pair_totals(blocks).withColumn("b", F.col("pair") % _SHIFT)
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    ranked = totals.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    own = blocks.select("block", F.explode("pairs").alias("pair")).join(ranked, "pair")
    own = own.groupBy("block").agg(F.collect_list(F.struct("pair", "n", "best")).alias("totals"))
    scored = map_batches(blocks.drop("counts").join(own, "block", "left"), _scored,
                         "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return scored, totals.select(F.floor(F.col("pair") / F.lit(_SHIFT)).cast("int").alias("a"), F.col("b").cast("int").alias("b"), "n")
