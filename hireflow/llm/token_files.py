"""Token ids of documents in compressed binary files for short, random reads.

The format is a folder of two Parquet tables:

- `dictionary`: one row with the zstandard dictionary and its SHA-256 hash.
- `blocks`: rows of up to about 4 MB, in ascending document order. `frames` holds one zstandard frame per
  document (its ids as little-endian unsigned 32-bit integers), one after another. `doc_ids`, `offsets` and
  `n_tokens` are the index: document i lies at offsets[i]:offsets[i + 1]. `dictionary_hash` names the
  dictionary that its frames need; `part` and `number` put the blocks in order.

A reader finds a document with the index and decompresses that frame alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches, running_total
from hireflow.llm.words import in_slices
from hireflow.sources.storage import new_folder

#: Documents that the shared dictionary is trained on, and their characters at most: it serves short documents, and
#: only affects size.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 10_000
DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 4_000_000
#: Characters of distinct pieces of text after which a Python worker starts a new table of their ids. It keeps the last
#: two tables from task to task of a job: some 300 MB for words.
KEPT_CHARS = 8_000_000

_BLOCK = ("part int, number int, doc_ids array<bigint>, offsets array<bigint>, n_tokens array<bigint>, "
          "dictionary_hash string, frames binary")
_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
_CUT = re.compile(r"(?<=\S)(?= )")
#: Runs of these are words of their own for a byte-level BPE, and so is a single line break between them: such pieces
#: need no search for the words inside.
_RUNS = ["".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº"), "0123456789", "!\"#$%&()*+,-./:;=?@"]
_INSIDE = f"[{re.escape(''.join(_RUNS))}]+"
_PLAIN = re.compile(f" {_INSIDE}(?:\n{_INSIDE})*")


class Encoder:
    """Ids of texts, with every distinct piece encoded once.

    A byte-level BPE never joins a space to the character before it, so a text may be cut before a space that
    follows a non-space character; the pieces' ids, joined, are the text's ids."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.model = self.tokenizer.model
        written = ByteLevel(add_prefix_space=False, use_regex=False)
        #: Characters of plain pieces as the vocabulary writes their bytes.
        self.letters = {ord(c): written.pre_tokenize_str(c)[0][0] for c in "".join(_RUNS) + " \n"}
        self.runs_apart = self._keeps_runs_apart(isinstance(self.tokenizer.pre_tokenizer, ByteLevel))
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id's text begins with a space, which the vocabulary writes as a visible letter.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.kept = 0

    def _keeps_runs_apart(self, usual_search: bool) -> bool:
        """Whether the model alone finds the ids of joined plain pieces: no token of theirs reaches over the end of a run."""
        letters, digits, marks = (re.escape("".join({x for c in run for x in self.letters[ord(c)]})) for run in _RUNS)
        space, gaps = self.letters[32], self.letters[32] + self.letters[10]
        plain = re.compile(f"[{gaps}{letters}{digits}{marks}]+")
        one_run = re.compile(f"{space}?(?:[{letters}]+|[{digits}]+|[{marks}]+)|[{gaps}]+")
        added = [t.content.translate(self.letters) for t in self.tokenizer.get_added_tokens_decoder().values()]
        return (usual_search and self.tokenizer.normalizer is None and not self.model.ignore_merges and not any(map(plain.fullmatch, added))
                and all(one_run.fullmatch(t) for t in self.tokenizer.get_vocab(with_added_tokens=False) if plain.fullmatch(t)))

    @staticmethod
    def cut(text: str) -> list[str]:
        if "\0" in text or any(c in text and f"{c} " in text for c in _SPACES):
            return _CUT.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces. Those with one space, in front, go together: each begins at an id with a space."""
        plain, spaced, other = [], [], []
        for piece in new:
            (plain if self.runs_apart and _PLAIN.fullmatch(piece) else
             spaced if piece.startswith(" ") and piece.count(" ") == 1 and not piece[-1].isspace() else other).append(piece)
        written = ("".join(plain[k:k + 64]).translate(self.letters) for k in range(0, len(plain), 64))
        self._keep(plain, [token.id for text in written for token in self.model.tokenize(text)])
        for k in range(0, len(spaced), 5000):
            part = spaced[k:k + 5000]
            self._keep(part, self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids)
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.pieces.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(other, found, strict=True))

    def _keep(self, pieces: list[str], ids: list[int]) -> None:
        """Remember the joined ids of pieces that each begin with a space."""
        ids = np.array(ids, "<u4")
        data, ends = ids.tobytes(), [*(np.flatnonzero(self.spaced[ids]) * 4).tolist(), 4 * len(ids)]
        self.pieces.update(zip(pieces, map(data.__getitem__, map(slice, ends[:-1], ends[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        ids, ends, gaps, missing = [], [0], [], []
        for text in texts:
            pieces = self.cut(text)
            found = list(map(self.pieces.get, pieces))
            unknown = [k for k, known in enumerate(found) if known is None]
            gaps += [ends[-1] + k for k in unknown]
            missing += [pieces[k] for k in unknown]
            ids += found
            ends.append(len(ids))
        new = set(missing)
        again = new & self.older.keys()
        self.pieces.update((piece, self.older[piece]) for piece in again)
        self._learn(list(new - again))
        for k, known in zip(gaps, map(self.pieces.__getitem__, missing), strict=True):
            ids[k] = known
        self.kept += sum(map(len, new))
        if self.kept > KEPT_CHARS:
            self.forget()
        return [b"".join(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def forget(self) -> None:
        """Start a new table. Pieces that occur again move into it from the last one, so common ones stay."""
        self.pieces, self.older, self.kept = {}, self.pieces, 0


@lru_cache(maxsize=1)
def _encoder(folder: str, tokenizer: bytes) -> Encoder:
    """One encoder for all of a worker's tasks that write to `folder`; other jobs start with nothing learned."""
    return Encoder(tokenizer)


def _train(docs: DataFrame, tokenizer: bytes, end: bytes) -> bytes:
    """A dictionary from the short documents with the smallest hashes; empty if there is too little text."""
    short = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("text", F.xxhash64("doc_id", "text").alias("h"))
    # The hashes alone are ranked first, so only the chosen texts reach the driver.
    picked = [r.h for r in short.select("h").distinct().orderBy("h").limit(SAMPLE_DOCS).collect()]
    texts = sorted(r.text for r in short.where(F.col("h") <= picked[-1]).dropDuplicates(["h"]).collect()) if picked else []
    samples = [ids + end for ids in Encoder(tokenizer).encode(texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every whole text of `docs` (doc_id, text), each followed by `end_id`, into `folder`.

    Documents are in ascending order of doc_id, those without one first; null texts count as empty. The
    tokenizer's file is read where this is called and travels with the job."""
    spark, tokenizer = docs.sparkSession, Path(tokenizer_file).read_bytes()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    end = np.array([end_id], "<u4").tobytes()
    dictionary = _train(docs, tokenizer, end)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    shared = spark.sparkContext.broadcast(tokenizer)

    def job(batches):
        from pyspark import TaskContext

        part, number, packer = TaskContext.get().partitionId(), 0, _compressor(dictionary)
        ids, counts, frames, held = [], [], [], 0

        def block():
            return {"part": [part], "number": [number], "doc_ids": pa.array([ids], pa.list_(pa.int64())), "offsets": [np.cumsum([0, *map(len, frames)])],
                    "n_tokens": [counts], "dictionary_hash": [name], "frames": [b"".join(frames)]}

        encoder = _encoder(folder, shared.value)
        for batch in in_slices(batches):
            encoded = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids.append(doc_id)
                counts.append(len(data) // 4 + 1)
                frames.append(packer.compress(data + end))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    number += 1
                    ids, counts, frames, held = [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    map_batches(ordered, job, _BLOCK).write.option("compression", "none").parquet(f"{folder}/blocks")


def _dictionary(spark: SparkSession, folder: str) -> bytes:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(row.dictionary).hexdigest() != row.dictionary_hash:
        raise ValueError(f"the dictionary in {folder} doesn't match its hash")
    return bytes(row.dictionary)


def _frames(dictionary: bytes):
    name = hashlib.sha256(dictionary).hexdigest()
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def read(batch: pa.RecordBatch, row: int, wanted: set | None = None):
        if batch.column("dictionary_hash")[row].as_py() != name:
            raise ValueError("a block was written with another dictionary")
        frames = memoryview(batch.column("frames")[row].as_buffer())
        offsets = batch.column("offsets")[row].values.to_numpy()
        for i, doc_id in enumerate(batch.column("doc_ids")[row].values.to_pylist()):
            if wanted is None or doc_id in wanted:
                yield i, doc_id, unpacker.decompress(frames[offsets[i]:offsets[i + 1]])

    return read


def read_token_ids(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents: doc_id, ids. Only blocks that hold one are decoded, and only its frame."""
    dictionary, wanted = _dictionary(spark, folder), set(doc_ids)

    def job(batches):
        read = _frames(dictionary)
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(read(batch, row, wanted))
                yield {"doc_id": [d for _, d, _ in found], "ids": [np.frombuffer(x, "<u4").astype(np.int64) for *_, x in found]}

    blocks = spark.read.parquet(f"{folder}/blocks").where(F.arrays_overlap("doc_ids", F.lit(list(wanted)).cast("array<bigint>")))
    return map_batches(blocks, job, "doc_id long, ids array<bigint>")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """A row per stored document, from the files alone: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of the ids' bytes)."""
    dictionary = _dictionary(spark, folder)

    def job(batches):
        read = _frames(dictionary)
        for batch in batches:
            for row in range(batch.num_rows):
                part, number = (batch.column(c)[row].as_py() for c in ("part", "number"))
                found = [(i, d, len(x) // 4, zlib.crc32(x)) for i, d, x in read(batch, row)]
                place, ids, sizes, sums = zip(*found, strict=True)
                yield {"part": [part] * len(found), "number": [number] * len(found), "doc_id": ids, "n_tokens": sizes,
                       "inner": np.cumsum([0, *sizes[:-1]]), "ids_crc32": sums}

    blocks = spark.read.parquet(f"{folder}/blocks")
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    place = F.col("part").cast("long") * (1 << 30) + F.col("number")
    starts = running_total(blocks.select("part", "number", total.alias("total"), F.lit(0).alias("all")), ["all"],
                           place, [], "total", "before")
    rows = map_batches(blocks, job, "part int, number int, doc_id long, n_tokens long, inner long, ids_crc32 long")
    return rows.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write `docs` to new token files in the shared folder and return what they hold, a row per document."""
    folder = new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer_file, end_id)
    return token_file_index(docs.sparkSession, folder)
