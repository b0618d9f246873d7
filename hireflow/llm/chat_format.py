"""Turn conversations into token ids with a loss mask.

A turn is written as start mark, role, separator, text and end mark. The marks are reserved ids beyond the
vocabulary, put between separately encoded roles and texts, so no text can ever produce one. Strings in a text that
look like a mark get a backslash, which reading takes off again; decoded training data then shows marks only where
there are some. Running sums of the segments' lengths give the places of the marks and the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.llm.encoders import byte_level_encoder
from hireflow.llm.steps import map_batches
from hireflow.llm.words import in_slices

#: Start, separator and end of a turn. Their ids follow the vocabulary in this order.
MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: Ids in an output row at most, unless a single turn has more. Longer conversations take several rows.
ROW_IDS = 1_000_000

_FORMATTED = "conv_id long, part long, whole boolean, ids array<int>, loss_mask array<boolean>"


def escaped(text: str) -> str:
    """`text` with one more backslash inside each '<|', which every control string begins with."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def assembled(roles: list[list[int]], texts: list[list[int]], learned: list[bool], first_mark: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids and the loss mask of consecutive turns, and where each turn begins (one more entry than turns)."""
    sizes = np.ones((len(roles), 5), np.int64)
    sizes[:, 1], sizes[:, 3] = [len(r) for r in roles], [len(t) for t in texts]
    starts = np.r_[0, np.cumsum(sizes)]
    ids = np.zeros(starts[-1], np.int32)
    marks = np.ones(len(ids), bool)
    for k, column in enumerate((0, 2, 4)):
        at = starts[:-1].reshape(-1, 5)[:, column]
        ids[at], marks[at] = first_mark + k, False
    ids[marks] = [i for pair in zip(roles, texts, strict=True) for segment in pair for i in segment]
    steps = np.zeros(len(ids) + 1, np.int64)
    text_starts = starts[:-1].reshape(-1, 5)[:, 3]
    np.add.at(steps, text_starts[learned], 1)
    np.add.at(steps, text_starts[learned] + sizes[learned, 3], -1)
    return ids, np.cumsum(steps[:-1]).astype(bool), np.r_[starts[:-1:5], starts[-1]]


def _formatting(shared, learned_role: str):
    def job(batches):
        from pyspark import TaskContext

        encoder, token_bytes = byte_level_encoder(shared.value)
        encode, first_mark = encoder.encode_ordinary, _first_mark(token_bytes)
        part, conversation, held, size, edge = TaskContext.get().partitionId() << 32, None, [], 0, True

        def row(whole: bool) -> dict:
            ids, mask = (np.concatenate(x) for x in zip(*held, strict=True))
            return {"conv_id": [conversation], "part": [part], "whole": [whole], "ids": [ids], "loss_mask": [mask]}

        for batch in in_slices(batches):
            roles, texts = ([t or "" for t in batch.column(c).to_pylist()] for c in ("role", "text"))
            ids, mask, starts = assembled([encode(escaped(r)) for r in roles], [encode(escaped(t)) for t in texts],
                                          [r == learned_role for r in roles], first_mark)
            keys = batch.column("conv_id").to_pylist()
            for k, key in enumerate(keys):
                if held and (key != conversation or size >= ROW_IDS):
                    # The first and the last conversation of a task may have turns in others.
                    yield row(key != conversation and not edge)
                    part, held, size, edge = part + 1, [], 0, key == conversation
                conversation = key
                held.append((ids[starts[k]:starts[k + 1]], mask[starts[k]:starts[k + 1]]))
                size += len(held[-1][0])
        if held:
            yield row(False)

    return job


def _first_mark(token_bytes: dict[int, bytes]) -> int:
    """The first id after the vocabulary and its end-of-text token."""
    return max(token_bytes) + 2


def format_conversations(turns: DataFrame, tokenizer_file: str, learned_role: str = "assistant") -> DataFrame:
    """Token ids of all conversations in `turns` (conv_id, turn, role, text), for training on what `learned_role` says.

    Turns follow each other by turn, then role and text; null roles and texts are empty, and repeated rows are
    repeated turns. Returns conv_id, part, whole, ids and loss_mask (true on the ids of learned texts, without marks).
    A conversation is one row, or several in order of `part` if it is very long or lies over the edge of two tasks'
    ranges; `whole` tells that there is no other row. So one huge conversation is spread over tasks."""
    shared = turns.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    # The beginnings of texts only deal turns with equal numbers out; the sort compares whole texts.
    ordered = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 16)).sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_batches(ordered, _formatting(shared, learned_role), _FORMATTED)


def read_turns(ids: np.ndarray, mask: np.ndarray, token_bytes: dict[int, bytes]) -> Iterator[tuple[str, str, str]]:
    """The turns that a row's ids hold: role, text and what the mask covers of it."""
    first_mark = _first_mark(token_bytes)
    text_of = lambda part: unescaped(b"".join(map(token_bytes.__getitem__, part.tolist())).decode())
    starts, separators, ends = (np.flatnonzero(ids == first_mark + k) for k in range(3))
    for start, separator, end in zip(starts, separators, ends, strict=True):
        text = ids[separator + 1:end]
        learned = mask[separator + 1:end]
        yield text_of(ids[start + 1:separator]), (read := text_of(text)), read if learned.all() else text_of(text[learned])


def _read(shared):
    def job(batches):
        token_bytes = byte_level_encoder(shared.value)[1]
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values.to_numpy()
                mask = batch.column("loss_mask")[row].values.to_numpy(zero_copy_only=False)
                found = list(read_turns(ids, mask, token_bytes))
                whole = batch.column("whole")[row].as_py()
                said, learned = "".join(f"{role}\n{text}\n" for role, text, _ in found), "".join(x for *_, x in found)
                marked = sum(len(escaped(role)) + len(escaped(text)) for role, text, _ in found) + len(found) * sum(map(len, MARKS))
                digests = [hashlib.sha256(x.encode()).hexdigest() if whole else x for x in (said, learned)]
                yield {"conv_id": batch.column("conv_id").slice(row, 1), "part": batch.column("part").slice(row, 1), "whole": [whole],
                       "n_turns": [len(found)], "said": digests[:1], "loss_chars": [len(learned)], "learned": digests[1:], "formatted_chars": [marked]}

    return job


def _joined(batches):
    """Hash the texts of conversations over several rows, which come one after another; only the hashes are kept."""
    key, sums, hashes = None, None, None

    def row() -> dict:
        digests = [h if isinstance(h, str) else h.hexdigest() for h in hashes]
        return dict(zip(("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"),
                        ([x] for x in (key, sums[0], digests[0], sums[1], digests[1], sums[2])), strict=True))

    for batch in batches:
        for r in batch.to_pylist():
            if sums is not None and r["conv_id"] != key:
                yield row()
                sums = None
            if sums is None:
                key, sums = r["conv_id"], np.zeros(3, np.int64)
                hashes = [r["said"], r["learned"]] if r["whole"] else [hashlib.sha256(), hashlib.sha256()]
            if not r["whole"]:
                hashes[0].update(r["said"].encode())
                hashes[1].update(r["learned"].encode())
            sums += [r["n_turns"], r["loss_chars"], r["formatted_chars"]]
    if sums is not None:
        yield row()


def conversation_digest(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What `format_conversations` wrote, read back from the ids: conv_id, n_turns, turns_sha256 (of each turn's role
    and text, a line break after either), loss_chars and loss_sha256 (of all text under the loss mask) and
    formatted_chars (code points with marks and escapes)."""
    shared = formatted.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    parts = map_batches(formatted, _read(shared), "conv_id long, part long, whole boolean, n_turns long, said string, loss_chars long, "
                                                  "learned string, formatted_chars long")
    return map_batches(parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"), _joined,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
