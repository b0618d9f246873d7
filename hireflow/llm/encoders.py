"""Fast encoders from the vocabulary files of public tokenizers.

A byte-level BPE's ids depend only on its table of tokens and the pattern that cuts texts, so its JSON file
serves tiktoken too, which encodes several times as fast as the library the file was made for.
"""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letters() -> dict[str, int]:
    """The byte behind each letter of a vocabulary: printable Latin-1 bytes are themselves, the others follow from 256."""
    plain = [b for b in range(256) if 32 < b < 127 or 160 < b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer: bytes) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
    """The encoder of a byte-level BPE's JSON file, and the bytes of each id. Texts that look like special tokens
    are plain text to it."""
    file = json.loads(tokenizer)
    if file["model"]["type"] != "BPE" or (file["pre_tokenizer"] or {}).get("type") != "ByteLevel" or file["normalizer"]:
        raise ValueError("not the file of a byte-level BPE without a normalizer")
    special, letters = {t["content"] for t in file["added_tokens"]}, _letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), {i: b for b, i in ranks.items()}
