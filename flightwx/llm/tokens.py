"""Token ids of a byte-level vocabulary kept in a rank file, one ``<base64 bytes> <rank>`` a line.
Tokens added to it, which are found whole in any text, stand in the JSON file of the same name, if there is one."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

#: How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def multilingual_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder for a rank file, loaded once in each Python process."""
    ranks = read_ranks(path)
    added, described = {}, os.path.splitext(path)[0] + ".json"
    if os.path.exists(described):
        with open(described, encoding="utf-8") as f:
            added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
