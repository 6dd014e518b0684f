"""Byte-level BPE: ids of whole texts and the bytes of each id, from a stored tokenizer."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How tokenizers of this kind part a text before they merge bytes."""

LONG_SPACE = 100_000
"""White space of this length goes to the slower library, as the faster one has too small a stack for it."""


def characters() -> dict[str, int]:
    """The byte behind each character of a stored token: printable ones stand for themselves, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """Encodes texts as the ``tokenizers`` library does with the same file, without adding ids of its own."""

    def __init__(self, file: str):
        self.file = file
        with open(file, encoding="utf-8") as stored:
            model = json.load(stored)
        byte_of = characters()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
                      if token not in self.special}
        self.fast = tiktoken.Encoding(file, pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        self.spaces = re.compile(rf"\s{{{LONG_SPACE}}}")

    @functools.cached_property
    def whole(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a whole text.  Names of special tokens in it become those tokens, or plain text if not ``special``."""
        if len(text) >= LONG_SPACE and self.spaces.search(text):
            self.whole.encode_special_tokens = not special
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@functools.lru_cache(maxsize=2)
def byte_bpe(file: str) -> ByteBpe:
    return ByteBpe(file)
