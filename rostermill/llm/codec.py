"""Byte-level BPE encoding from a tokenizer's JSON file, without training anything."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before merging: contractions, letters, digits, signs, white space.
SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_sign() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary, reversed."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """Encodes and decodes as the tokenizer file says; strings of special tokens become those tokens.

    Takes byte-level BPE files without a normaliser whose token numbers follow
    the order of the merges; any other file raises ValueError rather than
    giving other tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        order = [model["vocab"].get(m, -1) for m in merged]
        if (pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"]
                or order != sorted(set(order)) or model.get("continuing_subword_prefix")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        sign = _byte_of_sign()
        ranks = {bytes(sign[c] for c in w): i for w, i in model["vocab"].items() if w not in special}
        self.special = special
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.widths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a file, loaded once per Python worker."""
    return Codec(path)


def stable(text: str, at: int) -> bool:
    """Whether the encoding of ``text`` surely has a token edge at ``at`` that no text around it can move.

    That holds where white space follows something else: no alternative of
    ``SPLIT`` and no special token goes on into white space after other
    characters, and merges stay within what ``SPLIT`` cut out. So the tokens
    before and after such a place are those of the two parts encoded alone.
    """
    return text[at] in " \n" and not text[at - 1].isspace()
