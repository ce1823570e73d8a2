"""Token ids of a byte-level BPE tokenizer file, with repeated words looked up.

A byte-level BPE splits a text before it merges anything, and always splits
where a single space stands between two other characters. So a text can be
cut there, and each distinct word needs to be encoded only once. The file's added
tokens, such as an end-of-text marker, are cut out first and have ids of their own.
This gives the ids that the ``tokenizers`` library gives for the same file.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of byte-level BPE vocabularies with contractions.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
_WIDE_SPACE = re.compile(r" \s|[^\S ] ")
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
KEPT_WORDS = 200_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {b for b in range(256) if chr(b).isprintable() and b != 32}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts to packed ids (little-endian, 32 bits each)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in added}
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        self._added = {token: np.array([i], dtype="<u4").tobytes() for token, i in added.items()}
        # Of two added tokens that start at the same place, the longer one counts.
        longest_first = sorted(added, key=len, reverse=True)
        self._marker = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self._first: dict[str, bytes] = {}
        self._inner: dict[str, bytes] = {}

    def _pack(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not any(token in text for token in self._added):
            return self._encode_plain(text)
        return b"".join(self._added[part] if i % 2 else self._encode_plain(part)
                        for i, part in enumerate(self._marker.split(text)))

    def _encode_plain(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = (_SAFE_SPACE.split(text) if _WIDE_SPACE.search(text) or text[0] == " "
                        or text[-1] == " " else text.split(" "))
        known = self._inner
        out = [self._pack(first)]
        try:
            out += [known[word] for word in rest]
        except KeyError:
            out = out[:1]
            for word in rest:
                ids = known.get(word)
                if ids is None:
                    ids = self._pack(" " + word)
                    if len(known) < KEPT_WORDS and len(word) <= 40:
                        known[word] = ids
                out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and process."""
    return WordTokenizer(path)
