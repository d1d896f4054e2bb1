"""Fast token ids of single words under a byte-pair tokenizer with word ends.

The rules of a ``tokenizers`` file are handed to ``tiktoken``, whose merging is many times
faster: a blank stands for the end of a word.  Words outside plain Latin script go through
the tokenizer itself.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

_PLAIN = regex.compile(r"[\x21-\x7e\xa1-\xac\xae-ɏ]+")
_WORD_END = "</w>"


def _bytes_of_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Ids of words, as bytes of unsigned 32-bit integers, for a tokenizer that treats blanks as bounds."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        symbols, vocabulary = _bytes_of_symbols(), rules["model"]["vocab"]

        def raw(token: str) -> bytes:
            ends = token.endswith(_WORD_END)
            return bytes(symbols[c] for c in (token[:-len(_WORD_END)] if ends else token)) + b" " * ends

        names = [*symbols, *(s + _WORD_END for s in symbols)]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in rules["model"]["merges"])
        names += ["".join(p) for p in pairs]
        ranks = {raw(name): k for k, name in reversed(list(enumerate(names)))}
        self.ids = np.array([vocabulary[n] for n in names], "<u4")
        self.ends = np.array([n.endswith(_WORD_END) for n in names])
        self.merger = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def encode(self, words: list[str]) -> list[bytes]:
        plain = [bool(_PLAIN.fullmatch(w)) and "<|" not in w for w in words]
        pieces = [self.pieces.findall(w.lower()) if p else () for w, p in zip(words, plain)]
        ranks = np.array(self.merger.encode_ordinary("".join(f"{x} " for own in pieces for x in own)), np.int64)
        ends = np.r_[0, np.flatnonzero(self.ends[ranks]) + 1] * 4
        stops = ends[np.cumsum([0, *map(len, pieces)])].tolist()
        joined = self.ids[ranks].tobytes()
        return [joined[a:b] if p else np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
                for w, p, a, b in zip(words, plain, stops, stops[1:])]
