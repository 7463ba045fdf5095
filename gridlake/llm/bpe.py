"""Byte-pair encoders read from ``tokenizer.json`` files, applied to whole texts through a piece cache."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

from gridlake.llm.text import WHITE, PieceCache, Texts, shared

#: Split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, take the
    code points from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizer.json``, with its added tokens as special strings."""
    spec = read_tokenizer(path)
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def piece_starts(texts: Texts) -> np.ndarray:
    """Byte positions where a text can be cut without changing its tokens.

    That is at each text's start, and before a single space between two characters that are
    certainly not white space: the split pattern always starts a new piece there.
    """
    data = texts.data
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # Lead bytes under which Unicode's other white-space characters lie.
    wide = np.zeros(256, bool)
    wide[[0xE1, 0xE2, 0xE3]] = True
    two = data == 0xC2
    cut = data == 32
    white = WHITE[data]
    cut[1:] &= ~white[:-1]
    cut[:-1] &= ~(white | wide[data] | two)[1:]
    cut[2:] &= ~two[:-2]
    cut[3:] &= ~wide[data][:-3]
    cut[-1] = False
    ends = texts.offsets[1:-1]
    cut[ends[ends > 0] - 1] = False
    cut[texts.offsets[:-1][texts.sizes > 0]] = True
    return np.flatnonzero(cut)


class ByteLevelEncoder:
    """Token ids of whole texts under a byte-level vocabulary, special strings included."""

    def __init__(self, path: str):
        self.encoding = byte_level_encoding(path)
        self.special = [s.encode() for s in self.encoding.special_tokens_set]
        self.cache = PieceCache(self._encode)

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        ids = list(map(self.encoding.encode_ordinary, map(bytes.decode, pieces)))
        together = b"\n".join(pieces)
        for special in self.special:
            if special in together:
                for i, piece in enumerate(pieces):
                    if special in piece:
                        ids[i] = self.encoding.encode(piece.decode(), allowed_special="all")
        return ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's first position among them (one more than texts)."""
        start = piece_starts(texts)
        ids, counts = self.cache.ids(texts.data, start, np.append(start[1:], len(texts.data)))
        total = np.append(0, np.cumsum(counts))
        return ids, total[np.searchsorted(start, texts.offsets)]


def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder for successive tasks of a Python worker, which share its cache."""
    return shared(ByteLevelEncoder, path)
