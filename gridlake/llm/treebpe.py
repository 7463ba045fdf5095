"""Encoding and decoding whole texts with a word-end BPE vocabulary, by tree concatenation.

White space is dropped, so each word is encoded once and its ids are reused. A long run
without a split is halved until its parts are short; the parts are encoded independently and
concatenated pairwise. At each join a growing window of tokens is encoded again until its
outer tokens agree with both sides. A token sequence is what the merges produce exactly when
every neighbouring pair is, so agreement makes the whole concatenation exact.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gridlake.llm.bpe import byte_alphabet, read_tokenizer
from gridlake.llm.text import PieceCache, Texts, slices, split_words
from gridlake.sources.tables import read_table

#: Unsplit runs longer than this many bytes are encoded in parts.
LEAF_BYTES = 256
WORD_END = b"\0"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
Encode = Callable[[bytes], list[int]]


def concatenate(left: list[int], right: list[int], encode: Encode, token: list[bytes]) -> list[int]:
    """Ids of two neighbouring texts taken together, from the ids of each."""
    width = 4
    while True:
        a, b = left[-width:], right[:width]
        window = encode(b"".join(token[i] for i in a + b))
        if (width >= len(left) or window[0] == a[0]) and (width >= len(right) or window[-1] == b[-1]):
            return left[:-width] + window + right[width:]
        width *= 2


def encode_tree(run: bytes, encode: Encode, token: list[bytes], leaf: int = LEAF_BYTES) -> list[int]:
    """Ids of a run of any length; halves are encoded apart and joined level by level."""
    parts = [encode(run[i : i + leaf]) for i in range(0, len(run), leaf)]
    while len(parts) > 1:
        joined = [concatenate(a, b, encode, token) for a, b in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(joined) * 2 :]
    return parts[0]


class WordEndEncoder:
    """Token ids and token strings of whole texts, as the vocabulary's own library gives them."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        spec = read_tokenizer(path)
        alphabet, end = byte_alphabet(), spec["model"]["end_of_word_suffix"]
        special = {t["content"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in self.library.get_vocab().items() if t not in special}
        # The mark for a word's end is a byte that the words encoded here never hold.
        ranks = {
            bytes(alphabet[c] for c in t.removesuffix(end)) + WORD_END * t.endswith(end): i for t, i in vocab.items()
        }
        self.bpe = tiktoken.Encoding("word-end", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.token = [b""] * (max(ranks.values()) + 1)
        for raw, i in ranks.items():
            self.token[i] = raw
        self.text = [self.library.id_to_token(i).encode() for i in range(self.library.get_vocab_size())]
        self.special = tuple(special)
        self.cache = PieceCache(self._encode)

    def _run(self, raw: bytes) -> list[int]:
        return self.bpe._encode_single_piece(raw)

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        return [self._word(w.decode()) for w in words]

    def _word(self, word: str) -> list[int]:
        if "\0" in word or any(s in word for s in self.special):
            return self.library.encode(word, add_special_tokens=False).ids
        word = word.lower() if word.isascii() else self.library.normalizer.normalize_str(word)
        ids: list[int] = []
        for run in SPLIT.findall(word):
            raw = run.encode() + WORD_END
            ids += self._run(raw) if len(raw) <= LEAF_BYTES else encode_tree(raw, self._run, self.token)
        return ids

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's first position among them (one more than texts)."""
        words = split_words(texts)
        ids, counts = self.cache.ids(texts.data, words.start, words.end)
        return ids, np.append(0, np.cumsum(counts))[words.first]

    def decode(self, ids: list[int]) -> bytes:
        """The vocabulary's strings of the ids, joined by spaces; special tokens are kept."""
        return b" ".join([self.text[i] for i in ids])


@lru_cache(maxsize=1)
def word_end_encoder(path: str) -> WordEndEncoder:
    """One encoder per process, so that the tasks of a Python worker share its cache."""
    return WordEndEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, with_output: bool = False) -> DataFrame:
    """Encode and decode the ``text`` of each row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (UTF-8), with ``ids`` and ``decoded`` themselves if ``with_output``. Null text
    counts as empty: no tokens. Rows are handled one by one, so repeated rows stay repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_end_encoder(tokenizer)
        for batch, texts in slices(batches, "text"):
            ids, first = encoder.encode(texts)
            raw, bounds = ids.astype("<u4"), list(zip(first[:-1].tolist(), first[1:].tolist()))
            columns = {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_tokens": np.diff(first),
                "ids_sha256": [hashlib.sha256(raw[a:b]).hexdigest() for a, b in bounds],
            }
            if with_output:
                decoded = [encoder.decode(ids[a:b].tolist()) for a, b in bounds]
                columns["decoded_sha256"] = [hashlib.sha256(x).hexdigest() for x in decoded]
                columns["ids"] = pa.array([ids[a:b].tolist() for a, b in bounds], pa.list_(pa.int64()))
                columns["decoded"] = pa.array([x.decode() for x in decoded], pa.string())
            else:
                columns["decoded_sha256"] = [hashlib.sha256(encoder.decode(ids[a:b].tolist())).hexdigest() for a, b in bounds]
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", ids array<long>, decoded string" if with_output else ""))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents' ids and decoded texts."""
    return encode_texts(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
