"""A subword tokenizer compiled, as text calls for it, into a transducer that counts tokens.

After any prefix of a text, the merges leave a unique tokenization, and its last token is the
only one that is compatible with the token before it. So it is enough to follow, for the few
places where a vocabulary piece may still be under way, the piece's prefix, the token before
it and the tokens counted so far. That is the transducer's state; each transition reads one
character and emits the change of the token count. Equal situations share a state, and each
transition is computed once per process.
"""

from __future__ import annotations

import numpy as np
import sentencepiece

from gridlake.llm.text import mix

SPACE_MARK = "▁"
NOTHING = -1
U64 = np.uint64


class CountingTransducer:
    """Token counts of whole texts for a byte-fallback BPE model.

    ``next_states`` looks transitions up in a table of bounded size, many texts at a time; those
    not found are derived from the vocabulary. Tables are dropped when ``max_states`` is reached
    between two batches, which costs time only.
    """

    def __init__(self, path: str, slots: int = 1 << 21, max_states: int = 300_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.slots, self.max_states = slots, max_states
        self.piece = [
            "" if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i)
            for i in range(model.vocab_size())
        ]
        self.rank = {p: -model.get_score(i) for i, p in enumerate(self.piece) if p}
        self.children: list[dict[str, int]] = [{}]
        self.token = [NOTHING]
        for i, piece in enumerate(self.piece):
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.token.append(NOTHING)
                node = self.children[node][c]
            if piece:
                self.token[node] = i
        self.pairs = {p[i : i + 2] for p in self.rank for i in range(len(p) - 1)}
        self.reset()

    def reset(self) -> None:
        self.states: list[tuple] = []
        self.ids: dict[tuple, int] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.keys = np.zeros(self.slots, np.int64)
        self.moves = np.zeros(self.slots, np.int32)
        self.emits = np.zeros(self.slots, np.int8)
        #: State and count after the mark that stands before every text.
        self.start, self.start_count = self.step(self._id(((0, NOTHING, 0),)), SPACE_MARK)

    def _id(self, state: tuple) -> int:
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
        return self.ids[state]

    def merge(self, text: str) -> list[str]:
        """The model's merges, applied to a short text by their definition."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can stand after ``last`` (or at a start) in a tokenization."""
        key = (last, token)
        if key not in self.compatible:
            before = [] if last == NOTHING else [self.piece[last]]
            self.compatible[key] = self.merge("".join(before) + self.piece[token]) == [*before, self.piece[token]]
        return self.compatible[key]

    def step(self, state: int, char: str) -> tuple[int, int]:
        """The state after ``char``, and by how much it changes the number of tokens."""
        if char not in self.children[0]:  # spelled out in bytes
            return self._id(((0, NOTHING, 0),)), len(char.encode())
        ended, under_way = None, []
        for node, last, count in self.states[state]:
            child = self.children[node].get(char)
            if child is None:
                continue
            if node == 0 and last != NOTHING and self.piece[last][-1] + char not in self.pairs:
                last = NOTHING
            token = self.token[child]
            if ended is None and token != NOTHING and self.follows(last, token):
                ended = token, count + 1
            if self.children[child]:
                under_way.append((child, last, count))
        token, change = ended
        state = tuple((child, last, count - change) for child, last, count in under_way)
        return self._id((*state, (0, token, 0))), change

    def next_states(self, states: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One transition for each of many texts: the new states and the changes in count."""
        key = (states.astype(np.int64) << 21 | chars) + 1
        slot = (mix(key.view(U64)) & U64(self.slots - 1)).view(np.int64)
        to, emit = self.moves[slot], self.emits[slot]
        missing = np.flatnonzero(self.keys[slot] != key)
        if len(missing):
            new, where, back = np.unique(key[missing], return_index=True, return_inverse=True)
            at = missing[where]
            steps = [self.step(s, chr(c)) for s, c in zip(states[at].tolist(), chars[at].tolist())]
            moves, emits = np.array(steps, np.int32).T
            to[missing], emit[missing] = moves[back], emits[back]
            self.keys[slot[at]], self.moves[slot[at]], self.emits[slot[at]] = new, moves, emits
        return to, emit
