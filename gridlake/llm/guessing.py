"""How many guesses a password takes, by the cheapest way to spell it from guessable parts.

A dynamic program over the password's positions covers it with dictionary words, dates, repeats,
keyboard walks and spans that must be tried character by character. Costs are powers of ten.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log10

#: Words common in passwords, placeholders and remarks on credentials, most common first.
COMMON_WORDS = (
    "password passwort secret token admin user guest root test login welcome letmein master dragon monkey "
    "changeme default example sample dummy none null true false your my the this that here value string text key "
    "api access private public hello world love iloveyou summer winter spring autumn sunshine princess shadow "
    "football baseball hunter michael jordan superman batman trustno system server database manager account "
    "required invalid incorrect expired missing wrong correct changed generated stored encrypted revoked"
).split()
#: Characters written for letters in passwords.
SUBSTITUTES = str.maketrans("013457@$!", "oieastasi")
#: Neighbouring keys, and letters and digits in order.
WALKS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn7ujm"]
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
#: Characters of a repeated unit at most.
UNIT = 8

_STEPS = {a + b for walk in WALKS for x in (walk, walk[::-1]) for a, b in zip(x, x[1:])}
#: Letters of a dictionary word at most.
LONGEST = 24


def rank_words(words: Iterable[str] = ()) -> dict[str, int]:
    """A dictionary of ``COMMON_WORDS`` and then ``words``, each with its rank from 1."""
    return {w: i + 1 for i, w in enumerate(dict.fromkeys([*COMMON_WORDS, *words]))}


_RANKS = rank_words()


def brute_force(text: str) -> float:
    """Cost of trying every string made of the same kinds of characters."""
    return sum(1.0 if c.isdigit() else 1.42 if c.isalpha() else 1.52 for c in text)


def stretches(holds: list[bool], extra: int) -> list[tuple[int, int] | None]:
    """For each position, start and end of the stretch of true values it is in, the end moved by ``extra``."""
    found: list[tuple[int, int] | None] = [None] * len(holds)
    start = 0
    for i in range(1, len(holds) + 1):
        if i == len(holds) or holds[i] != holds[start]:
            if holds[start]:
                found[start:i] = [(start, i + extra)] * (i - start)
            start = i
    return found


def guesses(password: str, ranks: dict[str, int] = _RANKS) -> float:
    """Power of ten of the guesses needed with the dictionary ``ranks``; 0 for an empty string.

    The time grows in proportion to the length. Splitting a repeat or a walk never pays, except near
    its ends, where a word may take over; so parts of these begin and end there only.
    """
    n = len(password)
    lower = password.lower() if len(password.lower()) == n else password
    plain = lower.translate(SUBSTITUTES)
    best = [0.0] + [float("inf")] * n
    walks = stretches([lower[i : i + 2] in _STEPS for i in range(n - 1)], 1)
    repeats = [(unit, stretches([a == b for a, b in zip(lower, lower[unit:])], unit)) for unit in range(1, min(UNIT, n // 2) + 1)]

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        here = best[i]
        reach(i + 1, here + brute_force(password[i]))
        for end in range(i + 3, min(n, i + LONGEST) + 1):
            spelled = ranks.get(lower[i:end]) or ranks.get(plain[i:end])
            if spelled:
                reach(end, here + log10(spelled * 4 + 1))
        if found := DATE.match(lower, i):
            reach(found.end(), here + (2.1 if found.end() - i == 4 else 4.6))
        for unit, found_at in repeats:
            if i < len(found_at) and found_at[i] and i - found_at[i][0] <= LONGEST:
                most = (found_at[i][1] - i) // unit
                for times in range(max(3 if unit == 1 else 2, most - LONGEST // unit), most + 1):
                    reach(i + times * unit, here + brute_force(password[i : i + unit]) + log10(times))
        if i < n - 1 and walks[i] and i - walks[i][0] <= LONGEST:
            for end in range(max(i + 3, walks[i][1] - LONGEST), walks[i][1] + 1):
                reach(end, here + 1.7 + log10(end - i))
    return best[n]
