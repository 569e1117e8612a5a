"""The perfect binary Golay code of 23-bit words: each word lies within 3 bits of exactly one codeword.

Two words that differ in one or two bits always have a codeword within 4 bits of both, because the
codeword of a word between them is that near. The codewords within 4 bits, about five for a word,
therefore serve as keys under which near words meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS, CHECK_BITS, REACH = 23, 11, 4
GENERATOR = 0b101011100011


def _remainders() -> np.ndarray:
    """Remainder of each 23-bit word with one bit set, divided by the generator polynomial."""
    found = []
    for bit in range(BITS):
        word = 1 << bit
        for high in range(BITS - 1, CHECK_BITS - 1, -1):
            if word >> high & 1:
                word ^= GENERATOR << (high - CHECK_BITS)
        found.append(word)
    return np.array(found, dtype=np.int64)


def syndromes(words: np.ndarray) -> np.ndarray:
    """The 11 check bits of each word; zero for a codeword."""
    out = np.zeros(len(words), dtype=np.int64)
    for bit, remainder in enumerate(_remainders()):
        out ^= np.where(words >> bit & 1, remainder, 0)
    return out


def _errors() -> tuple[np.ndarray, np.ndarray]:
    """All patterns of up to REACH bits sorted by syndrome, and where each syndrome's patterns start."""
    patterns = np.array(
        [sum(1 << b for b in bits) for n in range(REACH + 1) for bits in combinations(range(BITS), n)], dtype=np.int64
    )
    of = syndromes(patterns)
    order = np.argsort(of, kind="stable")
    return patterns[order], np.searchsorted(of[order], np.arange((1 << CHECK_BITS) + 1))


PATTERNS, STARTS = _errors()


def near_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the word, 12-bit index of the codeword) for each codeword within REACH bits of a word."""
    of = syndromes(words)
    n = STARTS[of + 1] - STARTS[of]
    word = np.repeat(np.arange(len(words)), n)
    entry = np.arange(n.sum()) + np.repeat(STARTS[of] - (n.cumsum() - n), n)
    return word, (words[word] ^ PATTERNS[entry]) >> CHECK_BITS
