"""Encoding texts word by word for byte-level tokenizers, with words that were seen before remembered."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import regex

#: How a text is cut into words that are encoded separately.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIND_WORDS = regex.compile(PATTERN).findall
#: Marks that make one word with the marks behind them.
MARKS = ".,;:!?)"
#: Characters that the pattern takes as white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No word has a character with white space after it, so these pieces are cut into words separately.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Without this, each space of a text starts a piece.
LONG_SPACE = re.compile(r" \s").search
#: Characters of texts whose new pieces are encoded together.
TOGETHER = 1 << 20
#: Bytes that a remembered word takes up beside its characters and tokens.
ENTRY = 200


def key_of(text: str) -> str:
    """How pieces and words are remembered: one space before them is left out, all others stand behind a space."""
    return text[1:] if text[0] == " " and not text[1:2].isspace() else " " + text


def text_of(key: str) -> str:
    return key[1:] if key[:1] == " " else " " + key


def cut(text: str) -> list[str]:
    """Keys of the pieces of a text."""
    if LONG_SPACE(text):
        return list(map(key_of, PIECE.findall(text)))
    pieces = text.split(" ")
    pieces[0] = " " + pieces[0]
    return pieces


def split_words(piece: str) -> list[str]:
    """Keys of the matches of PATTERN in a piece, given by its key; most are letters with marks behind."""
    letters = piece.rstrip(MARKS)
    if letters.isalpha():
        return [letters, " " + piece[len(letters) :]]
    return list(map(key_of, FIND_WORDS(text_of(piece))))


class TextEncoder:
    """Encodes texts through ``encode_words``, which gets new words and returns bytes for each.

    Pieces and words are forgotten when they take up about ``remembered`` bytes.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], remembered: int = 64_000_000):
        self.encode_words, self.remembered = encode_words, remembered
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The encoded words of each text, joined; nothing for null."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(cut(text or ""))
            size += len(text or "")
            if size >= TOGETHER:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        if self.size > self.remembered:
            self.known, self.size = {}, 0
        known = self.known
        new = set().union(*texts).difference(known)
        split = {piece: split_words(piece) for piece in new if not piece.isalpha()}
        words = list(new.difference(split).union(*split.values()).difference(known))
        known.update(zip(words, self.encode_words(list(map(text_of, words)))))
        find = known.__getitem__
        known.update([(piece, b"".join(map(find, of_piece))) for piece, of_piece in split.items()])
        self.size += ENTRY * (len(words) + len(split)) + 2 * (sum(map(len, words)) + sum(map(len, split)))
        for pieces in texts:
            yield b"".join(map(find, pieces))
