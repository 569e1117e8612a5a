"""License notices in documents: exact phrases, and short notices with a few typing errors.

A notice with at most ``k`` edits keeps at least one of ``k + 1`` pieces unchanged (pigeonhole), so
one Aho-Corasick pass over the text finds every place worth looking at. The ``regex`` library then
matches the notice there with a bounded number of errors and reports the span and its edits.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text import alnum_text


@dataclass(frozen=True)
class Notice:
    """Lower-case words of a notice, its label, and how many character edits still match."""

    label: str
    text: str
    max_edits: int


#: Exact phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices that are matched with errors.
NOTICES = (
    Notice("apache", "licensed under the apache license version", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 7),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "dedicated to the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)

SCAN_SCHEMA = (
    "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
    "labels array<string>, score double, notice_labels array<string>, notice_starts array<long>, "
    "notice_ends array<long>, notice_edits array<int>"
)


class NoticeFinder:
    """Finds notices with errors in text of lower-case words with one space between them."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = notices
        self.patterns = [regex.compile(rf"(?e)(?:{regex.escape(n.text)}){{e<={n.max_edits}}}") for n in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(notices):
            cuts = [len(notice.text) * k // (notice.max_edits + 1) for k in range(notice.max_edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice.text[start:end], []).append((i, end))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, uses)
        self.seeds.make_automaton()

    def windows(self, text: str) -> dict[int, list[list[int]]]:
        """By notice, the merged stretches of ``text`` that can hold it."""
        found: dict[int, list[tuple[int, int]]] = {}
        for at, uses in self.seeds.iter(text):
            for i, offset in uses:
                start = at + 1 - offset - self.notices[i].max_edits
                found.setdefault(i, []).append((start, start + len(self.notices[i].text) + 2 * self.notices[i].max_edits))
        merged: dict[int, list[list[int]]] = {}
        for i, spans in found.items():
            out = merged[i] = []
            for start, end in sorted(spans):
                if out and start <= out[-1][1]:
                    out[-1][1] = max(out[-1][1], end)
                else:
                    out.append([max(0, start), end])
        return merged

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(start, end, index of the notice, edits) of every match, by start."""
        return sorted(
            (*m.span(), i, sum(m.fuzzy_counts))
            for i, spans in self.windows(text).items()
            for start, end in spans
            for m in self.patterns[i].finditer(text, start, end)
        )


def phrase_places(text: str, phrase: str) -> list[int]:
    """Word positions at which the words of ``phrase`` stand in ``text``."""
    padded, wanted, places, word, last = f" {text} ", f" {phrase} ", [], 0, 0
    at = padded.find(wanted)
    while at >= 0:
        word += padded.count(" ", last, at)
        last = at
        places.append(word)
        at = padded.find(wanted, at + 1)
    return places


def _scan(text: str | None, finder: NoticeFinder) -> tuple:
    words = alnum_text(text).decode()
    places = {label: phrase_places(words, phrase) for phrase, label in PHRASES.items()}
    starts = [p for found in places.values() for p in found]
    exact = sorted(label for label, found in places.items() if found)
    notices = finder.find(words)
    labels = [finder.notices[i].label for _, _, i, _ in notices]
    spaces = [m.start() for m in re.finditer(" ", words)] if notices else []
    likeness = [1 - edits / len(finder.notices[i].text) for _, _, i, edits in notices]
    return (
        words.count(" ") + 1 if words else 0, len(starts), min(starts, default=None), max(starts, default=None),
        exact, sorted({*exact, *labels}), 1.0 if exact else max(likeness, default=0.0), labels,
        [bisect_left(spaces, start) for start, *_ in notices], [bisect_left(spaces, end) + 1 for _, end, *_ in notices],
        [edits for *_, edits in notices],
    )


def _scan_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    finder, names = NoticeFinder(), [field.split()[0] for field in SCAN_SCHEMA.split(", ")]
    for texts in batches:
        yield pd.DataFrame([_scan(text, finder) for text in texts], columns=names, dtype=object)


def scan_licenses(docs: DataFrame, text: str | Column = "text", result: str = "license") -> DataFrame:
    """``docs`` with a struct column ``result`` for the license notices of each text.

    Words are lower-cased runs of letters, digits and non-ASCII characters, counted from 0.
    ``n_phrases``, ``first_word``, ``last_word`` and ``phrase_labels`` tell of :data:`PHRASES`;
    ``notice_*`` list each match of :data:`NOTICES` with its words (end exclusive) and edits;
    ``labels`` joins both. ``score`` is 1 for an exact phrase, else the best share of a notice's
    characters that needed no edit, else 0. A null or empty text has no words and no labels. Every
    row gives one row, repeated rows included.
    """
    scan = F.pandas_udf(_scan_texts, SCAN_SCHEMA)
    return docs.withColumn(result, scan(F.col(text) if isinstance(text, str) else text))
