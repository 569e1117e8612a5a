"""Benchmark passages in documents, found by shared q-grams and verified by alignment.

Both sides are reduced to lower-case words with one space between them. A passage of ``m``
characters with at most ``e`` edits shares at least ``m - q + 1 - q * e`` of its q-grams with the
document (q-gram lemma), all within a band of ``e + 1`` neighbouring diagonals (place in the
document minus place in the passage). Shared q-grams are counted in overlapping bands twice that
wide, and only bands that reach the bound are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text import alnum_text

#: Characters in a q-gram.
Q = 12
#: Slots of the table that tells whether any passage has a q-gram with that hash.
SLOTS_LOG2 = 22
#: Shared q-grams that are counted at once.
AT_ONCE = 1 << 20

LEAK_SCHEMA = "items array<long>, starts array<int>, ends array<int>, edits array<int>"


def edit_budget(length: int, edit_share: float) -> int:
    """Edits allowed for a passage: its share, but few enough for the q-gram bound to stay positive."""
    return max(0, min(int(length * edit_share), (length - Q) // Q))


def gram_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of the Q bytes at each place of ``text``."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    first = np.ndarray(n, dtype="<u8", buffer=text, strides=(1,))
    rest = np.ndarray(n, dtype="<u4", buffer=text, offset=8, strides=(1,))
    return first * np.uint64(0x9E3779B97F4A7C15) ^ rest * np.uint64(0xC2B2AE3D27D4EB4F)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)


def aligned(passage: bytes, region: bytes, edits: int, band: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of ``passage`` in ``region``, or None beyond ``edits``.

    Fills only the diagonals 0 to ``band`` of the edit-distance table: one row for each character of
    the passage. An alignment may start and end anywhere in the region.
    """
    at = region.find(passage)
    if at >= 0:
        return 0, at, at + len(passage)
    text = np.frombuffer(region + bytes(band + len(passage) + 1), dtype=np.uint8)
    steps, far = np.arange(band + 1), len(passage) + band
    cost, start = np.zeros(band + 1, dtype=np.int64), steps.copy()
    for i, letter in enumerate(passage):
        same = cost + (text[i : i + band + 1] != letter)
        left_out = np.append(cost[1:] + 1, far)
        down = np.minimum(same, left_out)
        origin = np.where(same <= left_out, start, np.append(start[1:], 0))
        best = np.minimum.accumulate((down - steps) * (band + 1) + steps)  # ties: the nearest to the left
        source = best % (band + 1)
        cost, start = down[source] + steps - source, origin[source]
        if cost.min() > edits:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), min(len(region), len(passage) + end)


class PassageIndex:
    """q-grams of a block of passages."""

    def __init__(self, passages: list[tuple[int, bytes]], edit_share: float):
        by_text: dict[bytes, list[int]] = {}
        for item, text in passages:
            if text:
                by_text.setdefault(text, []).append(item)
        by_text = dict(sorted(by_text.items(), key=lambda entry: len(entry[0]) < Q))
        self.items = list(by_text.values())
        self.texts = [text for text in by_text if len(text) >= Q]
        self.short = {text: i for i, text in enumerate(by_text) if len(text) < Q}
        self.edits = np.array([edit_budget(len(t), edit_share) for t in self.texts], dtype=np.int64)
        lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.least = np.maximum(1, lengths - Q + 1 - Q * self.edits)
        self.band = int(self.edits.max(initial=0)) + 1
        hashes = [gram_hashes(t) for t in self.texts]
        joined = np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.passage = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.zeros(0, dtype=np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        self.slots = np.zeros(1 << SLOTS_LOG2, dtype=bool)
        self.slots[_slots(self.hashes)] = True

    def bands(self, text: bytes) -> list[tuple[int, int]]:
        """(passage, first diagonal) of each band that shares enough q-grams with ``text``."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.slots[_slots(hashes)])
        left = np.searchsorted(self.hashes, hashes[at], "left")
        uses = np.searchsorted(self.hashes, hashes[at], "right") - left
        before = max(map(len, self.texts), default=0) // self.band + 2  # bands left of diagonal 0
        n_bands = before + len(text) // self.band + 1
        counts: dict[int, int] = {}
        total = np.append(0, uses.cumsum())
        low = 0
        while low < len(at):  # at most AT_ONCE shared q-grams, or one place, at a time
            high = max(low + 1, int(np.searchsorted(total, total[low] + AT_ONCE, "right")) - 1)
            n = uses[low:high]
            entry = np.arange(total[high] - total[low]) + np.repeat(left[low:high] - total[low:high] + total[low], n)
            diagonal = np.repeat(at[low:high], n) - self.place[entry]
            key = self.passage[entry] * n_bands + diagonal // self.band + before
            for k, c in zip(*(x.tolist() for x in np.unique(np.concatenate([key, key - 1]), return_counts=True))):
                counts[k] = counts.get(k, 0) + c
            low = high
        found = (divmod(k, n_bands) for k, c in counts.items() if c >= self.least[k // n_bands])
        return [(passage, (band - before) * self.band) for passage, band in found]

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, edits) of every passage in ``text``; of overlapping finds the best."""
        found = []
        for passage, first in self.bands(text):
            wanted = self.texts[passage]
            # Zeros before the text let a passage begin there that lacks its first characters.
            region = bytes(max(0, -first)) + text[max(0, first) : first + len(wanted) + 2 * self.band]
            if place := aligned(wanted, region, int(self.edits[passage]), 2 * self.band):
                found.append((passage, place[0], max(0, first + place[1]), first + place[2]))
        kept: list[tuple[int, int, int, int]] = []
        of, starts, ends = None, [], []  # disjoint finds of one passage, in order
        for passage, edits, start, end in sorted(found):
            if passage != of:
                of, starts, ends = passage, [], []
            at = bisect_left(ends, start + 1)
            if at == len(starts) or starts[at] >= end:
                starts.insert(at, start)
                ends.insert(at, end)
                kept.append((passage, start, end, edits))
        return kept + self.find_short(text)

    def find_short(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Places of the passages with fewer than Q characters, as whole words without edits."""
        if not self.short:
            return []
        words = text.split()
        places = list(accumulate((len(word) + 1 for word in words), initial=0))
        return [
            (self.short[part], places[i], places[i + n] - 1, 0)
            for n in sorted({short.count(b" ") + 1 for short in self.short})
            for i in range(len(words) - n + 1) if (part := b" ".join(words[i : i + n])) in self.short
        ]


def passage_blocks(
    passages: DataFrame, item: str, text: str, edit_share: float, block_chars: int
) -> Iterator[PassageIndex]:
    """Indexes over blocks of about ``block_chars`` characters; one empty index for no passages."""
    block: list[tuple[int, bytes]] = []
    size = n_blocks = 0
    for row in passages.select(F.col(item).alias("item"), F.col(text).alias("text")).toLocalIterator():
        block.append((row["item"], alnum_text(row["text"])))
        size += len(block[-1][1])
        if size >= block_chars:
            yield PassageIndex(block, edit_share)
            block, size, n_blocks = [], 0, n_blocks + 1
    if block or not n_blocks:
        yield PassageIndex(block, edit_share)


def _leaks(docs: DataFrame, index: PassageIndex, text: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(LEAK_SCHEMA)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        passages = shared.value
        for texts in batches:
            rows = []
            for words in map(alnum_text, texts):
                spaces = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
                found = [
                    (item, int(np.searchsorted(spaces, start)), int(np.searchsorted(spaces, end)) + 1, edits)
                    for passage, start, end, edits in passages.find(words)
                    for item in passages.items[passage]
                ]
                rows.append([[x[i] for x in found] for i in range(4)])
            yield pd.DataFrame(rows, columns=["items", "starts", "ends", "edits"])

    return find(F.col(text))


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    text: str = "text",
    item: str = "item_id",
    passage_text: str = "text",
    edit_share: float = 0.05,
    block_chars: int = 8 << 20,
) -> DataFrame:
    """One row per passage found in a document: the columns of ``docs`` without ``text``, and a struct
    ``leak`` of ``item``, ``start``, ``end`` (words of the document, end exclusive) and ``edits``.

    A passage matches with edits in up to ``edit_share`` of its characters. ``passages`` is the query
    set: blocks of ``block_chars`` characters of it go to every task, and each block reads ``docs``
    once. Passages shorter than :data:`Q` characters match as whole words without edits, and too few
    q-grams are left for an edit in one shorter than twice that; equal passages are all reported. Null and
    empty texts hold nothing, repeated documents are reported each, and a column ``leak`` is replaced.
    """
    kept = F.struct(*(F.col(c) for c in docs.columns if c not in (text, "leak")))
    found = []
    for index in passage_blocks(passages, item, passage_text, edit_share, block_chars):
        scanned = docs.select(kept.alias("row"), _leaks(docs, index, text).alias("found")).where(F.size("found.items") > 0)
        zipped = F.arrays_zip(*(F.col(f"found.{name}") for name in ("items", "starts", "ends", "edits")))
        leak = F.struct(*(F.col(f"each.{old}").alias(new) for old, new in
                          (("items", "item"), ("starts", "start"), ("ends", "end"), ("edits", "edits"))))
        found.append(scanned.select("row", F.explode(zipped).alias("each")).select("row.*", leak.alias("leak")))
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(
    docs: DataFrame,
    passages: DataFrame,
    text: str = "text",
    item: str = "item_id",
    passage_text: str = "text",
    edit_share: float = 0.05,
    block_chars: int = 8 << 20,
) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_passages` finds no passage."""
    for index in passage_blocks(passages, item, passage_text, edit_share, block_chars):
        docs = docs.where(F.size(_leaks(docs, index, text)["items"]) == 0)
    return docs
