"""Byte-level BPE encoding and decoding from a table of ranked tokens.

Words are arrays of pieces, at first one for each byte. A step of the fold merges, in every word, the
neighbouring pair that makes the token with the lowest rank; it ends when no pair makes a token.
Distinct words of similar length are folded together as rows of one array, with the ranks of all
pairs in a sorted literal map. Decoding joins the bytes of the tokens in Spark itself.
"""

from __future__ import annotations

import base64
import heapq
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.pieces import TextEncoder

#: Words of more bytes are folded one by one, with a heap of pairs.
LONG_WORD = 48
#: Words that are folded together.
ROWS = 4096
NO_TOKEN = np.int64(1 << 40)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankMap:
    """Ranks of the tokens that two neighbouring tokens make."""

    def __init__(self, ranks: dict[bytes, int]):
        made = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.of_pair = made
        self.pairs = np.array(sorted(made), dtype=np.int64)
        self.made = np.array([made[pair] for pair in self.pairs.tolist()] + [NO_TOKEN], dtype=np.int64)
        self.pairs = np.append(self.pairs, np.int64(-1))
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_TOKEN where it makes none; a negative piece is no piece."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.made[at], NO_TOKEN)

    def fold(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in a row, and their number for each word of 1 to LONG_WORD bytes."""
        lengths = np.array(list(map(len, words)))
        pieces = np.full((len(words), int(lengths.max()) + 1), -1, dtype=np.int64)
        pieces[np.arange(pieces.shape[1]) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ranks = self.ranks(pieces[:, :-1], pieces[:, 1:])
        done, row = pieces.copy(), np.arange(len(words))
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            if (over := best == NO_TOKEN).any():
                done[row[over], : pieces.shape[1]] = pieces[over]
                pieces, ranks, row, at, best = pieces[~over], ranks[~over], row[~over], at[~over], best[~over]
            if not len(row):
                break
            each, columns = np.arange(len(row)), np.arange(pieces.shape[1] - 1)
            later = columns > at[:, None]
            np.copyto(pieces[:, :-1], pieces[:, 1:], where=later)
            np.copyto(ranks[:, :-1], ranks[:, 1:], where=later[:, :-1])
            pieces[each, at], pieces[:, -1], ranks[:, -1] = best, -1, NO_TOKEN
            ranks[each, at] = self.ranks(best, pieces[each, at + 1])
            before = np.flatnonzero(at)
            ranks[before, at[before] - 1] = self.ranks(pieces[before, at[before] - 1], best[before])
        return done[done >= 0], (done >= 0).sum(axis=1)

    def fold_long(self, word: bytes) -> np.ndarray:
        """Tokens of one word of any length, in time that grows little faster than the word."""
        piece = self.of_byte[np.frombuffer(word, dtype=np.uint8)].tolist()
        n = len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_of = self.of_pair.get
        heap = [(r, i, piece[i], piece[i + 1]) for i in range(n - 1) if (r := rank_of(piece[i] << 32 | piece[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if piece[i] != left or j >= n or piece[j] != right:
                continue  # one of the two has been merged since
            piece[i], piece[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := rank_of(piece[a] << 32 | piece[b])) is not None:
                    heapq.heappush(heap, (r, a, piece[a], piece[b]))
        return np.array([p for p in piece if p >= 0], dtype=np.int64)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Tokens of each word as little-endian 32-bit integers."""
        out = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        n_short = bisect_right(order, LONG_WORD, key=lambda i: len(words[i]))
        for low in range(0, n_short, ROWS):
            part = order[low : min(low + ROWS, n_short)]
            tokens, lengths = self.fold([words[i] for i in part])
            packed, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
            for i, start, end in zip(part, [0, *ends], ends):
                out[i] = packed[start:end]
        for i in order[n_short:]:
            out[i] = self.fold_long(words[i]).astype("<u4").tobytes()
        return out


def text_encoder(ranks: dict[bytes, int]) -> TextEncoder:
    """Encodes texts into tokens as little-endian 32-bit integers."""
    folder = RankMap(ranks)
    return TextEncoder(lambda words: folder.encode_words([word.encode() for word in words]))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", result: str = "ids") -> DataFrame:
    """``docs`` with the tokens of each whole text in the integer array ``result``.

    Special tokens in a text are ordinary text. A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(shared.value)
        for texts in batches:
            ids = list(encoder.encode(text.as_py() for text in texts))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))

    return docs.withColumn(result, F.arrow_udf(encode_texts, "array<int>")(F.col(text)))


def _joined(ids: Column, digits: list[str]) -> Column:
    """The bytes, given in hexadecimal digits, that each of the ids stands for, behind each other."""
    table = F.split(F.lit(",".join(digits)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def packed(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Tokens as little-endian 32-bit integers."""
    return _joined(ids, [i.to_bytes(4, "little").hex() for i in range(max(ranks.values()) + 1)])


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", result: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the tokens in ``ids`` stand for in the binary column ``result``.

    The tokens' bytes are a literal array, whose pieces Spark itself looks up and joins, so decoding
    needs no Python process. No tokens give no bytes, null gives null.
    """
    digits = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        digits[rank] = token.hex()
    return docs.withColumn(result, _joined(F.col(ids), digits))
