"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into words that no piece spans. The symbols of all new words lie behind each other in one
array. In each round every word takes its best pair, the one whose piece has the highest score, and
merges it wherever it stands, from the left; then the array is compacted. Words without a pair leave.
Characters without a piece become byte pieces. Decoding joins the pieces' bytes.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

#: Stands for a space in pieces.
SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NO_PAIR = np.int32(2**31 - 1)
#: Words of more characters are merged one by one, with a heap of pairs.
LONG_WORD = 64
#: Bytes that remembered words may take up in a task, with ENTRY bytes for each beside its content.
REMEMBERED = 64_000_000
ENTRY = 250
#: Characters of texts whose new words are encoded together.
TOGETHER = 1 << 19
#: Rows that are decoded together.
ROWS = 512

#: Bytes that are part of no character are replaced one by one.
codecs.register_error("one by one", lambda error: ("\ufffd", error.start + 1))


class PieceModel:
    """Pieces and merge order of a BPE model file's content."""

    def __init__(self, content: bytes):
        model = proto.ModelProto.FromString(content)
        spec, kinds = model.normalizer_spec, [piece.type for piece in model.pieces]
        if (
            model.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces
            or not spec.add_dummy_prefix or not spec.escape_whitespaces or not model.trainer_spec.byte_fallback
            or model.trainer_spec.treat_whitespace_as_suffix or {*kinds} - {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError("only BPE models with byte fallback, a leading space and otherwise unchanged text are supported")
        pieces = [piece.piece for piece in model.pieces]
        normal = {piece: i for i, piece in enumerate(pieces) if kinds[i] == NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in normal):
            raise ValueError("pieces that go on after a space are not supported")
        self.kinds = np.array(kinds)
        self.first_byte = kinds.index(BYTE)
        # Characters that only longer pieces have get symbols behind the pieces.
        extra = sorted({c for piece in normal for c in piece} - normal.keys())
        self.symbol_of = normal | {c: len(pieces) + i for i, c in enumerate(extra)}
        self.extra = dict(enumerate(extra, len(pieces)))
        self.unknown = len(pieces) + len(extra)
        order = {score: rank for rank, score in enumerate(sorted({-model.pieces[i].score for i in normal.values()}))}
        made = sorted(
            (self.symbol_of[piece[:k]] << 32 | self.symbol_of[piece[k:]], order[-model.pieces[i].score], i)
            for piece, i in normal.items() for k in range(1, len(piece)) if piece[:k] in self.symbol_of and piece[k:] in self.symbol_of
        )
        self.pairs, self.ranks, self.made = np.array(made, dtype=np.int64).reshape(-1, 3).T.copy()
        self.of_pair = {pair: (rank, piece) for pair, rank, piece in made}
        # A piece merges everywhere at once only if all pairs that it is part of come later.
        next_rank = np.full(self.unknown + 1, NO_PAIR, dtype=np.int64)
        for part in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            np.minimum.at(next_rank, part, self.ranks)
        self.at_once = np.zeros(self.unknown + 1, dtype=bool)
        self.at_once[self.made] = next_rank[self.made] > self.ranks
        # A line break that is in no piece parts words, too.
        stop = "" if any("\n" in piece for piece in normal) else "\n"
        self.find_words = re.compile(f"{SPACE}+[^{SPACE}{stop}]*|[^{SPACE}{stop}]+|{stop or SPACE}").findall
        text = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for i, kind in enumerate(kinds):
            if kind == CONTROL:
                text[i] = b""
            elif kind == UNKNOWN:
                text[i] = model.trainer_spec.unk_surface.encode()
            elif kind == BYTE:
                text[i] = bytes([int(pieces[i][3:5], 16)])
        self.texts = pa.array(text, pa.large_binary())

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair, NO_PAIR where it makes none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PAIR), self.made[at]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words behind each other, and the number of each word's symbol."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        characters = "".join(words)
        kinds, index = np.unique(np.frombuffer(characters.encode("utf-32-le"), dtype="<u4"), return_inverse=True)
        symbols = np.array([self.symbol_of.get(chr(c), self.unknown) for c in kinds.tolist()], dtype=np.int64)[index]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks, pieces = self._look_up(symbols, np.append(symbols[1:], 0))
        ranks[np.append(word[:-1] != word[1:], True)] = NO_PAIR
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            gone = best == NO_PAIR
            done.append((symbols[gone], word[gone]))
            hits = np.flatnonzero((ranks == best) & ~gone)
            if not len(hits):
                break
            # Of overlapping pairs every second one merges; after a piece that may go on, only the first in the word.
            run = np.cumsum(np.diff(hits, prepend=-2) != 1)
            first_of_run = np.flatnonzero(np.diff(run, prepend=0))
            in_word = np.diff(word[hits], prepend=-1) != 0
            alone = np.logical_or.reduceat(~self.at_once[pieces[hits]], np.flatnonzero(in_word))[np.cumsum(in_word) - 1]
            hits = hits[((np.arange(len(hits)) - first_of_run[run - 1]) % 2 == 0) & (in_word | ~alone)]
            symbols[hits] = pieces[hits]
            gone[hits + 1] = True
            merged = np.zeros(len(symbols), dtype=bool)
            merged[hits] = True
            symbols, word, ranks, pieces, merged = (x[~gone] for x in (symbols, word, ranks, pieces, merged))
            last = np.append(word[:-1] != word[1:], True)
            new = np.flatnonzero((merged | np.append(merged[1:], False)) & ~last)
            ranks[new], pieces[new] = self._look_up(symbols[new], symbols[new + 1])
            ranks[last] = NO_PAIR
        symbols, word = (np.concatenate(x) for x in zip(*done)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_long(self, word: str) -> list[int]:
        """The symbols of one word of any length, in time that grows little faster than the word."""
        piece = [self.symbol_of.get(c, self.unknown) for c in word]
        n, find = len(piece), self.of_pair.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(found[0], i, piece[i], piece[i + 1]) for i in range(n - 1) if (found := find(piece[i] << 32 | piece[i + 1]))]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if piece[i] != left or j >= n or piece[j] != right:
                continue  # one of the two has been merged since
            piece[i], piece[j], after[i] = find(left << 32 | right)[1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := find(piece[a] << 32 | piece[b])):
                    heapq.heappush(heap, (found[0], a, piece[a], piece[b]))
        return [p for p in piece if p >= 0]

    def _ids(self, word: str, symbols: list[int]) -> bytes:
        """Piece ids as 32-bit integers; characters without a piece give a byte piece for each byte."""
        ids, at = [], 0
        for symbol in symbols:
            if symbol < len(self.kinds):
                ids.append(symbol)
                at += len(self.texts[symbol].as_py().decode())
            else:
                ids += [self.first_byte + b for b in word[at].encode()]
                at += 1
        return np.array(ids, dtype="<i4").tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word of at least one character, as 32-bit integers."""
        short = [word for word in words if len(word) <= LONG_WORD]
        symbols, word = self.merge(short)
        ends = (4 * np.searchsorted(word, np.arange(1, len(short) + 1))).tolist()
        packed = symbols.astype("<i4").tobytes()
        found = {w: packed[start:end] for w, start, end in zip(short, [0, *ends], ends)}
        for i in np.unique(word[symbols >= len(self.kinds)]).tolist():
            found[short[i]] = self._ids(short[i], np.frombuffer(found[short[i]], dtype="<i4").tolist())
        return found | {w: self._ids(w, self.merge_long(w)) for w in words if len(w) > LONG_WORD}

    def decode(self, rows: pa.ListArray) -> list[str | None]:
        """The text of each list of ids; the bytes of all their pieces are gathered behind each other at once."""
        ids = rows.flatten()
        if not len(ids):
            return ["" if valid else None for valid in rows.is_valid().to_pylist()]
        kinds, pieces = self.kinds[ids.to_numpy()], self.texts.take(ids)
        places = np.frombuffer(pieces.buffers()[1], dtype="<i8")[pieces.offset :].tolist()
        joined = memoryview(pieces.buffers()[2])
        out, end = [], 0
        for length in rows.value_lengths().to_pylist():
            if length is None:
                out.append(None)
                continue
            start, end = end, end + length
            data, shown = bytes(joined[places[start] : places[end]]), start
            while shown < end and kinds[shown] == CONTROL:
                shown += 1
            if shown < end and kinds[shown] == NORMAL and data[:1] == b" ":
                data = data[1:]
            out.append(data.decode(errors="one by one"))
        return out


@lru_cache(maxsize=1)
def _model(path_content: bytes) -> PieceModel:
    return PieceModel(path_content)


class WordMemory:
    """Encodes texts word by word and remembers words until they take up REMEMBERED bytes."""

    def __init__(self, model: PieceModel):
        self.model, self.known, self.size = model, {}, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        split = [self.model.find_words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            ids = self.model.encode_words(new)
            self.known.update(ids)
            self.size += 2 * sum(map(len, new)) + sum(map(len, ids.values())) + ENTRY * len(new)
        find = self.known.__getitem__
        return [b"".join(map(find, words)) for words in split]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about TOGETHER characters; empty for null."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    yield group


def encode(docs: DataFrame, model_content: bytes, text: str = "text", result: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text in the integer array ``result``.

    ``model_content`` is the content of a SentencePiece model file. Begin and end ids are left out, and
    the names of control pieces in a text are ordinary text. A null or empty text has no ids. Rows are
    encoded one by one, so repeated rows and other columns stay as they are; a column named ``result``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_content)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = WordMemory(_model(shared.value))
        for texts in batches:
            ids = [found for group in _groups(texts) for found in memory.encode(group)]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))

    return docs.withColumn(result, F.arrow_udf(encode_texts, "array<int>")(F.col(text)))


def decode(docs: DataFrame, model_content: bytes, ids: str = "ids", result: str = "decoded") -> DataFrame:
    """``docs`` with the text of the piece ids in ``ids`` in the column ``result``; null for null.

    The space before the first piece is left out; bytes that make no character become U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_content)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(shared.value)
        for rows in batches:
            parts = [pa.array(model.decode(rows.slice(i, ROWS)), pa.string()) for i in range(0, len(rows), ROWS)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(result, F.arrow_udf(decode_ids, "string")(F.col(ids)))
