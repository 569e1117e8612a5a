"""Log probabilities of texts under a hashed maximum-entropy model of word n-grams.

The model predicts each word from the one before (bigram), the one before that (skip) and both
(trigram). A word is reached by left-or-right decisions in a binary tree in which frequent words have
short ways. Each decision starts from the word counts, and adds a weight for each of the three
features; pairs of feature and decision are hashed to the weights. The first decisions are about the
word's ending, which tells much about its language and its part of speech. Every word counts as context,
common words by themselves and others by their ending, and every word gets its probability from its
context: frequent words have a leaf of their own, the others share the leaf of their ending and split
its probability by smoothed counts. The probabilities of all words add up to one. The numbers of leaves and of weights grow with the square root of the number of distinct words.

Training passes the weights to every partition, takes gradient steps on all its words there, and
averages the weights by how often each was used. Word counts cover the whole training text; counts of
rare words are joined to the documents, so nothing that grows in proportion to the corpus is sent
anywhere whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.scratch import rewritten
from cohortkit.llm.text import space_words

#: Words with a leaf of their own, and weights, for each unit of the square root of the distinct words.
OWN_LEAVES, WEIGHTS = 256, 1024
#: Words with a leaf of their own for each leaf that other words share.
PER_SHARED = 16
#: Bytes of a word's ending. Words seen less often than ``COMMON`` count as context by their ending.
ENDING, COMMON = 2, 100
#: Stands for the place before a text.
BEGIN = np.uint64(0x5851F42D4C957F2D)
#: The end of a text is a word, too.
END = b""
SMOOTHING = 0.1
#: Words that are scored, or make one gradient step, together.
STEP = 1 << 14
#: More than the longest way in the tree.
MOST_DECISIONS = np.uint8(255)
#: Weights that are averaged together, and the fewest training words for each weight in a partition.
SLICE, WORDS_PER_WEIGHT = 1 << 14, 4


HASH = xxhash.xxh64_intdigest


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words of a text and its end."""
    return [*space_words(text), END]


def grown(n_distinct: int, unit: int) -> int:
    """``unit`` times the square root of the number of distinct words, as the next power of two."""
    return 1 << math.ceil(math.log2(unit * math.sqrt(max(1, n_distinct))))


class WordTable:
    """Facts about words, worked out once for each word as long as it is remembered."""

    def __init__(self, facts_of: Callable[[np.ndarray, np.ndarray], list[np.ndarray]], remembered: int = 1 << 18):
        """``facts_of`` gets hashes of words and of their endings, and returns arrays of what is known about each."""
        self.facts_of, self.remembered = facts_of, remembered
        self.place: dict[bytes, int] = {}
        self.facts: list[np.ndarray] = []

    def __call__(self, words: list[bytes]) -> list[np.ndarray]:
        if len(self.place) > self.remembered:
            self.place = {}
        new = list(set(words).difference(self.place))
        first = len(self.place)
        self.place.update(zip(new, range(first, first + len(new))))
        for i, fact in enumerate(self.facts_of(hashes(new), endings(new)) if new else ()):
            if i == len(self.facts):
                self.facts.append(np.zeros(self.remembered, dtype=fact.dtype))
            if first + len(new) > len(self.facts[i]):
                self.facts[i] = np.append(self.facts[i], np.zeros(len(new) + self.remembered, dtype=fact.dtype))
            self.facts[i][first : first + len(new)] = fact
        at = np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))
        return [fact[at] for fact in self.facts]


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the words with leaves of their own, their counts, and the tree over all leaves.

    The leaves that other words share follow; ``shared`` has the smoothed count of all words of each.
    ``parent`` leads from each leaf and decision to the decision above it, the last one being the root;
    ``right`` tells on which side it is, ``prior`` the log odds of the right side by counts, ``depth``
    the number of decisions above, and ``keys`` are hashes of the decisions.
    """

    hashes: np.ndarray
    counts: np.ndarray
    shared: np.ndarray
    parent: np.ndarray
    right: np.ndarray
    prior: np.ndarray
    depth: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, endings: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> Vocabulary:
        order = np.argsort(words)
        groups = np.append(endings[order] % len(shared), np.arange(len(shared)))
        return cls(words[order], counts[order], shared, *_tree(np.append(counts[order] + SMOOTHING, shared), groups))

    def places(self, words: np.ndarray, endings: np.ndarray) -> list[np.ndarray]:
        """Leaves of words, given by their hashes, and what they are as context: common words
        themselves, others their endings."""
        at = find(self.hashes, words)
        common = np.append(self.counts >= COMMON, False)[at]
        return [np.where(at >= 0, at, len(self.hashes) + endings % len(self.shared)), np.where(common, words, endings)]


def _tree(mass: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, ...]:
    """Parents, sides, prior log odds, depths and keys of a tree over leaves of the given mass.

    It is a Huffman tree of endings, each of which is a Huffman tree of its leaves.
    """
    n = len(mass)
    parent, right, prior = [0] * (2 * n - 1), [False] * (2 * n - 1), [0.0] * (2 * n - 1)
    made = n

    def joined(nodes: list[int], light: list[float]) -> tuple[int, float]:
        """The top of a tree over nodes of rising mass, and its mass."""
        nonlocal made
        first, heavy, leaf, inner = made, [], 0, 0
        for _ in range(len(nodes) - 1):
            pair = []
            for side in (False, True):
                if inner == len(heavy) or leaf < len(nodes) and light[leaf] <= heavy[inner]:
                    child, weight, leaf = nodes[leaf], light[leaf], leaf + 1
                else:
                    child, weight, inner = first + inner, heavy[inner], inner + 1
                parent[child], right[child] = made, side
                pair.append(weight)
            heavy.append(sum(pair))
            prior[made] = math.log(pair[1] / pair[0])
            made += 1
        return (made - 1, heavy[-1]) if heavy else (nodes[0], light[0])

    order = np.lexsort((mass, endings))
    cuts = [0, *(np.flatnonzero(np.diff(endings[order])) + 1).tolist(), n]
    leaves, light = order.tolist(), mass[order].tolist()
    tops = sorted((joined(leaves[a:b], light[a:b]) for a, b in zip(cuts, cuts[1:])), key=lambda top: top[1])
    joined(*map(list, zip(*tops)))
    depth = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    keys = np.arange(2 * n - 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return np.array(parent, np.int32), np.array(right), np.array(prior, np.float32), np.array(depth, np.uint8), keys


def hashes(words: list[bytes]) -> np.ndarray:
    return np.array([HASH(word) for word in words], dtype=np.uint64).view(np.int64)


def endings(words: list[bytes]) -> np.ndarray:
    return hashes([word[-ENDING:] for word in words])


def find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted array ``ordered``, -1 if it isn't there."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def features(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bigram, skip and trigram context of each word; texts begin at ``starts``."""
    before = np.append(BEGIN, words[:-1].view(np.uint64))
    before[starts] = BEGIN
    skip = np.append(BEGIN, before[:-1])
    skip[starts] = BEGIN
    return [before, skip * np.uint64(0x9E3779B97F4A7C15), before * np.uint64(0xC2B2AE3D27D4EB4F) + skip]


def _by_depth(tree: Vocabulary, leaves: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple]:
    """Parts of the words, those with the longest ways first: their places, leaves and contexts."""
    for low in range(0, len(leaves), STEP):
        order = low + np.argsort(MOST_DECISIONS - tree.depth[leaves[low : low + STEP]], kind="stable")
        yield order, leaves[order], [context[order] for context in contexts]


def _decisions(weights: np.ndarray, tree: Vocabulary, leaves: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple]:
    """From the leaves up, for the first words, which have a decision left: the weights used, the log
    odds of the right side, and whether the word is there."""
    shift = np.uint64(64 - (len(weights) - 1).bit_length())
    node, ways = leaves, np.bincount(tree.depth[leaves], minlength=1)
    for n in len(leaves) - np.cumsum(ways)[:-1]:
        node = node[:n]
        up = tree.parent[node]
        key, slots, odds = tree.keys[up], [], tree.prior[up]
        for context in contexts:
            slot = context[:n] ^ key
            slot *= np.uint64(0x9E3779B97F4A7C15)
            slot >>= shift
            slots.append(slot.view(np.int64))
            odds += weights[slots[-1]]
        yield slots, np.clip(odds, -60, 60, out=odds), tree.right[node]
        node = up


def log_probabilities(weights: np.ndarray, tree: Vocabulary, leaves: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each leaf given the words before it."""
    out = np.zeros(len(leaves))
    for places, own, before in _by_depth(tree, leaves, contexts):
        total = np.zeros(len(own))
        for _, odds, right in _decisions(weights, tree, own, before):
            odds *= 1 - 2 * right.astype(np.float32)
            np.exp(odds, out=odds)
            odds += 1
            total[: len(odds)] -= np.log(odds, out=odds)
        out[places] = total
    return out


def descend(weights: np.ndarray, used: np.ndarray, tree: Vocabulary, leaves: np.ndarray, contexts: list[np.ndarray], rate: float) -> None:
    """Gradient steps on some words; a weight moves less the more often it has been used."""
    for _, own, before in _by_depth(tree, leaves, contexts):
        for slots, odds, right in _decisions(weights, tree, own, before):
            move = np.float32(rate) * (right - 1 / (1 + np.exp(-odds)))
            for slot in slots:
                np.add.at(used, slot, np.float32(1))
                np.add.at(weights, slot, move / (used[slot] + np.float32(5)))


def _training_pass(weights: np.ndarray, vocabulary: Vocabulary, rate: float):
    """A function that trains on the texts of a partition and yields slices of the weights and their uses."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(vocabulary.places)
        own, used = weights.copy(), np.zeros(len(weights), np.float32)
        for words, starts in _joined(batch["text"] for batch in batches):
            leaves, context = table(words)
            descend(own, used, vocabulary, leaves, features(context, starts), rate)
        for low in range(0, len(own), SLICE):
            if used[low : low + SLICE].any():
                yield pd.DataFrame({"slice": [low], "weights": [own[low : low + SLICE].tobytes()], "used": [used[low : low + SLICE].tobytes()]})

    return train


def _average(slices: pd.DataFrame) -> pd.DataFrame:
    """Mean of one slice's weights by use; not a number where none was used."""
    total, n = 0.0, 0.0
    for own, used in zip(slices["weights"], slices["used"]):
        times = np.frombuffer(used, np.float32).astype(np.float64)
        total, n = total + np.frombuffer(own, np.float32) * times, n + times
    mean = np.where(n > 0, total / np.maximum(n, 1), np.nan).astype(np.float32)
    return pd.DataFrame({"slice": slices["slice"].iloc[:1], "weights": [mean.tobytes()]})


def _joined(batches: Iterable[Iterable[str | None]]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of some texts in a row, and where each text starts."""
    for texts in batches:
        words: list[bytes] = []
        starts: list[int] = []
        for text in texts:
            starts.append(len(words))
            words += tokens(text)
            if len(words) >= STEP:
                yield words, np.array(starts)
                words, starts = [], []
        if words:
            yield words, np.array(starts)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch["text"]:
            counts.update(tokens(text))
        yield pd.DataFrame({"hash": hashes(list(counts)), "ending": endings(list(counts)), "n": list(counts.values())})


def train(texts: DataFrame, vocabulary: Vocabulary, n_words: int, n_weights: int, passes: int = 2, rate: float = 1.0) -> np.ndarray:
    """Weights after each row of ``texts`` has been used once, in ``passes`` rounds of averaging.

    ``texts`` has the columns ``text`` and ``bucket``, a number that spreads the rows over the rounds,
    and ``n_words`` words in all. Partitions are joined until each has enough words for the weights.
    """
    weights, context = np.zeros(n_weights, np.float32), texts.sparkSession.sparkContext
    partitions = max(context.defaultParallelism, n_words // (passes * WORDS_PER_WEIGHT * n_weights))
    for turn in range(passes):
        shared = context.broadcast((weights, vocabulary))

        def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return _training_pass(*shared.value, rate)(batches)

        moved = (
            texts.where(F.pmod("bucket", F.lit(passes)) == turn).select("text").coalesce(partitions)
            .mapInPandas(step, "slice long, weights binary, used binary")
            .groupBy("slice").applyInPandas(_average, "slice long, weights binary")
            .toArrow().to_pylist()  # the weights once
        )
        weights = weights.copy()
        for row in moved:
            own, new = weights[row["slice"] : row["slice"] + SLICE], np.frombuffer(row["weights"], np.float32)
            own[:] = np.where(np.isnan(new), own, new)
    return weights


SCORE_SCHEMA = "n_tokens long, known long, base double, model double, rare array<long>"


def score(docs: DataFrame, is_training: str, text: str = "text", result: str = "lm", passes: int = 2) -> DataFrame:
    """``docs`` without ``text``, with a struct column ``result`` for the whole text of each row.

    The model learns from the rows where the column ``is_training`` is true and scores all rows.
    ``result`` has ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone) and ``score``
    (by the model). A null text is empty: its end is its only token. Without training rows every
    word is unseen. Every row gives one row, repeated rows included.
    """
    spark = docs.sparkSession
    texts = docs.where(is_training).select(F.col(text).alias("text"), F.xxhash64(text).alias("bucket"))
    counts = rewritten(
        texts.select("text").mapInPandas(_count_words, "hash long, ending long, n long").groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "lm-counts"
    )
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_all + SMOOTHING * (n_distinct + 1)
    n_own = grown(n_distinct, OWN_LEAVES)
    top = counts.orderBy(F.desc("n"), "hash").limit(n_own).toArrow().to_pandas()
    own, seen = top["hash"].to_numpy(dtype=np.int64), top["n"].to_numpy(dtype=np.float64)
    n_shared = n_own // PER_SHARED if n_distinct > n_own else 1
    mass = np.full(n_shared, SMOOTHING)  # of a word that training has not seen
    for row in counts.groupBy(F.pmod("ending", F.lit(n_shared)).alias("leaf")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pylist():
        mass[row["leaf"]] += row["n"] + SMOOTHING * row["words"]
    ending = top["ending"].to_numpy(dtype=np.int64)
    mass -= np.bincount(ending % n_shared, seen + SMOOTHING, n_shared)
    vocabulary = Vocabulary.of(own, ending, seen, np.maximum(mass, SMOOTHING))
    shared = spark.sparkContext.broadcast((train(texts, vocabulary, n_all, grown(n_distinct, WEIGHTS), passes), vocabulary))

    def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, vocabulary = shared.value
        n_own = len(vocabulary.hashes)
        own = np.log10((vocabulary.counts + SMOOTHING) / total)
        rest = -np.log10(vocabulary.shared / total)

        def facts(words: np.ndarray, endings: np.ndarray) -> list[np.ndarray]:
            leaves, context = vocabulary.places(words, endings)
            # By counts alone, and what turns a leaf's probability into that of a word sharing it, but for the word's count.
            return [words, leaves, context, np.append(own, np.zeros(len(rest)))[leaves], np.append(np.zeros(n_own), rest)[leaves]]

        table = WordTable(facts)
        for series in batches:
            rows = []
            for words, starts in _joined([series]):
                word, leaves, context, base, share = table(words)
                found = leaves < n_own
                model = log_probabilities(weights, vocabulary, leaves, features(context, starts)) / np.log(10) + share
                sums = [np.add.reduceat(x, starts).tolist() for x in (found.astype(np.int64), base, model)]
                ends = np.append(starts[1:], len(words))
                rare = np.split(word[~found], np.cumsum(np.add.reduceat((~found).astype(np.int64), starts))[:-1])
                rows += zip((ends - starts).tolist(), *sums, rare)
            yield pd.DataFrame(rows, columns=["n_tokens", "known", "base", "model", "rare"])

    kept = [F.col(c) for c in docs.columns if c != text]
    scored = rewritten(
        docs.select(*kept, F.pandas_udf(score_texts, SCORE_SCHEMA)(F.col(text)).alias("_lm"), F.monotonically_increasing_id().alias("_row")),
        "lm-scores",
    )
    n = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("_row", F.explode("_lm.rare").alias("hash")).join(counts, "hash", "left").groupBy("_row")
        .agg(F.sum(F.log10((n + SMOOTHING) / total)).alias("_rare"), F.count("n").alias("_known"))
    )
    rare_sum = F.coalesce("_rare", F.lit(0.0))
    return scored.join(rare, "_row", "left").withColumn(
        result,
        F.struct(
            F.col("_lm.n_tokens").alias("n_tokens"),
            (F.col("_lm.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
            F.lit(n_all).cast("long").alias("train_tokens"),
            (F.col("_lm.base") + rare_sum).alias("base_score"),
            (F.col("_lm.model") + rare_sum).alias("score"),
        ),
    ).drop("_lm", "_row", "_rare", "_known")
