"""Language identification from word frequencies, backing off to shorter and shorter n-grams.

A known word adds its log frequency in each language. An unseen word falls back to its known
character n-grams of the longest length that has any: four characters, then three, down to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.scratch import rewritten

UNKNOWN = "und"
LONGEST_GRAM = 4
#: Added to the number of times that each entry was seen in each language.
SMOOTHING = 0.1
#: Letters in a row; longer runs are cut into words of this many letters.
WORD = re.compile(r"[^\W\d_]{1,32}")


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of ``word`` with a mark at either end."""
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """What is known about words and n-grams in languages, which are sorted by falling number of training words.

    ``unseen`` has the log frequency of an unseen entry in each language, by size (0 for words). An entry
    that a language has adds a ``gain`` there. Only such pairs are kept: those of row ``r`` stand between
    ``starts[r]`` and ``starts[r + 1]``, with their languages in ``lang``.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    unseen: np.ndarray
    starts: np.ndarray
    lang: np.ndarray
    gain: np.ndarray

    def gains(self, rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Sum of the gains of some entries in each language, each entry times its share."""
        first = self.starts[rows]
        sizes = self.starts[rows + 1] - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.lang[at], self.gain[at] * np.repeat(shares, sizes), len(self.languages))

    def backoff(self, word: str) -> tuple[int, list[int], list[float]]:
        """Size, rows and equal shares of the longest known n-grams of an unseen word; no rows if none is known."""
        for size in range(LONGEST_GRAM, 0, -1):
            if rows := [self.grams[g] for g in grams(word, size) if g in self.grams]:
                return size, rows, [1 / len(rows)] * len(rows)
        return 0, [], []

    def predictor(self):
        """A function from a text to its language and score."""
        backoff = lru_cache(maxsize=1 << 16)(self.backoff)
        row_of = self.words.get

        def predict(text: str | None) -> tuple[str, float]:
            if not text or not self.languages or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            words = WORD.findall(text.lower())
            found = [row_of(word, -1) for word in words]
            rows = [row for row in found if row >= 0]
            shares, of_size = [1.0] * len(rows), [len(rows)] + [0] * LONGEST_GRAM
            for word, row in zip(words, found):
                if row < 0:
                    size, parts, part_shares = backoff(word)
                    if parts:
                        of_size[size] += 1
                        rows += parts
                        shares += part_shares
            total = np.array(of_size) @ self.unseen + self.gains(np.array(rows, dtype=np.int64), np.array(shares))
            best = int(total.argmax())
            return self.languages[best], float(1 / np.exp((total - total[best]) / max(1, len(words))).sum())

        return predict


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words (size 0) and n-grams of each batch with their numbers by language."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch["lang"], batch["text"]):
            words[lang].update(WORD.findall(text.lower()))
        for lang, counts in words.items():
            if not counts:
                continue
            yield pd.DataFrame({"lang": lang, "size": 0, "gram": list(counts), "n": list(counts.values())})
            for size in range(1, LONGEST_GRAM + 1):
                found: Counter = Counter()
                for word, n in counts.items():
                    for gram in grams(word, size):
                        found[gram] += n
                yield pd.DataFrame({"lang": lang, "size": size, "gram": list(found), "n": list(found.values())})


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_documents: int = 10_000,
    max_words: int = 25_000,
    max_grams: int = 25_000,
) -> LanguageModel:
    """Learn a model from labelled documents; rows without a text or a language are left out.

    The model is fitted on a random sample of at most about ``max_documents`` labelled rows, half of them
    dealt equally to the languages, so that small languages are learned in a corpus of any size. It keeps
    the ``max_words`` words and ``max_grams`` n-grams that are most frequent in each language, whatever
    the number of languages.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}  # one row per language
    n_labelled = sum(sizes.values())
    shares = {name: min(1.0, max_documents / 2 * (1 / n_labelled + 1 / (len(sizes) * n))) for name, n in sizes.items()}
    sample = labelled.sampleBy("lang", shares, seed=7) if n_labelled > max_documents else labelled
    counts = rewritten(
        sample.mapInPandas(_count, "lang string, size int, gram string, n long")
        .groupBy("size", "gram", "lang")
        .agg(F.sum("n").alias("n")),
        "language-counts",
    )
    total = {(row["lang"], row["size"]): row["n"] for row in counts.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    languages = sorted((name for name, size in total if size == 0), key=lambda name: (-total[name, 0], name))
    is_word = F.col("size") == 0
    place = F.row_number().over(Window.partitionBy("lang", is_word).orderBy(F.desc("n"), "size", "gram"))
    frequent = counts.withColumn("place", place).where(F.col("place") <= F.when(is_word, max_words).otherwise(max_grams))
    top = (
        counts.join(frequent.select("size", "gram").distinct(), ["size", "gram"], "left_semi")
        .groupBy("size", "gram").agg(F.collect_list(F.struct("lang", "n")).alias("found"))
        .toArrow()  # the model once
    )
    size, gram = top["size"].to_numpy(), top["gram"].to_pylist()
    found = top["found"].combine_chunks()
    number = {name: i for i, name in enumerate(languages)}
    pairs = found.flatten()
    kept = np.bincount(size > 0, minlength=2)
    of = np.array([[total.get((name, n), 0) for name in languages] for n in range(LONGEST_GRAM + 1)], dtype=np.float64)
    entries = np.where(np.arange(LONGEST_GRAM + 1) > 0, kept[1], kept[0])
    return LanguageModel(
        languages,
        {gram[i]: i for i in np.flatnonzero(size == 0).tolist()},
        {gram[i]: i for i in np.flatnonzero(size > 0).tolist()},
        np.log(SMOOTHING / (of + SMOOTHING * (entries[:, None] + 1))),
        np.append(0, np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64),
        np.array([number[name] for name in pairs.field("lang").to_pylist()], dtype=np.int32),
        np.log(pairs.field("n").to_numpy(zero_copy_only=False) / SMOOTHING + 1).astype(np.float32),
    )


def predict_languages(
    docs: DataFrame, model: LanguageModel, text: str | Column = "text", result: str = "language"
) -> DataFrame:
    """``docs`` with a struct column ``result`` of ``lang`` and ``score`` for each whole text.

    The score compares the mean log frequency per word between languages: near 1 if one stands
    out, one over the number of languages if none does. ``lang`` is :data:`UNKNOWN` with score 0
    for a null text, a text without a letter, or a model that has learned no language. On a tie
    the language with more training words wins. Every row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = shared.value.predictor()
        for texts in batches:
            yield pd.DataFrame([of(x) for x in texts], columns=["lang", "score"])

    return docs.withColumn(result, predict(F.col(text) if isinstance(text, str) else text))
