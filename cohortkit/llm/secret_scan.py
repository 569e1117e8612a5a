"""Secrets in documents: known forms, and long strings that look random.

Known forms are assignments such as ``token = "..."``, access key ids and long hexadecimal runs.
Other strings of letters and digits go through a test battery for the encoding they seem to use, the
smallest alphabet that has all their characters:

* chi-squared uniformity of the symbol counts over that alphabet, runs above and below its middle, and
  serial correlation of neighbours: a string that fails one of them is regular
  (``0123456789abcdef``), not random;
* likelihood ratio: how much more probable the string is as random symbols of that alphabet than as an
  ordinary identifier, which has usual letter pairs and keeps letters and digits together. Ordinary
  strings reach a ratio of x with a chance of at most 1/x, which gives the p-value. Longer strings and
  letters confined to a small alphabet are stronger evidence.

Over many documents some ordinary strings get small p-values. Benjamini-Hochberg thresholds, set for
each length class over all documents, hold the expected share of false finds.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.scratch import rewritten

#: Known forms in the order in which they are listed where two start at the same place.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_VALUE = 8
KEYWORDS = (b"passw", b"secret", b"token", b"api")

#: Strings that may be random: 20 characters or more, with a letter and a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Smallest length of each length class.
LENGTH_CLASSES = (20, 32, 48, 96)
#: Alphabets from small to large; a string uses the first that has all its characters.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_",
)
#: Rarity of letter pairs in ordinary words and identifiers, a to z: after the letter of the row, the
#: letter of the column has a chance of about 2 to the power of minus the digit.
LETTER_PAIRS = """
    64448758596343959333677769 35464787458377469446499848 37663783594467279563579969 46652677398466469545577879
    47445568798553756324766579 47664369289476379455498979 47662654498464569445578987 27662787397666379464588969
    56455659898442459543969695 39562687464777358747377777 46562666378475668544675968 37652688398477369854578959
    35762798398657339756589959 47433538496676469743568979 65447668696442549354465699 38673686498487449354587949
    67677777699675775556176999 37552768397656369444567969 58573775496677558742487969 47562684398667469445587958
    54564669599343649343899899 26781777399767579667987988 37663675298574469346776699 56364686388657639652777448
    55454577598554528533666766 47661777389667468767797555
""".split()
#: Chances in ordinary identifiers that a letter, a digit or a separator (columns) follows each of them (rows).
KIND_PAIRS = ((0.84, 0.06, 0.10), (0.10, 0.80, 0.10), (0.70, 0.25, 0.05))
#: Chance that neighbouring letters of an ordinary identifier in mixed case differ in case.
CASE_CHANGE = 1 / 3
#: A string fails the uniformity, the runs or the serial-correlation test beyond this many standard deviations.
REGULAR = 3.0
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
STEPS = 300

SCAN_SCHEMA = (
    "n_assign long, n_access long, n_hex long, kinds array<int>, starts array<int>, ends array<int>, "
    "found_starts array<int>, found_ends array<int>, found_classes array<int>, found_steps array<int>"
)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms in ``text``, sorted."""
    lower = text.encode().lower()
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    return sorted(found)


def _ordinary_pairs() -> tuple[np.ndarray, np.ndarray]:
    """log2 chances in ordinary identifiers of each first symbol, and of each symbol after each other.

    Symbols are numbered as in the largest alphabet. Upper and lower case count as the same letter.
    """
    symbols = ALPHABETS[-1]
    kind = np.array([0 if c.isalpha() else 1 if c.isdigit() else 2 for c in symbols])
    letter = np.array([ord(c.lower()) - ord("a") if c.isalpha() else 0 for c in symbols])
    pairs = 2.0 ** -np.array([[int(digit) for digit in row] for row in LETTER_PAIRS])
    pairs /= pairs.sum(axis=1, keepdims=True)
    first = np.where(kind == 0, pairs.mean(axis=0)[letter], np.where(kind == 1, 1 / 10, 1 / 4))
    within = np.where((kind[:, None] == 0) & (kind == 0), pairs[letter[:, None], letter], first)
    return np.log2(first / 3), np.log2(np.array(KIND_PAIRS)[kind[:, None], kind] * within)


FIRST_BITS, PAIR_BITS = _ordinary_pairs()
SYMBOL = {c: i for i, c in enumerate(ALPHABETS[-1])}


def ordinary_bits(value: str) -> float:
    """log2 of the chance of ``value`` among ordinary identifiers of its length."""
    at = [SYMBOL[c] for c in value]
    upper = [c.isupper() for c in value if c.isalpha()]
    changes = sum(a != b for a, b in zip(upper, upper[1:]))
    bits = FIRST_BITS[at[0]] + PAIR_BITS[at[:-1], at[1:]].sum() - 2  # a quarter each: upper, lower; half: mixed case
    if changes:
        bits += changes * math.log2(CASE_CHANGE) + (len(upper) - 1 - changes) * math.log2(1 - CASE_CHANGE)
    return float(bits)


def text_likeness(value: str) -> float:
    """Chance that an ordinary identifier looks as random as ``value``; 1 for a regular string."""
    symbols = set(value)
    alphabet = next((a for a in ALPHABETS if symbols <= set(a)), None)
    if alphabet is None:
        return 1.0
    at = np.array([alphabet.index(c) for c in value], dtype=np.float64)
    n = len(at)
    high = at >= len(alphabet) / 2
    n_high = int(high.sum())
    spread = 2 * n_high * (n - n_high)
    if not spread:
        return 1.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    runs_z = (runs - 1 - spread / n) / math.sqrt(max(1e-9, spread * (spread - n) / (n * n * (n - 1))))
    centred = at - at.mean()
    serial_z = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(n)
    free = len(alphabet) - 1
    chi_squared = float((np.bincount(at.astype(int)) ** 2).sum()) * len(alphabet) / n - n
    uniform_z = ((chi_squared / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    if uniform_z > REGULAR or abs(runs_z) > REGULAR or abs(serial_z) > REGULAR:
        return 1.0
    # The alphabet is chosen by the string, so each of the alphabets gets an equal share of the chance.
    return min(1.0, len(ALPHABETS) * 2.0 ** min(0.0, ordinary_bits(value) + n * math.log2(len(alphabet))))


def random_candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end, length class, p-value step) of strings outside ``known`` that may be random."""
    found, known = [], sorted(known)
    starts = [start for start, *_ in known]
    furthest = list(accumulate((end for *_, end in known), max))
    for m in CANDIDATE.finditer(text):
        value = m[0].rstrip("=")
        if not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
            continue
        before = bisect_left(starts, m.end())
        if before and furthest[before - 1] > m.start():
            continue
        p = text_likeness(value)
        size = sum(len(value) >= least for least in LENGTH_CLASSES) - 1
        found.append((m.start(), m.end(), size, min(STEPS, int(-10 * math.log10(max(p, 1e-31))))))
    return found


def _scan_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in SCAN_SCHEMA.split(", ")]
    for texts in batches:
        rows = []
        for text in texts:
            known = known_secrets(text or "")
            found = random_candidates(text or "", known)
            counts = [sum(kind == k for _, kind, _ in known) for k in range(3)]
            rows.append((*counts, *([x[i] for x in known] for i in (1, 0, 2)), *([x[i] for x in found] for i in range(4))))
        yield pd.DataFrame(rows, columns=names)


def false_discovery_steps(found: DataFrame, rate: float) -> list[int]:
    """By length class, the smallest p-value step that holds false finds at ``rate``; over STEPS if none.

    ``found`` has a ``length_class`` and a ``step`` for each candidate of all documents. A p-value
    counts as the upper end of its step, so the rate is held despite the rounding.
    """
    counts = found.groupBy("length_class", "step").count().collect()  # at most classes x steps
    least = []
    for size in range(len(LENGTH_CLASSES)):
        at = np.zeros(STEPS + 1)
        for row in counts:
            if row["length_class"] == size:
                at[row["step"]] += row["count"]
        as_small = at[::-1].cumsum()[::-1]
        holds = at.sum() * 10 ** (-np.arange(STEPS + 1) / 10) <= rate * as_small
        least.append(int(np.flatnonzero(holds & (as_small > 0))[0]) if (holds & (as_small > 0)).any() else STEPS + 1)
    return least


def _thresholds(scanned: DataFrame, rate: float) -> list[int]:
    found = scanned.select(F.explode(F.arrays_zip(F.col("_scan.found_classes"), F.col("_scan.found_steps"))).alias("f"))
    return false_discovery_steps(found.select("f.*").toDF("length_class", "step"), rate)


def scan_secrets(
    docs: DataFrame, text: str = "text", result: str = "secrets", false_finds: float = 0.05
) -> DataFrame:
    """``docs`` without ``text``, with a struct column ``result`` for the secrets of each text.

    It holds ``n_assign``, ``n_access`` and ``n_hex`` (known forms), and the arrays ``known`` and
    ``spans`` of ``start``, ``kind`` (an index of :data:`KINDS`) and ``end`` in code points, end
    exclusive, sorted. ``spans`` has the known forms and the random strings that pass the
    thresholds; a random string never overlaps a known form. A null or empty text has none. The
    texts are read once: what was found is written to the shared folder, then the thresholds are
    set over all of it. Every row gives one row.
    """
    kept = [F.col(c) for c in docs.columns if c != text]
    scanned = rewritten(docs.select(*kept, F.pandas_udf(_scan_texts, SCAN_SCHEMA)(F.col(text)).alias("_scan")), "secret-scan")
    least = F.array(*map(F.lit, _thresholds(scanned, false_finds)))
    field = lambda name: F.col(f"_scan.{name}")
    span = lambda start, kind, end: F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))
    known = F.transform(
        F.arrays_zip(field("starts"), field("kinds"), field("ends")), lambda x: span(x["starts"], x["kinds"], x["ends"])
    )
    found = F.arrays_zip(field("found_starts"), field("found_ends"), field("found_classes"), field("found_steps"))
    random = F.transform(
        F.filter(found, lambda x: x["found_steps"] >= F.get(least, x["found_classes"])),
        lambda x: span(x["found_starts"], F.lit(KINDS.index("random")), x["found_ends"]),
    )
    counts = [field(name).alias(name) for name in ("n_assign", "n_access", "n_hex")]
    secrets = F.struct(*counts, known.alias("known"), F.array_sort(F.concat(known, random)).alias("spans"))
    return scanned.withColumn(result, secrets).drop("_scan")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ","
    )


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", false_finds: float = 0.05) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and other columns stay."""
    least = _thresholds(rewritten(docs.select(F.pandas_udf(_scan_texts, SCAN_SCHEMA)(F.col(text)).alias("_scan")), "secret-scan"), false_finds)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: x and _masked(x, least, mask))

    return docs.withColumn(text, masked(F.col(text)))


def _masked(text: str, least: list[int], mask: str) -> str:
    known = known_secrets(text)
    spans = [(start, end) for start, _, end in known]
    spans += [(start, end) for start, end, size, step in random_candidates(text, known) if step >= least[size]]
    parts, last = [], 0
    for start, end in sorted(spans):
        if end > last:  # known forms can overlap each other
            parts += [text[last:start], mask] if start >= last else []
            last = end
    return "".join([*parts, text[last:]])
