"""Quality rules for documents with cutoffs that are certified to reject few good ones.

Labelled documents are the holdout. The cutoffs of all rules tighten together along a ladder of joint
steps, fixed in advance. For each stratum (such as a language) the holdout shows how many good documents
each step would reject. A step is certified if so few rejections would be unlikely, by the exact binomial
tail, were its true rejection rate above the limit. Steps are tested from the loosest on and testing stops at
the first that isn't certified, so each one may use the whole chance of error of its stratum; only the
strata divide it (Bonferroni). With the given confidence no stratum loses more than the given share of its
good documents. Four strata need about 86 good documents each, none of them rejected, to certify a step.

Everything is a column expression or an aggregation; no text passes through Python.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.scratch import rewritten

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated.
WINDOW = 5
#: Hard limits: fewest words, and the largest percentage of words in repeated windows.
FEWEST_WORDS, MOST_REPEATED = 10, 20

#: Share or mean that each rule looks at, by the fields of :func:`measure`, and its cutoff at each step
#: of the ladder, the loosest first.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / word_chars", (0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02)),
    "duplicate_lines": ("n_dup_lines / n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "repeated_words": ("n_repeat_words / n_words", (0.19, 0.17, 0.14, 0.11, 0.08, 0.05, 0.02)),
    "word_length": ("word_chars / n_words", (20.0, 15.0, 12.0, 10.0, 8.0, 7.0, 6.0)),
}
#: The cutoffs of all rules at each step.
LADDER = [dict(zip(RULES, step)) for step in zip(*(cutoffs for _, cutoffs in RULES.values()))]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of WINDOW words that occur more than once, first ones included."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeats(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(ordered, other)["hash"] == x["hash"], F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        starts = F.sort_array(F.transform(let(ordered, repeats), lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(starts, covered))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(hashes, count)).cast("long")


def measure(docs: DataFrame, text: str = "text", result: str = "quality") -> DataFrame:
    """``docs`` without ``text``, with a struct column ``result`` of counts over each whole text.

    Words are runs of characters other than ASCII white space. ``n_lines`` counts the lines with a
    word, ``n_dup_lines`` those equal to an earlier one. A null text has no words and no lines. The
    counts are written to the shared folder, so the texts are read once.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    length = lambda column: F.char_length(column).cast("long")
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.translate(line, SPACE_CHARACTERS, "") != "")
    by_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    by_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct")))
    kept = [F.col(c) for c in docs.columns if c != text]
    counted = docs.select(
        *kept,
        by_words.alias("_words"),
        by_lines.alias("_lines"),
        length(F.translate(whole, SPACE_CHARACTERS, "")).alias("_chars"),
        (length(whole) - length(F.translate(whole, SYMBOLS, ""))).alias("_symbols"),
    )
    counts = rewritten(counted, "quality-counts")
    fields = {
        "n_words": F.col("_words.n"),
        "word_chars": F.col("_chars"),
        "n_symbols": F.col("_symbols"),
        "n_lines": F.col("_lines.n"),
        "n_dup_lines": F.col("_lines.n") - F.col("_lines.distinct"),
        "n_repeat_words": F.col("_words.repeated"),
    }
    return counts.withColumn(result, F.struct(*(c.alias(name) for name, c in fields.items()))).drop(
        "_words", "_lines", "_chars", "_symbols"
    )


def fails_limits(quality: Column) -> Column:
    """Whether a text has too few words or too many in repeated windows."""
    return (quality["n_words"] < FEWEST_WORDS) | (100 * quality["n_repeat_words"] > MOST_REPEATED * quality["n_words"])


def rule_value(rule: str, quality: Column) -> Column:
    """What ``rule`` looks at; 0 where there is nothing to divide by."""
    over, under = RULES[rule][0].split(" / ")
    return F.coalesce(F.try_divide(quality[over], quality[under]), F.lit(0.0))


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n! for n >= 0, by Stirling's series from n + 8 on."""
    x = n.cast("double") + 8
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    return series - sum((F.log(n + k) for k in range(2, 8)), F.log(n + F.lit(1.0)))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Chance of at most ``k`` events in ``n`` trials at ``rate``; 1 if ``k`` is no less than expected.

    Sums the terms from ``k`` downwards until they no longer change a double.
    """
    log_term = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate))
    last = F.least(k.cast("long"), F.ceil(9 * F.sqrt(n * rate * (1 - rate))) + 50)
    terms = F.aggregate(
        F.sequence(F.lit(0).cast("long"), last),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda sums, j: F.struct(
            (sums["term"] * (k - j) * (1 - rate) / ((n - k + j + 1) * rate)).alias("term"),
            (sums["total"] + sums["term"]).alias("total"),
        ),
        lambda sums: sums["total"],
    )
    return F.when(k >= n * rate, 1.0).otherwise(F.exp(log_term) * terms)


def is_beyond(cutoffs: dict[str, float] | Column, quality: Column) -> Column:
    """Whether a text is beyond the cutoff of any rule; a null cutoff rejects nothing."""
    beyond = [F.coalesce(rule_value(rule, quality) > cutoffs[rule], F.lit(False)) for rule in RULES]
    return reduce(or_, beyond)


def certified_cutoffs(
    good: DataFrame, stratum: str, quality: str = "quality", false_rejection: float = 0.05, error: float = 0.05
) -> DataFrame:
    """The cutoffs of the strictest certified step for each stratum of the good documents that has one.

    With a chance of at least ``1 - error``, the rules together reject at most ``false_rejection`` of
    the good documents of every stratum. Returns ``stratum``, ``n`` (its good documents), ``steps`` (those
    certified) and a column for each rule.
    """
    rejected = [F.count_if(is_beyond(step, F.col(quality))).alias(f"_{i}") for i, step in enumerate(LADDER)]
    strata = rewritten(good.groupBy(F.col(stratum).alias("stratum")).agg(F.count("*").alias("n"), *rejected), "quality-holdout")
    allowed = error / max(1, strata.count())
    passes = F.transform(
        F.array(*(F.col(f"_{i}") for i in range(len(LADDER)))), lambda k: binomial_tail(k, F.col("n"), false_rejection) <= allowed
    )
    first_failure = F.array_position(passes, False)
    steps = F.when(first_failure > 0, first_failure - 1).otherwise(len(LADDER)).cast("int")
    certified = strata.select("stratum", "n", steps.alias("steps")).where("steps > 0")
    cutoff = lambda rule: F.element_at(F.array(*(F.lit(step[rule]) for step in LADDER)), F.col("steps"))
    return rewritten(certified.select("*", *(cutoff(rule).alias(rule) for rule in RULES)), "quality-cutoffs")


def judge(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    stratum: str = "lang",
    good: str = "quality",
    false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """``docs`` without ``text``, with the counts of :func:`measure` in ``quality``, ``base_failed`` and ``kept``.

    ``labels`` marks good documents by 1 in the column ``good``; a document with several labels is
    good if all are 1, and rows without an id or a label are left out. ``base_failed`` tells of the
    hard limits; ``kept`` is false for those documents and for those beyond a certified cutoff. A
    null stratum is one of its own. Without labels only the hard limits reject.
    """
    measured = measure(docs, text).withColumn("base_failed", fails_limits(F.col("quality"))).withColumn(
        "_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    )
    good_ids = (
        labels.select(F.col(doc_id).alias("_id"), F.col(good).alias("_good")).dropna()
        .groupBy("_id").agg(F.min("_good").alias("_good")).where("_good = 1")
    )
    holdout = measured.where(~F.col("base_failed")).join(good_ids, F.col(doc_id) == F.col("_id"), "left_semi")
    cutoffs = certified_cutoffs(holdout, "_stratum", "quality", false_rejection, error)
    cutoffs = cutoffs.select(F.col("stratum").alias("_of"), F.struct(*RULES).alias("_cutoffs"))
    return (
        measured.join(cutoffs, F.col("_stratum") == F.col("_of"), "left")
        .withColumn("kept", ~F.col("base_failed") & ~is_beyond(F.col("_cutoffs"), F.col("quality")))
        .drop("_stratum", "_of", "_cutoffs")
    )
