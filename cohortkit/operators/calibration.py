"""Turns model scores into probabilities that never fall as the score rises (isotonic regression).

Neighbouring scores are pooled as long as a higher score has no higher share of positives. This is done
within ranges of scores first and then, for each model, between the pools that are left. Their shares
rise strictly, and n rows have no more than about n^(2/3) rising fractions, so the second step is small
however many scores there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.metrics import ROC_RANGES, with_ranges
from cohortkit.workspace import stored


def pools(subjects: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The place where the pool of each score starts; scores are in ascending order.

    Every round pools all runs in which the share of positives doesn't rise.
    """
    starts = np.arange(len(subjects))
    n, k = subjects.astype(np.float64), positives.astype(np.float64)
    while True:
        opens = np.append(True, k[1:] * n[:-1] > k[:-1] * n[1:])
        if opens.all():
            return np.repeat(starts, np.diff(np.append(starts, len(subjects))))
        first = np.flatnonzero(opens)
        starts, n, k = starts[first], np.add.reduceat(n, first), np.add.reduceat(k, first)


def _pool_range(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("score", ignore_index=True)
    first = pools(rows["subjects"].to_numpy(), rows["positives"].to_numpy())
    return rows.assign(pool=rows["score"].to_numpy()[first])[["model", "score", "subjects", "positives", "pool"]]


def _pool_model(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("pool", ignore_index=True)
    sums = rows[["subjects", "positives"]].groupby(pools(rows["subjects"].to_numpy(), rows["positives"].to_numpy())).transform("sum")
    return rows[["model", "pool"]].assign(probability=sums["positives"] / sums["subjects"])


def calibrate(scores: DataFrame, ranges: int = ROC_RANGES) -> DataFrame:
    """The probability of label 1.0 at each score of a model: model, score, subjects, positives, probability.

    Of all functions that never fall it has the smallest squared difference from the labels. ``scores``
    has model, score and label (1.0 or 0.0).
    """
    counts = stored(scores.groupBy("model", "score").agg(
        F.count(F.lit(1)).alias("subjects"), F.count_if(F.col("label") == 1.0).alias("positives")), "calibration_counts")
    in_ranges = stored(with_ranges(counts, ranges).groupBy("model", "bucket").applyInPandas(
        _pool_range, "model string, score double, subjects long, positives long, pool double"), "calibration_pools")
    probability = in_ranges.groupBy("model", "pool").agg(
        F.sum("subjects").alias("subjects"), F.sum("positives").alias("positives"),
    ).groupBy("model").applyInPandas(_pool_model, "model string, pool double, probability double")
    return in_ranges.join(probability, ["model", "pool"]).select("model", "score", "subjects", "positives", "probability")
