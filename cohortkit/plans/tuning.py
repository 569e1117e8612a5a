"""Choosing the strength of the logistic model's regularisation by cross-validation.

All folds and strengths are fitted on one persisted set of vectors, several at a time, since a fit
alone seldom keeps a cluster busy. Every fold is scored by all of its models in one pass, and all areas
come from one read of the scores. The held-out vectors are used once, after the choice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import metrics as me
from cohortkit.operators import models as mo
from cohortkit.operators.scaling import TRAIN_BELOW
from cohortkit.plans.evaluate import Prepared
from cohortkit.workspace import stored

STRENGTHS = (0.0001, 0.001, 0.01, 0.1, 1.0)


@dataclass
class Tuning:
    """What a search has found; ``model`` has the weight and the scaling of each position."""

    summary: DataFrame     # reg_param, mean_auc, selected, test_auc
    fold_areas: DataFrame  # fold, reg_param, auc
    model: DataFrame | None


def _areas(rows: DataFrame, weights: dict[tuple[int, float], np.ndarray]) -> dict[tuple[int, float], float]:
    """The area under the ROC curve of each fold's rows for each of the fold's models."""
    names = list(weights)
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, (fold, strength) in enumerate(names):
                part = batch[batch["fold"] == fold]
                if len(part):
                    risk = 1 / (1 + np.exp(-mo.margins(part["indices"], part["values"], shared.value[fold, strength])))
                    yield pd.DataFrame({"model": str(number), "label": part["label"], "score": risk})

    scores = rows.select("fold", "label", "indices", "values").mapInPandas(score, "model string, label double, score double")
    found = me.roc_auc(scores).select("model", "auc").collect()  # one row per model
    shared.unpersist()
    return {names[int(row["model"])]: row["auc"] for row in found}


def tune_logistic(prep: Prepared, strengths: tuple[float, ...] = STRENGTHS, folds: int = 5, at_once: int = 8) -> Tuning:
    """Choose among ``strengths`` by the mean area over ``folds`` folds of the training rows.

    A fold is an equal part of the training buckets; it is scored by models of the other folds. Folds
    without rows are left out. Among equal means the largest strength is chosen. Without training rows
    there are no areas and no model, and the largest strength counts as chosen.
    """
    spark = prep.rows.sparkSession
    train = prep.train().withColumn("fold", F.floor(F.col("bucket") * folds / TRAIN_BELOW).cast("int"))
    present = sorted(row["fold"] for row in train.select("fold").distinct().collect())

    def weights(fold: int, strength: float) -> np.ndarray:
        return mo.logistic_estimator(strength).fit(train.where(F.col("fold") != fold)).coefficients.toArray()

    # A fold that is alone has no others to learn from.
    tasks = [(fold, strength) for fold in present for strength in strengths if len(present) > 1]
    with ThreadPool(at_once) as pool:
        fitted = pool.starmap(inheritable_thread_target(spark)(weights), tasks)
    areas = _areas(train, dict(zip(tasks, fitted))) if tasks else {}
    rows = [(fold, strength, area) for (fold, strength), area in areas.items()]
    fold_areas = stored(spark.createDataFrame(rows, "fold int, reg_param double, auc double"), "fold_areas")

    means = {s: float(np.mean([area for (_, of), area in areas.items() if of == s])) if areas else None for s in strengths}
    chosen = max(strengths, key=lambda s: (means[s] or 0.0, s))
    model, test_area = None, None
    if present:
        final = mo.logistic_estimator(chosen).fit(train).coefficients.toArray()
        model = stored(mo.weights_frame(spark, final).join(prep.stats.select("feature_index", "std"), "feature_index", "left"), "tuned_model")
        test_area = _areas(prep.test().withColumn("fold", F.lit(0)), {(0, chosen): final}).get((0, chosen))
    summary = [(s, means[s], s == chosen, test_area if s == chosen else None) for s in strengths]
    return Tuning(spark.createDataFrame(summary, "reg_param double, mean_auc double, selected boolean, test_auc double"), fold_areas, model)
