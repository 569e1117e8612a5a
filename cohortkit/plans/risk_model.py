"""A logistic risk model that is stored by feature name and applied to subjects it has not seen.

The stored table has a row for each feature of the training vocabulary, with the standard deviation
that its values are divided by and its weight. Scoring is a join of a subject's features with that table, so it
needs neither the vocabulary's numbering nor the training data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import models as mo
from cohortkit.operators import scaling as sc
from cohortkit.operators.vectors import with_ml_vectors
from cohortkit.workspace import stored


def fit_risk_model(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fit the logistic model on all labelled ``vectors`` and store it: feature, std, weight.

    ``vocabulary`` names the vectors' positions. Features that never vary have weight 0. Without vectors
    all weights are 0.
    """
    spark, width = vectors.sparkSession, vocabulary.count()
    vectors = stored(vectors.select("label", "indices", "values"), "risk_vectors")
    stats = sc.feature_stats(vectors)
    rows = with_ml_vectors(sc.scale_by_std(vectors, stats, width), width, "risk_rows").persist(StorageLevel.MEMORY_AND_DISK)
    weights = mo.fit("LR", rows).coefficients.toArray() if width and not rows.isEmpty() else [0.0] * width
    rows.unpersist()
    named = vocabulary.join(mo.weights_frame(spark, weights), "feature_index").join(stats, "feature_index", "left")
    return stored(named.select("feature", F.coalesce("std", F.lit(0.0)).alias("std"), "weight"), "risk_model")


def score_subjects(features: DataFrame, model: DataFrame) -> DataFrame:
    """The model's probability of label 1 for each subject in ``features``: subject_id, feature, value.

    Returns subject_id, score, known_features and unknown_features. Features that the model doesn't know
    have no effect, so a subject without known ones scores 0.5.
    """
    joined = features.join(model.withColumn("is_known", F.lit(True)), "feature", "left")
    part = F.when(F.col("std") > 0, F.col("value") / F.col("std") * F.col("weight")).otherwise(0.0)
    return joined.groupBy("subject_id").agg(
        (1 / (1 + F.exp(-F.sum(part)))).alias("score"),
        F.count_if("is_known").alias("known_features"),
        F.count_if(F.col("is_known").isNull()).alias("unknown_features"),
    )
