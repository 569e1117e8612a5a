"""Whether the logistic model holds up over time: each year is scored by a model of all earlier years."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators import metrics as me
from cohortkit.operators import models as mo
from cohortkit.operators import scaling as sc
from cohortkit.operators.vectors import with_ml_vectors
from cohortkit.workspace import stored

SCHEMA = "index_year int, train_subjects long, train_deaths long, test_subjects long, test_deaths long"


def yearly_backtest(vectors: DataFrame, width: int, at_once: int = 4) -> DataFrame:
    """The area under the ROC curve of each year's vectors, scored by a model of all earlier years.

    ``vectors`` has index_year, label, indices and values. Deviations for the scaling come from the
    training vectors, so later ones never have an effect. Years are left out if they or the
    years before them lack one of the labels. Several years are fitted at a time.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select("index_year", "label", "indices", "values"), "backtest_vectors")
    sizes = vectors.groupBy("index_year").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("deaths"))
    years, n, deaths = [], 0, 0
    for row in sizes.orderBy("index_year").collect():  # one row per year
        if 0 < deaths < n and 0 < row.deaths < row.n:
            years.append((row.index_year, n, deaths, row.n, row.deaths))
        n, deaths = n + row.n, deaths + row.deaths

    def scored(year: int) -> DataFrame:
        known = vectors.where(F.col("index_year") <= year)
        is_earlier = F.col("index_year") < year
        scaled = sc.scale_by_std(known, sc.feature_stats(known.where(is_earlier)), width)
        rows = with_ml_vectors(scaled, width, "backtest_rows")
        train = rows.where(is_earlier).persist(StorageLevel.MEMORY_AND_DISK)
        model = mo.fit("LR", train)
        train.unpersist()
        scores = mo.score("LR", model, rows.where(~is_earlier))
        return stored(scores.select(F.lit(str(year)).alias("model"), "label", "score"), "backtest_scores")

    counts = spark.createDataFrame(years, SCHEMA)
    if not years:
        return counts.withColumn("auc", F.lit(None).cast("double"))
    with ThreadPool(at_once) as pool:
        parts = pool.map(inheritable_thread_target(spark)(scored), [year for year, *_ in years])
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    areas = me.roc_auc(scores).select(F.col("model").cast("int").alias("index_year"), "auc")
    return counts.join(areas, "index_year")
