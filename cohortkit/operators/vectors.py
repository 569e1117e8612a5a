"""Feature vocabulary, index encoding, labels and sparse vector assembly.

Bounds that make the plan safe at scale:

* The vocabulary holds distinct feature codes only, never subjects; its size is the model width
  (a model with more coefficients than fit a driver could not be trained anyway). It is sorted and
  numbered in ranges and written as a table, so the planner knows its size when it is joined back.
* A subject's vector has at most one entry per vocabulary code, so collecting a subject's
  entries is bounded by the vocabulary size, whatever the number of events behind them.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.workspace import run_dir, stored


def feature_vocabulary(features: DataFrame) -> DataFrame:
    """Distinct feature names numbered 0.. in ascending UTF-8 byte order: feature, feature_index.

    The names are dealt to sorted ranges. Each range is numbered by itself, from the number of names in
    the ranges before it.
    """
    distinct = features.select("feature").distinct()
    ranged = stored(distinct.repartitionByRange("feature").withColumn("range", F.spark_partition_id()), "vocabulary_ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("size"))  # one row per range
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("feature")) - 1
    numbered = ranged.withColumn("place", place).join(starts, "range")
    return numbered.select("feature", (F.col("start") + F.col("place")).cast("int").alias("feature_index"))


def encode_features(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Long-form features with names replaced by vocabulary indices: subject_id, feature_index, value."""
    return features.join(vocabulary.select("feature", "feature_index"), "feature").select("subject_id", "feature_index", "value")


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """One label per subject that has at least one feature: subject_id, label."""
    subjects = features.select("subject_id").distinct()
    return subjects.join(labels.select("subject_id", "label"), "subject_id")


def sparse_vectors(encoded: DataFrame, labels: DataFrame, size: int | Column) -> DataFrame:
    """Labelled sparse vectors: subject_id, label, size, indices (ascending), values.

    ``labels`` must have one row per subject; subjects without entries get no vector.
    """
    entries = encoded.groupBy("subject_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "value"))).alias("entries")
    )
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    return entries.join(labels.select("subject_id", "label"), "subject_id").select(
        "subject_id",
        "label",
        size_col.cast("int").alias("size"),
        F.col("entries.feature_index").alias("indices"),
        F.col("entries.value").alias("values"),
    )


def vector_entries(vectors: DataFrame) -> DataFrame:
    """Flat entries of sparse vectors: subject_id, label, feature_index, value (zeros kept)."""
    return vectors.select(
        "subject_id", "label", F.explode(F.arrays_zip("indices", "values")).alias("e")
    ).select("subject_id", "label", F.col("e.indices").alias("feature_index"), F.col("e.values").alias("value"))


def with_ml_vectors(vectors: DataFrame, width: int, job: str) -> DataFrame:
    """``vectors`` written as a table of ``job`` and read back with ``features``, a ``pyspark.ml`` sparse vector.

    A vector is stored as a struct of its kind, size, indices and values. The struct is written, and read
    as a vector, so no row is converted by itself.
    """
    sparse = F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(int(width)).alias("size"),
        F.col("indices").cast("array<int>").alias("indices"), F.col("values").cast("array<double>").alias("values"),
    )
    path = run_dir(vectors.sparkSession, job)
    vectors.withColumn("features", sparse).write.parquet(path)
    schema = T.StructType([*vectors.schema.fields, T.StructField("features", VectorUDT())])
    return vectors.sparkSession.read.schema(schema).parquet(path)
