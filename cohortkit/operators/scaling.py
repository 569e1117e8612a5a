"""Per-position statistics of sparse vectors, scaling by standard deviation, and the hash split.

Vectors are rows of ``indices`` and ``values`` arrays. Statistics treat absent entries as zeros
over all ``n`` vectors. The per-position tables have at most one row per vector position (the
model width), so they are broadcast; the vectors themselves are never regrouped: scaling is an
array ``transform`` with an indexed lookup into a dense per-position array, row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.parsing import seeded_bucket
from cohortkit.workspace import stored

#: Buckets of training rows; those up to 9999 are for tests.
TRAIN_BELOW = 7000


def feature_stats(vectors: DataFrame) -> DataFrame:
    """Per position with a stored entry: feature_index, nonzero_rows, mean, std.

    mean = sum / n and std = sqrt(sum over all n vectors of (x - mean)^2 / (n - 1)) with absent
    entries as zeros (0.0 when n = 1). The squared deviations of the k stored entries are
    k times their own variance, and the n - k zeros add avg^2 * k * (n - k) / n. Both are exactly 0
    for a position that has the same value in every vector.

    The vectors are read once: each adds a null entry, whose count is n. The result has at most one
    row per position and is written as a table, since scaling reads it more than once.
    """
    entries = F.arrays_zip(F.col("indices").cast("array<int>").alias("index"), F.col("values").cast("array<double>").alias("value"))
    marked = F.explode(F.concat(F.array(F.lit(None).cast("struct<index:int,value:double>")), entries))
    counted = vectors.select(marked.alias("e")).select(F.col("e.index").alias("feature_index"), F.col("e.value").alias("value"))
    sums = stored(counted.groupBy("feature_index").agg(
        F.count_if(F.col("value") != 0.0).alias("nonzero_rows"),
        F.count(F.lit(1)).alias("k"), F.avg("value").alias("avg"), F.var_pop("value").alias("variance"),
    ), "feature_sums")
    n = sums.where(F.col("feature_index").isNull()).select(F.col("k").alias("n"))
    zeros = F.pow(F.col("avg"), 2) * F.col("k") * (F.col("n") - F.col("k")) / F.col("n")
    return sums.where(F.col("feature_index").isNotNull()).crossJoin(n).select(
        "feature_index",
        "nonzero_rows",
        (F.col("avg") * F.col("k") / F.col("n")).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt((F.col("k") * F.col("variance") + zeros) / (F.col("n") - 1))).otherwise(0.0).alias("std"),
    )


def std_lookup(stats: DataFrame, width: int | None = None) -> DataFrame:
    """One row holding ``std_by_index``: the std of every position 0..width-1 as a dense array
    (0 for positions without entries), so a lookup is an O(1) array access.

    The array has one element per vector position (the model width), built from a distributed
    range joined to the statistics.
    """
    spark = stats.sparkSession
    if width is None:
        top = stats.agg(F.max("feature_index")).first()[0]
        width = 0 if top is None else int(top) + 1
    dense = spark.range(width).select(F.col("id").cast("int").alias("feature_index")) \
        .join(stats.select("feature_index", "std"), "feature_index", "left")
    entries = F.array_sort(F.collect_list(F.struct("feature_index", F.coalesce("std", F.lit(0.0)).alias("std"))))
    return dense.agg(entries.alias("s")).select(F.col("s.std").alias("std_by_index"))


def scale_by_std(vectors: DataFrame, stats: DataFrame, width: int | None = None) -> DataFrame:
    """Divide every entry by its position's std (0 where std is 0) and drop entries that are 0.

    Keeps every other column of ``vectors``; indices stay ascending.
    """
    lookup = F.broadcast(std_lookup(stats, width))
    others = [c for c in vectors.columns if c not in ("indices", "values")]

    def scaled(e: Column) -> Column:
        sd = F.element_at(F.col("std_by_index"), e["indices"] + 1)
        return F.when(sd > 0, e["values"] / sd).otherwise(F.lit(0.0))

    pairs = F.transform(
        F.arrays_zip("indices", "values"),
        lambda e: F.struct(e["indices"].alias("i"), scaled(e).alias("v")),
    )
    kept = F.filter(pairs, lambda p: p["v"] != 0.0)
    return vectors.crossJoin(lookup).select(
        *others, kept.getField("i").alias("indices"), kept.getField("v").alias("values")
    )


def hash_split(vectors: DataFrame, key: Column, seed: int = 11, train_below: int = TRAIN_BELOW) -> DataFrame:
    """Add ``bucket`` (seeded MD5 bucket of ``key``, 0-9999) and ``is_train`` (bucket < train_below)."""
    bucket = seeded_bucket(key, seed)
    return vectors.withColumn("bucket", bucket).withColumn("is_train", F.col("bucket") < train_below)


def line_key() -> Column:
    """Split key of a stored line: file_path, ':' and line_no."""
    return F.concat(F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))
