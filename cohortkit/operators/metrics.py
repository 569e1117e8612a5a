"""ROC curves and areas of model scores, exact and binned.

Input: rows of (model, score, label) with label 1.0 or 0.0.

The exact curve needs, for every distinct score, the counts of rows scoring at least as high.
A window ordered by score over a whole model would put all of its distinct scores into one task,
so the scores are first cut into ranges of about equal numbers of distinct scores. The bounds are
approximate quantiles, one array per model, joined to the model's scores and searched by halving, so
the plan is the same for one model and for hundreds. The scores themselves are read once, into a table
of counts per distinct score. Running sums then run inside each range, and each range adds the totals of the ranges above it,
taken from a small per-range table. The result is exact whatever the bounds are; the bounds only
decide how evenly the work spreads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.skew import hot_keys, salted_join
from cohortkit.workspace import stored

# Ranges per model for the exact curve, and threshold bins for the binned area.
ROC_RANGES = 1000
AUC_BINS = 1000


def score_counts(scores: DataFrame) -> DataFrame:
    """Per (model, distinct score): pos and neg row counts."""
    return scores.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"),
        F.count_if(F.col("label") == 0.0).alias("neg"),
    )


def with_ranges(df: DataFrame, count: int) -> DataFrame:
    """Add ``bucket``, the number of the model's bounds that are at or below ``score``.

    The bounds are approximate quantiles of the model's rows in ``df``, ``count`` - 1 at most.
    """
    if count <= 1:
        return df.withColumn("bucket", F.lit(0))
    probs = [i / count for i in range(1, count)]
    bounds = df.groupBy("model").agg(F.array_distinct(F.percentile_approx("score", probs, 10 * count)).alias("bounds"))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(count.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get("bounds", n + step - 1) <= F.col("score"), n + step).otherwise(n))
    return df.join(bounds, "model").withColumn("bucket", below).drop("bounds")


def _curve(scores: DataFrame, ranges: int):
    """Per distinct score: model, point, threshold, fpr, tpr, pos, neg, P, N; and the totals."""
    bucketed = stored(with_ranges(stored(score_counts(scores), "score_counts"), ranges), "score_ranges")

    per_bucket = bucketed.groupBy("model", "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"), F.count(F.lit(1)).alias("b_scores")
    )
    above = Window.partitionBy("model").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "model", "bucket",
        F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_scores").over(above), F.lit(0)).alias("o_scores"),
    )
    totals = per_bucket.groupBy("model").agg(
        F.sum("b_pos").alias("P"), F.sum("b_neg").alias("N"), F.sum("b_scores").alias("K")
    )

    inside = Window.partitionBy("model", "bucket").orderBy(F.col("score").desc())
    running = bucketed.select(
        "model", "bucket", "score", "pos", "neg",
        F.sum("pos").over(inside).alias("r_pos"),
        F.sum("neg").over(inside).alias("r_neg"),
        F.row_number().over(inside).alias("r_point"),
    )
    small = offsets.join(totals, "model")
    curve = running.join(small, ["model", "bucket"]).select(
        "model",
        (F.col("o_scores") + F.col("r_point")).cast("bigint").alias("point"),
        F.col("score").alias("threshold"),
        _ratio(F.col("o_neg") + F.col("r_neg"), F.col("N")).alias("fpr"),
        _ratio(F.col("o_pos") + F.col("r_pos"), F.col("P")).alias("tpr"),
        (F.col("o_pos") + F.col("r_pos")).alias("cum_pos"),
        (F.col("o_neg") + F.col("r_neg")).alias("cum_neg"),
        "pos", "neg", "P", "N",
    )
    return curve, totals


def roc_points(scores: DataFrame, ranges: int = ROC_RANGES) -> DataFrame:
    """Exact ROC points per model: model, point, threshold, fpr, tpr.

    Point 0 is (0, 0) with a null threshold; point k is the k-th distinct score in descending
    order; a final (1, 1) with a null threshold is always added. Ratios with a zero denominator
    are 0.
    """
    curve, totals = _curve(scores, ranges)
    start = totals.select("model", F.lit(0).cast("bigint").alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = totals.select("model", (F.col("K") + 1).cast("bigint").alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return start.unionByName(curve.select("model", "point", "threshold", "fpr", "tpr")).unionByName(end)


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def roc_auc(scores: DataFrame, ranges: int = ROC_RANGES) -> DataFrame:
    """Trapezoid area under the exact ROC curve per model: model, auc, positives, negatives.

    Each distinct score adds (its fpr step) * (mean of its tpr and the previous tpr); the
    previous point is the same running sums minus the score's own counts, so no lag window is
    needed. The closing step to (1, 1) adds nothing unless a class is empty: the area is 1
    without negatives and 0 without positives.
    """
    curve, _ = _curve(scores, ranges)
    # Exact integer form of the trapezoid sum: each distinct score contributes
    # neg * (cum_pos_before + cum_pos_after) / (2 P N), with cum_pos_before = cum_pos - pos.
    wide = "decimal(38,0)"
    term = F.col("neg").cast(wide) * (F.lit(2) * F.col("cum_pos").cast(wide) - F.col("pos").cast(wide))
    agg = curve.groupBy("model").agg(F.sum(term).alias("twice_wins"), F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when(F.col("N") == 0, F.lit(1.0)).when(F.col("P") == 0, F.lit(0.0)).otherwise(
        F.col("twice_wins").cast("double") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")))
    return agg.select(
        "model",
        auc.alias("auc"),
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
    )


def binned_roc_auc(scores: DataFrame, bins: int = AUC_BINS) -> DataFrame:
    """Area under the ROC curve with scores grouped into about ``bins`` quantile bins per model.

    Rows in one bin count as tied (half credit), so the error is at most the share of
    positive-negative pairs that fall in one bin with different scores, about 1 / (4 * bins *
    p * (1 - p)) for a positive share p. One pass over the rows plus windows over the bins.
    """
    binned = with_ranges(scores.select("model", "score", "label"), bins).groupBy("model", "bucket").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg"))
    down = Window.partitionBy("model").orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    with_above = binned.withColumn("pos_above", F.coalesce(F.sum("pos").over(down), F.lit(0)))
    agg = with_above.groupBy("model").agg(
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2)).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    auc = F.when(F.col("N") == 0, F.lit(1.0)).when(F.col("P") == 0, F.lit(0.0)) \
        .otherwise(F.col("wins") / (F.col("P").cast("double") * F.col("N")))
    return agg.select("model", auc.alias("auc"), F.col("P").cast("bigint").alias("positives"),
                      F.col("N").cast("bigint").alias("negatives"))


def auc_captions(auc: DataFrame) -> DataFrame:
    """Caption each model: '<model>: <auc to three decimals, half up>'."""
    return auc.select(
        "model", "auc",
        F.format_string("%s: %.3f", F.col("model"), F.round(F.col("auc"), 3)).alias("caption"),
    )


def auc_significance(scores: DataFrame, ranges: int = ROC_RANGES) -> DataFrame:
    """DeLong's test for every two models: whether one ranks the same subjects better than the other.

    ``scores`` has model, patient_id, score and label; of several rows of a subject in a model, that
    with the highest score counts. Used are the subjects that both models score with equal labels.
    A subject's credit is the share of the other class that it is ranked right against, ties half;
    credits come from the running counts of the ROC curve, so no two subjects are compared.
    """
    one = scores.groupBy("model", "patient_id").agg(F.max(F.struct("score", "label")).alias("s")).select(
        "model", "patient_id", "s.*")
    other = one.select(F.col("model").alias("other"), "patient_id", F.col("score").alias("other_score"), "label")
    pairs = one.join(other, ["patient_id", "label"]).where("model < other and label in (0.0, 1.0)")
    sides = pairs.select(
        F.struct(F.col("model").alias("a"), F.col("other").alias("b")).alias("pair"), "patient_id", "label",
        F.explode(F.array(F.struct(F.lit("a").alias("side"), F.col("score").alias("score")),
                          F.struct(F.lit("b").alias("side"), F.col("other_score").alias("score")))).alias("s"),
    ).select(F.to_json(F.struct("pair", "s.side")).alias("model"), "pair", "s.side", "patient_id", "s.score", "label")
    curve, _ = _curve(sides, ranges)
    place = F.struct("model", "score").alias("place")
    credit = curve.withColumnRenamed("threshold", "score").select(
        place, (F.col("pos") + F.col("neg")).alias("n"),
        ((F.col("N") - F.col("cum_neg") + F.col("neg") / 2) / F.nullif("N", F.lit(0))).alias("of_positive"),
        ((F.col("cum_pos") - F.col("pos") / 2) / F.nullif("P", F.lit(0))).alias("of_negative"),
    )
    rows = salted_join(sides.select(place, "pair", "side", "patient_id", "label"), credit.drop("n"), "place",
                       hot_keys(credit, "place", "n"), ["patient_id"])
    own = F.when(F.col("label") == 1.0, F.col("of_positive")).otherwise(F.col("of_negative"))
    subjects = rows.groupBy("pair", "patient_id", "label").agg(
        F.max(F.when(F.col("side") == "a", own)).alias("a"), F.max(F.when(F.col("side") == "b", own)).alias("b"))
    is_pos, change = F.col("label") == 1.0, F.col("a") - F.col("b")
    tested = subjects.groupBy("pair").agg(
        F.count_if(is_pos).alias("positives"), F.count_if(~is_pos).alias("negatives"),
        F.avg(F.when(is_pos, F.col("a"))).alias("auc_a"), F.avg(F.when(is_pos, F.col("b"))).alias("auc_b"),
        F.var_samp(F.when(is_pos, change)).alias("v1"), F.var_samp(F.when(~is_pos, change)).alias("v0"),
    ).where("positives >= 2 and negatives >= 2")
    error = F.sqrt(F.col("v1") / F.col("positives") + F.col("v0") / F.col("negatives"))
    return tested.select(
        F.col("pair.a").alias("model_a"), F.col("pair.b").alias("model_b"), "positives", "negatives", "auc_a", "auc_b",
        (F.col("auc_a") - F.col("auc_b")).alias("difference"), error.alias("std_error"),
    ).withColumn("z", F.when(F.col("std_error") > 0, F.col("difference") / F.col("std_error")))
