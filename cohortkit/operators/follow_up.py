"""What happens to subjects over time: survival after a diagnosis, monthly risk rows and returns to care.

All start from one row per subject with its index date and whether it died (``with_deaths``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators import cohort as co
from cohortkit.operators import features as fe
from cohortkit.operators.skew import SHUFFLE_TASKS, salted_join, tasks_for
from cohortkit.workspace import setting, stored


def with_deaths(index: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Index rows with ``died``: whether the subject has a positive outcome."""
    dead = co.positive_outcomes(outcomes).select("subject_id").distinct().withColumn("_dead", F.lit(True))
    return index.join(dead, "subject_id", "left").withColumn("died", F.col("_dead").isNotNull()).drop("_dead")


def survival_by_code(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Kaplan-Meier curve after the first event of each code: code, day, at_risk, deaths, survival.

    ``events`` has subject_id, event_date and code. A subject is followed from its first event with
    the code to its index date, which is its death or the end of what is known about it. One row per
    day with a death. The windows run over counts per code and day, never over subjects.
    """
    first = events.groupBy("code", "subject_id").agg(F.min("event_date").alias("first_date"))
    days = (
        first.join(subjects.select("subject_id", "index_date", "died"), "subject_id")
        .select("code", F.datediff("index_date", "first_date").alias("day"), "died")
        .where("day >= 0")
        .groupBy("code", "day")
        .agg(F.count_if("died").alias("deaths"), F.count(F.lit(1)).alias("leaving"))
    )
    later = Window.partitionBy("code").orderBy(F.desc("day"))
    until = Window.partitionBy("code").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("leaving").over(later)).where("deaths > 0")
    # A product as a sum of logarithms; nobody is left after a day on which all at risk die.
    alive = F.col("at_risk") - F.col("deaths")
    product = F.exp(F.sum(F.when(alive > 0, F.log(alive / F.col("at_risk"))).otherwise(0.0)).over(until))
    return at_risk.select(
        "code", "day", "at_risk", "deaths", F.when(alive > 0, product).otherwise(0.0).alias("survival")
    )


def monthly_panel(events: DataFrame, subjects: DataFrame, hot: DataFrame | None = None,
                  window_days: int = 2000, horizon_days: int = 30) -> DataFrame:
    """Window features at each month start: subject_id, landmark_date, label, feature, value.

    The label is 1.0 if the subject dies 1 to ``horizon_days`` days after the landmark and 0.0 if it
    is known to live longer. Events of a code that count at the same landmarks are added up before
    they are repeated for each of them.
    """
    routed = fe.routed_events(events)
    joined = salted_join(routed, subjects.select("subject_id", "index_date", "died"), "subject_id", hot,
                         ["code", "event_date", "value"])
    known_until = F.date_sub("index_date", F.when(F.col("died"), 1).otherwise(horizon_days + 1))
    spans = (
        joined.withColumn("first", F.add_months(F.trunc("event_date", "month"), 1))
        .withColumn("last", F.trunc(F.least(F.date_add("event_date", window_days), known_until), "month").cast("date"))
        .where("last >= first")
        .groupBy("subject_id", "index_date", "family", "code", "first", "last")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"))
    )
    # A subject has few spans of a code, at most some for each month, so its landmarks are made from them
    # directly: the repeated rows are never grouped again.
    by_code = spans.groupBy("subject_id", "index_date", "family", "code").agg(
        F.collect_list(F.struct("first", "last", "rows", F.coalesce("total", F.lit(0.0)).alias("total"))).alias("spans"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )
    landmarks = by_code.withColumn("landmark_date", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))))
    counting = F.filter("spans", lambda s: F.col("landmark_date").between(s["first"], s["last"]))

    def added(field: str) -> Column:
        return F.aggregate(counting, F.lit(0.0), lambda total, s: total + s[field])

    value = F.when(F.col("family") == "lab", added("total") / added("rows")).otherwise(added("rows"))
    dies = F.datediff("index_date", "landmark_date") <= horizon_days
    return landmarks.where(F.size(counting) > 0).select(
        "subject_id", "landmark_date", F.when(dies, 1.0).otherwise(0.0).alias("label"),
        F.col("code").alias("feature"), value.alias("value"),
    )


def episodes(events: DataFrame, gap_days: int = 3, tasks: int | None = None) -> DataFrame:
    """Episodes of care: subject_id, start_date, end_date, event_rows, codes (distinct ones).

    A new episode starts on an event day more than ``gap_days`` after the subject's event day before.
    Events are counted per day and code first, so repeated ones never reach the window over a subject.
    Subjects are dealt to ``tasks`` tasks if given, each of which sorts its share in memory.
    """
    days = events.groupBy("subject_id", "event_date", "code").agg(F.count(F.lit(1)).alias("n"))
    if tasks:
        days = days.repartition(tasks, "subject_id")
    by_day = Window.partitionBy("subject_id").orderBy("event_date")
    gap = F.datediff("event_date", F.lag("event_date").over(by_day))
    opens = F.when(gap.isNull() | (gap > gap_days), F.col("event_date"))
    return (
        days.withColumn("opens", opens).withColumn("start_date", F.max("opens").over(by_day))
        .groupBy("subject_id", "start_date")
        .agg(F.max("event_date").alias("end_date"), F.sum("n").alias("event_rows"), F.count_distinct("code").alias("codes"))
    )


def readmissions(events: DataFrame, subjects: DataFrame, within_days: int = 30, gap_days: int = 3) -> DataFrame:
    """Episodes up to the index date with what follows each ``within_days``: ``outcome`` is readmitted, died,
    unknown (the data end before) or none. ``subjects`` has the number of events of each, ``event_rows``."""
    tasks = tasks_for(subjects)
    with setting(events.sparkSession, SHUFFLE_TASKS, tasks):
        found = stored(episodes(events, gap_days, tasks), "episodes")
    last_day = found.agg(F.max("end_date").alias("last_day"))
    counted = found.join(subjects.select("subject_id", "index_date", "died"), "subject_id").where("start_date <= index_date")
    following = F.lead("start_date").over(Window.partitionBy("subject_id").orderBy("start_date"))
    after = lambda day: F.datediff(day, F.col("end_date"))
    outcome = (
        F.when(after(F.col("next_start")) <= within_days, "readmitted")
        .when(F.col("died") & (after(F.col("index_date")) <= within_days), "died")
        .when(after(F.col("last_day")) < within_days, "unknown")
        .otherwise("none")
    )
    return counted.withColumn("next_start", following).crossJoin(F.broadcast(last_day)).select(
        "subject_id", "start_date", "end_date", "event_rows", "codes", outcome.alias("outcome"))
