"""Salted equi-joins for keys that may hold a large share of the rows.

A many-to-one join (events to their subject's index row, lines to their file's header) shuffles
both sides by the key, so one key with a third of the rows would land in one task. Keys whose
row count exceeds ``rows_per_salt`` are *hot*: their big-side rows are spread over
``ceil(rows / rows_per_salt)`` salt values by a hash of row columns (deterministic, so a
recomputed task sends every row to the same place), and their one small-side row is repeated
once per salt value. The hot list has at most one key for every ``rows_per_salt`` rows.

A small side that is much smaller than the big one can be held in a hash table: each task then
streams its many rows past it instead of sorting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1_000_000
#: Event rows that one task sorts or groups in memory.
ROWS_PER_TASK = 500_000
#: The setting for how many tasks joins and groupings are dealt to at most.
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def hot_keys(counts: DataFrame, key: str, rows_col: str, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Keys with more than ``rows_per_salt`` rows and their salt count: key, salts."""
    return (
        counts.where(F.col(rows_col) > rows_per_salt)
        .select(key, F.ceil(F.col(rows_col) / F.lit(rows_per_salt)).cast("int").alias("salts"))
    )


def tasks_for(counts: DataFrame, rows_col: str = "event_rows") -> int:
    """How many tasks the rows counted in ``counts`` need, so that a task's memory doesn't grow with their number."""
    rows = counts.agg(F.sum(rows_col)).first()[0] or 0
    return max(counts.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame | None,
                hash_cols: list[str], how: str = "inner", hold_small: bool = False) -> DataFrame:
    """Join ``big`` (many rows per key) to ``small`` (one row per key) on ``key``.

    ``hot`` (key, salts) lists the keys to spread; ``hash_cols`` of ``big`` pick a row's salt.
    ``hold_small`` joins by a hash table of a task's share of ``small``, which must fit its memory.
    """
    if hot is None:
        return big.join(small.hint("shuffle_hash") if hold_small else small, key, how)
    hot = F.broadcast(hot)
    salts = F.coalesce(F.col("salts"), F.lit(1))
    salt = F.pmod(F.xxhash64(*hash_cols), salts).cast("int")
    left = big.join(hot, key, "left").withColumn("_salt", salt).drop("salts")
    right = small.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("salts")
    return left.join(right.hint("shuffle_hash") if hold_small else right, [key, "_salt"], how).drop("_salt")
