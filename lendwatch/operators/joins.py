"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROWS_PER_KEY = 50_000  # that one task joins


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Equi-join where a null key matches a null key (group tables keep a null group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def join_one_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join with a ``right`` that has one row per key. A key with many rows on the left is dealt to several tasks."""
    parts = F.ceil(F.count(F.lit(1)) / F.lit(MOST_ROWS_PER_KEY)).cast("int")
    # At most one row per MOST_ROWS_PER_KEY rows of the left side.
    heavy = F.broadcast(left.groupBy(key).agg(parts.alias("_parts")).where("_parts > 1"))
    dealt = left.join(heavy, key, "left").withColumn("_part", F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(*left.columns), "_parts").cast("int")))
    copies = right.join(heavy, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
    return dealt.drop("_parts").join(copies.drop("_parts"), [key, "_part"], "left").drop("_part")
