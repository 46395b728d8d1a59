"""Isotonic calibration: the rising function of a score that lies closest to the outcomes.

Neighbouring scores whose default rates fall are pooled until rates only rise. Pooling may start anywhere, so
ranges of scores are solved side by side and only their pools go into the next round, with ranges
that overlap the borders of the last ones. It ends when rates rise across all borders too.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.operators.joins import join_null_safe
from lendwatch.operators.ordered import running_sums
from lendwatch.session import shared_dir

RANGE = 50_000


def pool(lows: list[float], rows: list[int], hits: list[int]) -> tuple[list[float], list[int], list[int]]:
    """Pool adjacent violators: (lowest score, rows, hits) of each pool, in the order of the scores."""
    out: list[tuple[float, int, int]] = []
    for low, n, d in zip(lows, rows, hits):
        while out and out[-1][2] * n > d * out[-1][1]:
            first, m, e = out.pop()
            low, n, d = first, n + m, d + e
        out.append((low, n, d))
    return tuple(map(list, zip(*out))) if out else ([], [], [])


def pools(counts: DataFrame, group: str, value: str, rows: str, hits: str, size: int = RANGE) -> DataFrame:
    """(group, low, rows, hits) of each pool of scores; ``counts`` has one row per group and score."""
    shared_dir(counts.sparkSession)  # names the folder for checkpoints
    blocks = counts.select(group, F.col(value).alias("low"), F.col(rows).cast("long").alias("rows"), F.col(hits).cast("long").alias("hits"))
    shift = 0

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("low")
        low, n, d = pool(*(part[c].tolist() for c in ("low", "rows", "hits")))
        return pd.DataFrame({group: part[group].iloc[0], "low": low, "rows": n, "hits": d, "range": part["range"].iloc[0]})

    while True:
        ranked = running_sums(blocks.withColumn("one", F.lit(1)), [group], "low", ["one"])
        ranged = ranked.select(group, "low", "rows", "hits", F.floor((F.col("one_below") + shift) / size).alias("range"))
        solved = ranged.groupBy(group, "range").applyInPandas(solve, f"`{group}` string, low double, rows long, hits long, range long").checkpoint()
        ends = solved.groupBy(group, "range").agg(*[f(F.struct("rows", "hits"), "low").alias(n) for n, f in (("first", F.min_by), ("last", F.max_by))])
        before = F.lag("last").over(Window.partitionBy(group).orderBy("range"))  # a row per range
        falls = ends.withColumn("before", before).where(F.col("before.hits") * F.col("first.rows") > F.col("first.hits") * F.col("before.rows"))
        blocks, shift = solved.drop("range"), size // 2 - shift
        if falls.isEmpty():
            return blocks


def calibrate(counts: DataFrame, group: str, value: str, rows: str, hits: str, size: int = RANGE) -> DataFrame:
    """Add ``calibrated``: the rate of the pool that each score is in."""
    starts = pools(counts, group, value, rows, hits, size).select(group, F.col("low").alias(value), F.col("rows").alias("_n"), F.col("hits").alias("_d"))
    marked = join_null_safe(counts, starts, [group, value], "left").withColumn("_start", F.col("_n").isNotNull().cast("int"))
    numbered = running_sums(marked, [group], value, ["_start"]).withColumn("_pool", F.col("_start_below") + F.col("_start")).persist()
    rates = numbered.where("_start = 1").select(group, "_pool", (F.col("_d") / F.col("_n")).alias("calibrated"))
    return join_null_safe(numbered.drop("_n", "_d", "_start", "_start_below"), rates, [group, "_pool"], "left").drop("_pool")
