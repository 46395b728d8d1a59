"""What-if stress scenarios on a real portfolio: seeded resampling and shocks.

Every random draw is a hash of the seed, the row's content and the draw's name, mapped to [0, 1):
reproducible, independent per row and per draw, and the same on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C

TWO_64 = float(2**64)
PREFIX_BITS = 12


def uniform(seed: int, name: str, content: list[Column]) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of seed, draw name and row content."""
    h = F.xxhash64(F.lit(seed), F.lit(name), *content).cast("decimal(20,0)")
    unsigned = F.when(h < 0, h + F.lit(TWO_64).cast("decimal(20,0)")).otherwise(h)
    return (unsigned.cast("double") / F.lit(TWO_64)).cast("double")


def _pick(u: Column, shares: tuple[tuple[str, float], ...]) -> Column:
    expr = None
    acc = 0.0
    for value, share in shares[:-1]:
        acc += share
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    return expr.otherwise(F.lit(shares[-1][0]))


def apply_shocks(df: DataFrame, seed: int = 42, shock: spec.ScenarioShock = spec.ScenarioShock()) -> DataFrame:
    """Apply the scenario's shocks in order; null inputs stay null; the ratio is recomputed last.

    Equal rows are numbered first, so that each copy gets its own draws.
    """
    df = df.withColumn("_row", F.xxhash64(*df.columns))
    df = df.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    content = [F.col("_row"), F.col("_copy")]

    def u(name: str) -> Column:
        return uniform(seed, name, content)

    def between(name: str, lo_hi: tuple[float, float]) -> Column:
        return F.lit(lo_hi[0]) + u(name) * F.lit(lo_hi[1] - lo_hi[0])

    def clip(x: Column, bounds: tuple[float, float]) -> Column:
        return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(bounds[0])), F.lit(bounds[1])))

    income = F.round(clip(F.col("total_income") * between("income", shock.income_factor), shock.income_bounds), 2)
    cost = F.round(clip(F.col("loan_asset_cost") * between("cost", shock.cost_factor), shock.cost_bounds), 2)
    out = df.withColumns({"total_income": income, "loan_asset_cost": cost})
    down = F.col("down_payment_amount") * between("down", shock.down_payment_factor)
    floor = F.col("loan_asset_cost") * F.lit(shock.min_down_payment_share)
    out = out.withColumn("down_payment_amount", F.round(F.when(down.isNotNull() & floor.isNotNull(), F.greatest(down, floor)).when(down.isNotNull(), down), 2))
    drop = F.lit(shock.score_drop[0]) + F.floor(u("score") * F.lit(shock.score_drop[1] - shock.score_drop[0]))
    score = F.col("bureau_score")
    out = out.withColumn("bureau_score", F.when(score == -1, score).when(score.isNotNull(), F.greatest(score - drop, F.lit(shock.min_score))).cast("int"))
    add = F.lit(shock.dependents_add[0]) + F.floor(u("dependents") * F.lit(shock.dependents_add[1] - shock.dependents_add[0]))
    deps = F.col("number_of_dependents")
    out = out.withColumn("number_of_dependents", F.when(deps.isNotNull(), F.least(deps + add, F.lit(shock.max_dependents))).cast("int"))
    out = out.withColumn("interest_rate", F.round(clip(F.col("interest_rate") + between("rate", shock.rate_add), shock.rate_bounds), 2))
    for column, shares in (
        ("has_existing_loan", shock.has_existing_loan),
        ("res_resident_status", shock.res_resident_status),
        ("channel", shock.channel),
        ("manufacturer", shock.manufacturer),
    ):
        out = out.withColumn(column, F.when(F.col(column).isNotNull(), _pick(u(column), shares)))
    return out.withColumn(spec.RATIO, C.loan_to_income()).drop("_row", "_copy")


def resample(pool: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` independent uniform draws with replacement from ``pool``, with ``draw_index``.

    Pool rows are ordered by a content hash; draw ``i`` picks the row at rank ``floor(u_i * N)``.
    Ranks are resolved from counts per hash prefix (a bounded table), and only the prefixes that
    draws land in are ranked, each in its own partition.
    """
    content = [F.col(c) for c in pool.columns]
    hashed = pool.withColumn("_h", F.xxhash64(F.lit(seed), *content)).withColumn("_prefix", F.shiftrightunsigned(F.col("_h"), 64 - PREFIX_BITS))
    counts = hashed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2**PREFIX_BITS rows: a bounded table.
    cum = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    total = counts.agg(F.sum("_c").alias("_N"))
    spark = pool.sparkSession
    draws = spark.range(n).select(F.col("id").cast("int").alias("draw_index"))
    draws = draws.withColumn("_u", uniform(seed, "draw", [F.col("draw_index")])).crossJoin(F.broadcast(total))
    draws = draws.withColumn("_t", F.floor(F.col("_u") * F.col("_N")).cast("long"))
    located = draws.join(F.broadcast(cum), (F.col("_t") >= F.col("_before")) & (F.col("_t") < F.col("_before") + F.col("_c")))
    located = located.select("draw_index", "_prefix", (F.col("_t") - F.col("_before") + 1).alias("_rank"))
    needed = located.select("_prefix").distinct()
    rank_w = Window.partitionBy("_prefix").orderBy(F.col("_h").bitwiseXOR(F.lit(-(2**63))), *[c.asc_nulls_first() for c in content])
    ranked = hashed.join(needed, "_prefix", "left_semi").withColumn("_rank", F.row_number().over(rank_w))
    picked = located.join(ranked, ["_prefix", "_rank"])
    return picked.select("draw_index", *pool.columns)
