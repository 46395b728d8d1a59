"""Order statistics without a global sort.

Exact quantiles, empirical distribution functions and rank sums all need, for each value, how
many values lie below it. A single window ordered over a whole column runs in one task, so here
the prefix sums are taken in two levels: values are first counted (map-side combined, so a hot
value costs one row), then cut into ``buckets`` ranges per key by approximate quantiles; bucket
totals get a tiny per-key window, and the exact running sum is finished inside each
``(key, bucket)`` partition. Work and memory per task stay bounded by ``distinct values / buckets``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.operators.joins import join_null_safe

DEFAULT_BUCKETS = None
# A key with at most this many distinct values is handled by one task (exact ``percentile`` keeps a
# value->count map; a window holds the key's rows). Larger keys are cut into buckets of about
# VALUES_PER_BUCKET distinct values each.
IN_MEMORY_VALUES = 2_000_000
VALUES_PER_BUCKET = 1_000_000


def max_distinct_per_key(counts: DataFrame, keys: Sequence[str]) -> int:
    """Largest number of rows of any key in a value-count table (one small job)."""
    per_key = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k")) if keys else counts.agg(F.count(F.lit(1)).alias("_k"))
    return int(per_key.agg(F.max("_k")).first()[0] or 0)


def choose_buckets(counts: DataFrame, keys: Sequence[str]) -> int:
    """1 when every key fits one task, else enough buckets for about VALUES_PER_BUCKET values each."""
    m = max_distinct_per_key(counts, keys)
    return 1 if m <= IN_MEMORY_VALUES else int(math.ceil(m / VALUES_PER_BUCKET))


def _bucket_edges(counts: DataFrame, keys: Sequence[str], value: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    return counts.groupBy(*keys).agg(F.percentile_approx(F.col(value), F.lit(probs), F.lit(10 * buckets)).alias("_edges"))


def running_sums(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    sum_cols: Sequence[str],
    buckets: int | None = DEFAULT_BUCKETS,
    with_next: bool = False,
) -> DataFrame:
    """Add ``<c>_below`` = sum of ``c`` over rows of the same key with a smaller ``value``.

    ``counts`` must hold one row per ``(keys, value)``. The result is exact; the buckets only
    spread the work. ``with_next`` also adds ``next_value``, the next larger value of the key.
    """
    keys = list(keys)
    if buckets is None:
        buckets = choose_buckets(counts, keys)
    if buckets > 1:
        edges = _bucket_edges(counts, keys, value, buckets)
        with_bucket = join_null_safe(counts, edges, keys, "left") if keys else counts.crossJoin(edges)
        with_bucket = with_bucket.withColumn(
            "_bucket", F.size(F.filter(F.col("_edges"), lambda e: e < F.col(value)))
        ).drop("_edges")
    else:
        with_bucket = counts.withColumn("_bucket", F.lit(0))
    totals = with_bucket.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    w_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_bt_{c}").over(w_bucket), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = join_null_safe(with_bucket, offsets, keys + ["_bucket"], "left")
    for c in sum_cols:
        out = out.withColumn(f"{c}_below", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    if with_next:
        # The next larger value: inside the bucket by lead, across buckets by the next bucket's minimum.
        mins = with_bucket.groupBy(*keys, "_bucket").agg(F.min(value).alias("_bmin"))
        w_next = Window.partitionBy(*keys).orderBy("_bucket")
        nxt = mins.select(*keys, "_bucket", F.lead("_bmin").over(w_next).alias("_next_bucket_min"))
        w_lead = Window.partitionBy(*keys, "_bucket").orderBy(value)
        out = join_null_safe(out, nxt, keys + ["_bucket"], "left").withColumn(
            "next_value", F.coalesce(F.lead(value).over(w_lead), F.col("_next_bucket_min"))
        ).drop("_next_bucket_min")
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols])


def value_counts(df: DataFrame, keys: Sequence[str], value: str, weight: Column | None = None, name: str = "n") -> DataFrame:
    """One row per ``(keys, value)`` with its count; nulls and NaN are left out."""
    v = F.col(value)
    clean = df.filter(v.isNotNull() & ~F.isnan(v))
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return clean.groupBy(*keys, value).agg(agg.cast("long").alias(name))


def exact_quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    count_col: str = "n",
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``q * (n - 1)``, like NumPy's default.

    Input: one row per ``(keys, value)`` with a positive ``count_col``. Output: one row per key
    and probability with columns ``prob`` and ``quantile``. Keys without values give no rows.
    """
    keys = list(keys)
    counts = counts.filter(F.col(count_col) > 0)
    if buckets is None:
        m = max_distinct_per_key(counts, keys)
        if m <= IN_MEMORY_VALUES:
            # Small keys: Spark's exact percentile over (value, frequency) in one aggregation.
            pct = F.percentile(F.col(value).cast("double"), F.lit([float(q) for q in probs]), F.col(count_col))
            agg = counts.groupBy(*keys).agg(pct.alias("_q")) if keys else counts.agg(pct.alias("_q"))
            probs_arr = F.array(*[F.lit(float(q)) for q in probs])
            return agg.select(*keys, F.explode(F.arrays_zip(probs_arr.alias("prob"), F.col("_q").alias("quantile"))).alias("_z")).select(
                *keys, F.col("_z.prob").alias("prob"), F.col("_z.quantile").cast("double").alias("quantile")
            )
        buckets = int(math.ceil(m / VALUES_PER_BUCKET))
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("_N"))
    targets = totals.select(
        *keys,
        F.array(
            *[
                F.struct(
                    F.lit(float(q)).alias("prob"),
                    (F.lit(float(q)) * (F.col("_N") - 1)).alias("pos"),
                    F.floor(F.lit(float(q)) * (F.col("_N") - 1)).alias("lo"),
                    F.ceil(F.lit(float(q)) * (F.col("_N") - 1)).alias("hi"),
                )
                for q in probs
            ]
        ).alias("_targets"),
    )
    rs = running_sums(counts, keys, value, [count_col], buckets)
    below, n = F.col(f"{count_col}_below"), F.col(count_col)
    joined = join_null_safe(rs, targets, keys) if keys else rs.crossJoin(targets)
    hits = joined.select(
        *keys,
        F.col(value),
        F.explode(
            F.filter(
                F.col("_targets"),
                lambda t: ((t["lo"] >= below) & (t["lo"] < below + n)) | ((t["hi"] >= below) & (t["hi"] < below + n)),
            )
        ).alias("_t"),
        below,
        n,
    )
    lo_hit = (F.col("_t.lo") >= below) & (F.col("_t.lo") < below + n)
    hi_hit = (F.col("_t.hi") >= below) & (F.col("_t.hi") < below + n)
    agg = hits.groupBy(*keys, F.col("_t.prob").alias("prob")).agg(
        F.max(F.when(lo_hit, F.col(value))).alias("_vlo"),
        F.max(F.when(hi_hit, F.col(value))).alias("_vhi"),
        F.max("_t.pos").alias("_pos"),
        F.max("_t.lo").alias("_lo"),
    )
    frac = F.col("_pos") - F.col("_lo")
    q = F.when(frac == 0, F.col("_vlo")).otherwise(F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo")))
    return agg.select(*keys, "prob", q.cast("double").alias("quantile"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per key over non-null, non-NaN rows."""
    return exact_quantiles_from_counts(value_counts(df, keys, value), keys, value, probs, "n", buckets)


def quantile_columns(quantiles: DataFrame, keys: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot ``(keys, prob, quantile)`` rows into one column per named probability."""
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(q)), F.col("quantile"))).alias(name) for q, name in names.items()]
    return quantiles.groupBy(*keys).agg(*aggs)
