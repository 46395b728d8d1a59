"""Drift between a reference side (matured loans) and a current side (logged predictions).

Every statistic is derived from one value-count table per kind of feature, built with a single
unpivot and a map-side-combined aggregation: ``(side, feature, value, n)``. Quantiles, PSI bins,
distribution functions and profiles all read that table, so each input is scanned once no matter
how many features or statistics are reported, and a hot value costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.functions import stats as S
from lendwatch.operators.ordered import exact_quantiles_from_counts, running_sums

REFERENCE = "reference"
CURRENT = "current"
POLICY = spec.DriftPolicy()
DECILES = [i / 10 for i in range(11)]


def _features_frame(spark, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, feature_order int")


def numeric_side_counts(ref: DataFrame, cur: DataFrame, features: Sequence[str] = spec.NUMERIC_FEATURES) -> DataFrame:
    """``(side, feature, value, n)`` over non-null, non-NaN numeric values of both sides."""
    parts = []
    for side, df in ((REFERENCE, ref), (CURRENT, cur)):
        present = [f for f in features if f in df.columns]
        if not present:
            continue
        items = F.array(*[F.struct(F.lit(f).alias("feature"), C.nan_to_null(F.col(f).cast("double")).alias("value")) for f in present])
        parts.append(df.select(F.lit(side).alias("side"), F.explode(items).alias("_kv")).select("side", "_kv.feature", "_kv.value"))
    long = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return long.filter(F.col("value").isNotNull()).groupBy("side", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def category_side_counts(ref: DataFrame, cur: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES, null_label: str | None = spec.MISSING) -> DataFrame:
    """``(side, feature, value, n)`` for category columns; null becomes ``null_label`` (or is dropped)."""
    parts = []
    for side, df in ((REFERENCE, ref), (CURRENT, cur)):
        present = [f for f in features if f in df.columns]
        if not present:
            continue
        items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in present])
        parts.append(df.select(F.lit(side).alias("side"), F.explode(items).alias("_kv")).select("side", "_kv.feature", "_kv.value"))
    long = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if null_label is None:
        long = long.filter(F.col("value").isNotNull())
    else:
        long = long.withColumn("value", F.coalesce(F.col("value"), F.lit(null_label)))
    return long.groupBy("side", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def mixed_side_counts(ref: DataFrame, cur: DataFrame, numeric: Sequence[str] = spec.NUMERIC_FEATURES, categorical: Sequence[str] = spec.CATEGORICAL_FEATURES) -> DataFrame:
    """``(side, feature, value, text, n)`` for both kinds of feature from one pass over each side, nulls included.

    Numeric features have a ``value`` (NaN counts as null), category columns a ``text``.
    """
    names = [*numeric, *categorical]
    parts = []
    for first, df in ((0, ref), (len(names), cur)):
        items = []
        # A small number stands for side and feature while rows are counted, as it is quicker to hash than two names.
        for i, f in enumerate(names, first):
            if f in df.columns:
                number = C.nan_to_null(F.col(f).cast("double")) if f in numeric else F.lit(None).cast("double")
                text = F.lit(None).cast("string") if f in numeric else F.col(f).cast("string")
                items.append(F.struct(F.lit(i).alias("slot"), number.alias("value"), text.alias("text")))
        if items:
            parts.append(df.select(F.inline(F.array(*items))))
    long = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    counts = long.groupBy("slot", "value", "text").agg(F.count(F.lit(1)).alias("n"))
    feature = F.element_at(F.array(*[F.lit(f) for f in names]), F.col("slot") % len(names) + 1)
    return counts.select(F.when(F.col("slot") < len(names), REFERENCE).otherwise(CURRENT).alias("side"), feature.alias("feature"), "value", "text", "n")


def numbers_of(mixed: DataFrame) -> DataFrame:
    """What ``numeric_side_counts`` gives, from mixed counts."""
    return mixed.filter(F.col("value").isNotNull()).select("side", "feature", "value", "n")


def texts_of(mixed: DataFrame, features: Sequence[str] = spec.CATEGORICAL_FEATURES, null_label: str | None = spec.MISSING) -> DataFrame:
    """What ``category_side_counts`` gives, from mixed counts."""
    value = F.col("text") if null_label is None else F.coalesce(F.col("text"), F.lit(null_label))
    rows = mixed.filter(F.col("feature").isin(*features)).select("side", "feature", value.alias("value"), "n")
    return rows.filter(F.col("value").isNotNull()).groupBy("side", "feature", "value").agg(F.sum("n").alias("n"))


def wide_counts(side_counts: DataFrame) -> DataFrame:
    """``(feature, value, ref_n, cur_n)`` from side counts."""
    return side_counts.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(F.col("side") == REFERENCE, F.col("n"))), F.lit(0)).cast("long").alias("ref_n"),
        F.coalesce(F.sum(F.when(F.col("side") == CURRENT, F.col("n"))), F.lit(0)).cast("long").alias("cur_n"),
    )


def psi_status(psi: Column, current_rows: Column, policy: spec.DriftPolicy = POLICY) -> Column:
    """Status ladder on the unrounded PSI; the first matching rule wins."""
    return (
        F.when(psi.isNull(), F.lit("INSUFFICIENT_DATA"))
        .when(current_rows < policy.min_rows, F.lit("TOO_FEW_ROWS_FOR_RELIABLE_DRIFT"))
        .when(psi < policy.moderate, F.lit("STABLE"))
        .when(psi < policy.significant, F.lit("MODERATE_SHIFT"))
        .otherwise(F.lit("SIGNIFICANT_SHIFT"))
    )


def is_alert(status: Column) -> Column:
    return status.isin("MODERATE_SHIFT", "SIGNIFICANT_SHIFT")


def _floored(share: Column, floor: float) -> Column:
    return F.when(share == 0, F.lit(floor)).otherwise(share)


def reference_edges(side_counts: DataFrame, probs: Sequence[float] = DECILES) -> DataFrame:
    """Distinct exact reference quantiles per feature, sorted: ``(feature, edges)``."""
    ref = side_counts.filter(F.col("side") == REFERENCE).select("feature", "value", "n")
    q = exact_quantiles_from_counts(ref, ["feature"], "value", probs)
    return q.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))


def approx_reference_edges(ref_values: DataFrame, probs: Sequence[float] = DECILES, accuracy: int = 10000) -> DataFrame:
    """Reference deciles from ``percentile_approx`` (rank error about 1/accuracy) for very large inputs."""
    return ref_values.groupBy("feature").agg(
        F.array_sort(F.array_distinct(F.percentile_approx("value", F.lit(list(probs)), F.lit(accuracy)))).alias("edges")
    )


def _edges_literal(edges: DataFrame) -> Column:
    """The edges table as a literal map feature -> edges; it is bounded by the feature list."""
    rows = edges.collect()
    pairs = []
    for r in rows:
        if r["edges"] is not None:
            pairs += [F.lit(r["feature"]), F.array(*[F.lit(float(v)) for v in r["edges"]])]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,array<double>>")


def numeric_psi_from_counts(side_counts: DataFrame, edges: DataFrame, features: Sequence[str], policy: spec.DriftPolicy = POLICY) -> DataFrame:
    """PSI per numeric feature over reference-quantile bins ``[lo, hi)``, the last bin closed.

    Current values outside the reference range are left out of counts and totals and reported
    in ``out_of_range_rows``. Output: feature, reference_rows, current_rows, out_of_range_rows, psi.
    The edges (at most ``bins + 1`` per feature) are inlined as a literal map, so binning needs no join.
    """
    spark = side_counts.sparkSession
    e = F.element_at(_edges_literal(edges), F.col("feature"))
    first, last = F.element_at(e, 1), F.element_at(e, -1)
    v = F.col("value")
    in_range = e.isNotNull() & (v >= first) & (v <= last)
    bin_idx = F.least(F.size(F.filter(e, lambda x: x <= v)) - 1, F.size(e) - 2)
    ref_n = F.when(F.col("side") == REFERENCE, F.col("n")).otherwise(0)
    cur_n = F.when(F.col("side") == CURRENT, F.col("n")).otherwise(0)
    # One pass over the value counts: counts per (feature, bin); bin -1 holds out-of-range values.
    g = (
        side_counts.withColumn("bin", F.when(in_range, bin_idx).otherwise(F.lit(-1)))
        .withColumn("n_edges", F.size(e))
        .groupBy("feature", "bin")
        .agg(F.sum(ref_n).alias("r"), F.sum(cur_n).alias("c"), F.sum(F.when(in_range, 0).otherwise(cur_n)).alias("outside"), F.max("n_edges").alias("n_edges"))
        .cache()
    )
    per_feature = g.groupBy("feature").agg(
        F.sum("r").alias("reference_rows"),
        F.sum("c").alias("current_rows"),
        F.sum("outside").alias("out_of_range_rows"),
        F.sum(F.when(F.col("bin") >= 0, F.col("r")).otherwise(0)).alias("_ref_in"),
        F.sum(F.when(F.col("bin") >= 0, F.col("c")).otherwise(0)).alias("_cur_in"),
        F.max("n_edges").alias("n_edges"),
    )
    all_bins = per_feature.filter(F.col("n_edges") >= 3).select("feature", F.explode(F.sequence(F.lit(0), F.col("n_edges") - 2)).alias("bin"))
    shares = (
        all_bins.join(g.filter(F.col("bin") >= 0).select("feature", "bin", "r", "c"), ["feature", "bin"], "left")
        .join(per_feature.select("feature", "_ref_in", "_cur_in"), "feature")
        .select(
            "feature",
            _floored(F.coalesce(F.col("r"), F.lit(0)) / F.greatest(F.col("_ref_in"), F.lit(1)), policy.share_floor).alias("rs"),
            _floored(F.coalesce(F.col("c"), F.lit(0)) / F.greatest(F.col("_cur_in"), F.lit(1)), policy.share_floor).alias("cs"),
        )
    )
    psi = shares.groupBy("feature").agg(F.sum((F.col("cs") - F.col("rs")) * F.log(F.col("cs") / F.col("rs"))).alias("_psi"))
    out = (
        _features_frame(spark, features)
        .join(per_feature, "feature", "left")
        .join(psi, "feature", "left")
        .select(
            "feature",
            "feature_order",
            F.coalesce(F.col("reference_rows"), F.lit(0)).cast("long").alias("reference_rows"),
            F.coalesce(F.col("current_rows"), F.lit(0)).cast("long").alias("current_rows"),
            F.coalesce(F.col("out_of_range_rows"), F.lit(0)).cast("long").alias("out_of_range_rows"),
            F.when((F.col("reference_rows") > 0) & (F.col("current_rows") > 0), F.col("_psi")).alias("psi"),
        )
    )
    return out


def categorical_psi_from_counts(side_counts: DataFrame, features: Sequence[str], policy: spec.DriftPolicy = POLICY) -> DataFrame:
    """PSI per category feature over the union of values: feature, categories, psi."""
    spark = side_counts.sparkSession
    wide = wide_counts(side_counts)
    totals = wide.groupBy("feature").agg(F.sum("ref_n").alias("R"), F.sum("cur_n").alias("N"), F.count(F.lit(1)).alias("categories"))
    terms = wide.join(totals, "feature").select(
        "feature",
        _floored(F.col("ref_n") / F.greatest(F.col("R"), F.lit(1)), policy.share_floor).alias("rs"),
        _floored(F.col("cur_n") / F.greatest(F.col("N"), F.lit(1)), policy.share_floor).alias("cs"),
    )
    psi = terms.groupBy("feature").agg(F.sum((F.col("cs") - F.col("rs")) * F.log(F.col("cs") / F.col("rs"))).alias("_psi"))
    return (
        _features_frame(spark, features)
        .join(totals, "feature", "left")
        .join(psi, "feature", "left")
        .select(
            "feature",
            "feature_order",
            F.coalesce(F.col("categories"), F.lit(0)).cast("long").alias("categories"),
            F.when((F.col("R") > 0) & (F.col("N") > 0), F.col("_psi")).alias("psi"),
        )
    )


def side_means_and_quantiles(side_counts: DataFrame, probs: dict[float, str]) -> DataFrame:
    """Per (side, feature): mean and the named exact quantiles."""
    means = side_counts.groupBy("side", "feature").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
    q = exact_quantiles_from_counts(side_counts, ["side", "feature"], "value", list(probs))
    qcols = q.groupBy("side", "feature").agg(
        *[F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(name) for p, name in probs.items()]
    )
    return means.join(qcols, ["side", "feature"], "left")


def numeric_drift_report(side_counts: DataFrame, psi: DataFrame, current_rows: Column, missing: set[str]) -> DataFrame:
    """Per numeric feature: status, both means, mean difference, both p50 and p95, PSI (4 places)."""
    stats = side_means_and_quantiles(side_counts, {0.5: "p50", 0.95: "p95"})
    ref = stats.filter(F.col("side") == REFERENCE).select("feature", F.col("mean").alias("rm"), F.col("p50").alias("r50"), F.col("p95").alias("r95"))
    cur = stats.filter(F.col("side") == CURRENT).select("feature", F.col("mean").alias("cm"), F.col("p50").alias("c50"), F.col("p95").alias("c95"))
    joined = psi.join(ref, "feature", "left").join(cur, "feature", "left")
    miss = F.col("feature").isin(*missing) if missing else F.lit(False)
    status = F.when(miss, F.lit("MISSING_FEATURE")).otherwise(psi_status(F.col("psi"), current_rows))

    def r4(c: Column) -> Column:
        return F.when(~miss, F.round(c, 4))

    return joined.select(
        "feature",
        "feature_order",
        status.alias("status"),
        r4(F.col("rm")).alias("reference_mean"),
        r4(F.col("cm")).alias("current_mean"),
        r4(F.col("cm") - F.col("rm")).alias("mean_difference"),
        r4(F.col("r50")).alias("reference_p50"),
        r4(F.col("c50")).alias("current_p50"),
        r4(F.col("r95")).alias("reference_p95"),
        r4(F.col("c95")).alias("current_p95"),
        r4(F.col("psi")).alias("psi"),
    )


def _top_value(side_counts: DataFrame, side: str, name: str) -> DataFrame:
    # Most frequent value; ties go to the smallest value in code-point (binary) order.
    return (
        side_counts.filter((F.col("side") == side) & (F.col("n") > 0))
        .groupBy("feature")
        .agg(F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias(name))
    )


def unseen_values(side_counts: DataFrame) -> DataFrame:
    """``(feature, value, current_rows)`` for current values absent from the reference."""
    wide = wide_counts(side_counts)
    return wide.filter((F.col("ref_n") == 0) & (F.col("cur_n") > 0)).select("feature", "value", F.col("cur_n").alias("current_rows"))


def categorical_drift_report(side_counts: DataFrame, psi: DataFrame, current_rows: Column, missing: set[str]) -> DataFrame:
    unseen = unseen_values(side_counts).groupBy("feature").agg(F.array_join(F.array_sort(F.collect_list("value")), ", ").alias("_unseen"))
    joined = psi.join(_top_value(side_counts, REFERENCE, "rt"), "feature", "left").join(_top_value(side_counts, CURRENT, "ct"), "feature", "left").join(unseen, "feature", "left")
    miss = F.col("feature").isin(*missing) if missing else F.lit(False)
    status = F.when(miss, F.lit("MISSING_FEATURE")).otherwise(psi_status(F.col("psi"), current_rows))
    return joined.select(
        "feature",
        "feature_order",
        status.alias("status"),
        F.when(~miss, F.col("rt")).alias("reference_top_category"),
        F.when(~miss, F.col("ct")).alias("current_top_category"),
        F.when(~miss, F.coalesce(F.col("_unseen"), F.lit(""))).alias("unseen_categories_in_current"),
        F.when(~miss, F.round("psi", 4)).alias("psi"),
    )


def decision_mix(current: DataFrame) -> DataFrame:
    """Count and share per decision over current rows; null decisions form their own row."""
    counts = current.groupBy("decision").agg(F.count(F.lit(1)).alias("count"))
    total = current.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select("decision", "count", (F.col("count") / F.col("_total")).alias("share"))


def distribution_distances(num_counts: DataFrame, cat_counts: DataFrame, features: Sequence[str], policy: spec.DriftPolicy = POLICY) -> DataFrame:
    """Normalised Wasserstein-1 for numeric features with many reference values, else Jensen-Shannon.

    ``num_counts`` and ``cat_counts`` are side counts with nulls already removed.
    """
    spark = num_counts.sparkSession
    ref_distinct = num_counts.filter(F.col("side") == REFERENCE).groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    kind = ref_distinct.select("feature", (F.col("_k") > policy.max_categorical_distinct).alias("_continuous"))
    num_wide = wide_counts(num_counts).join(F.broadcast(kind), "feature", "left")
    cont = num_wide.filter(F.col("_continuous"))
    totals = cont.groupBy("feature").agg(F.sum("ref_n").alias("R"), F.sum("cur_n").alias("N"))
    rs = running_sums(cont.select("feature", "value", "ref_n", "cur_n"), ["feature"], "value", ["ref_n", "cur_n"], with_next=True)
    cdf = rs.join(totals, "feature").select(
        "feature",
        "value",
        "ref_n",
        F.try_divide(F.col("ref_n_below") + F.col("ref_n"), F.col("R")).alias("Fr"),
        F.try_divide(F.col("cur_n_below") + F.col("cur_n"), F.col("N")).alias("Fc"),
        "next_value",
        "R",
        "N",
    )
    wass = cdf.groupBy("feature").agg(
        F.sum(F.coalesce((F.col("next_value") - F.col("value")) * F.abs(F.col("Fr") - F.col("Fc")), F.lit(0.0))).alias("_w"),
        F.sum(F.col("ref_n") * F.col("value")).alias("_sx"),
        F.max("R").alias("R"),
        F.max("N").alias("N"),
    )
    ref_mean = wass.select("feature", F.try_divide("_sx", "R").alias("_mu"))
    var = cdf.join(ref_mean, "feature").groupBy("feature").agg(F.try_divide(F.sum(F.col("ref_n") * (F.col("value") - F.col("_mu")) ** 2), F.max("R")).alias("_var"))
    wass = wass.join(var, "feature").select(
        "feature",
        F.lit("wasserstein").alias("method"),
        F.when((F.col("R") > 0) & (F.col("N") > 0), F.col("_w") / F.greatest(F.sqrt("_var"), F.lit(0.001))).alias("distance"),
    )
    discrete_num = num_wide.filter(~F.coalesce(F.col("_continuous"), F.lit(False))).select("feature", F.col("value").cast("string").alias("value"), "ref_n", "cur_n")
    discrete = discrete_num.unionByName(wide_counts(cat_counts))
    dt = discrete.groupBy("feature").agg(F.sum("ref_n").alias("R"), F.sum("cur_n").alias("N"))
    p, q = F.try_divide("ref_n", "R"), F.try_divide("cur_n", "N")
    m = (p + q) / 2
    term = F.when(p > 0, p * F.log(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log(q / m)).otherwise(0.0)
    js = discrete.join(dt, "feature").groupBy("feature").agg(F.sum(term / 2).alias("_js"), F.max("R").alias("R"), F.max("N").alias("N"))
    js = js.select(
        "feature",
        F.lit("jensenshannon").alias("method"),
        F.when((F.col("R") > 0) & (F.col("N") > 0), F.sqrt(F.greatest(F.col("_js"), F.lit(0.0)))).alias("distance"),
    )
    both = wass.unionByName(js)
    base = _features_frame(spark, features).join(F.broadcast(kind), "feature", "left")
    default_method = F.when(F.coalesce(F.col("_continuous"), F.lit(False)), F.lit("wasserstein")).otherwise(F.lit("jensenshannon"))
    out = base.join(both, "feature", "left")
    return out.select(
        "feature",
        "feature_order",
        F.coalesce(F.col("method"), default_method).alias("method"),
        F.col("distance").cast("double").alias("distance"),
        F.coalesce(F.col("distance") >= policy.distance_threshold, F.lit(False)).alias("drifted"),
    )


def drift_tests(num_counts: DataFrame, cat_counts: DataFrame, features: Sequence[str], policy: spec.DriftPolicy = POLICY) -> DataFrame:
    """KS for numeric features with many reference values, z for two-valued, chi-square otherwise."""
    spark = num_counts.sparkSession
    ref_distinct = num_counts.filter(F.col("side") == REFERENCE).groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    kind = ref_distinct.select("feature", (F.col("_k") > policy.max_categorical_distinct).alias("_continuous"))
    num_wide = wide_counts(num_counts).join(F.broadcast(kind), "feature", "left")
    cont = num_wide.filter(F.col("_continuous"))
    totals = cont.groupBy("feature").agg(F.sum("ref_n").alias("R"), F.sum("cur_n").alias("N"))
    rs = running_sums(cont.select("feature", "value", "ref_n", "cur_n"), ["feature"], "value", ["ref_n", "cur_n"])
    ks = (
        rs.join(totals, "feature")
        .groupBy("feature")
        .agg(
            F.max(F.abs(F.try_divide(F.col("ref_n_below") + F.col("ref_n"), F.col("R")) - F.try_divide(F.col("cur_n_below") + F.col("cur_n"), F.col("N")))).alias("statistic"),
            F.max("R").alias("R"),
            F.max("N").alias("N"),
        )
        .withColumn("_en", F.try_divide(F.col("R") * F.col("N"), F.col("R") + F.col("N")))
        .select(
            "feature",
            F.lit("ks").alias("method"),
            F.when(F.col("N") > 0, F.col("statistic")).alias("statistic"),
            F.when(F.col("N") > 0, S.kolmogorov_sf(F.sqrt("_en") * F.col("statistic"))).alias("p_value"),
        )
    )
    discrete = num_wide.filter(~F.coalesce(F.col("_continuous"), F.lit(False))).select(
        "feature", F.col("value").cast("string").alias("value"), "ref_n", "cur_n"
    ).unionByName(wide_counts(cat_counts))
    dt = discrete.groupBy("feature").agg(
        F.sum("ref_n").alias("R"),
        F.sum("cur_n").alias("N"),
        F.count(F.when(F.col("ref_n") > 0, 1)).alias("k"),
        F.min(F.when(F.col("ref_n") > 0, F.col("value"))).alias("_first"),
    )
    d = discrete.join(dt, "feature")
    # Two reference values: pooled two-proportion z on the first value in code-point order.
    z_parts = d.filter(F.col("value") == F.col("_first")).select(
        "feature", F.try_divide("ref_n", "R").alias("p1"), F.try_divide("cur_n", "N").alias("p2"), "R", "N", "k"
    )
    pooled = F.try_divide(F.col("p1") * F.col("R") + F.col("p2") * F.col("N"), F.col("R") + F.col("N"))
    z = F.try_divide(F.col("p1") - F.col("p2"), F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("R")) + F.try_divide(F.lit(1), F.col("N")))))
    z_tests = z_parts.filter(F.col("k") == 2).select(
        "feature",
        F.lit("z").alias("method"),
        F.when(F.col("N") > 0, z).alias("statistic"),
        F.when(F.col("N") > 0, S.normal_two_sided(z)).alias("p_value"),
    )
    expected = F.try_divide("ref_n", "R") * F.col("N")
    chi = (
        d.filter((F.col("k") != 2) & (F.col("ref_n") > 0))
        .groupBy("feature")
        .agg(F.sum(F.try_divide((F.col("cur_n") - expected) ** 2, expected)).alias("_x"), F.max("k").alias("k"), F.max("N").alias("N"))
        .select(
            "feature",
            F.lit("chisquare").alias("method"),
            F.when(F.col("N") > 0, F.col("_x")).alias("statistic"),
            F.when(F.col("N") > 0, S.chi2_sf(F.col("_x"), (F.col("k") - 1).cast("double"))).alias("p_value"),
        )
    )
    both = ks.unionByName(z_tests).unionByName(chi)
    return (
        _features_frame(spark, features)
        .join(both, "feature", "left")
        .select(
            "feature",
            "feature_order",
            "method",
            F.col("statistic").cast("double").alias("statistic"),
            F.col("p_value").cast("double").alias("p_value"),
            F.coalesce(F.col("p_value") < policy.p_value_threshold, F.lit(False)).alias("drifted"),
        )
    )
