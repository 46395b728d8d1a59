"""Loan-book jobs: maturity, labels, derived features, and the portfolio tables behind the analysis."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators import features as FE
from lendwatch.operators.joins import join_null_safe
from lendwatch.operators.ordered import exact_quantiles, exact_quantiles_from_counts, value_counts
from lendwatch.operators.split import stratified_split as split_rows
from lendwatch.sources import read_loan_book, read_prediction_log
from lendwatch.sources.tables import stored_columns


def _date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def matured_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan-book rows whose outcome is observable; an empty result is an error."""
    return FE.matured_rows(read_loan_book(spark, data_dir), require=True)


def pending_loans(spark: SparkSession, data_dir: str, max_rows: int | None = None) -> DataFrame:
    """Label-pending loans in account order; if none is pending, all loans, latest first."""
    return FE.pending_rows(read_loan_book(spark, data_dir), max_rows)


def maturity_as_of(spark: SparkSession, data_dir: str, as_of=spec.BOOK_AS_OF) -> DataFrame:
    return FE.maturity_as_of(read_loan_book(spark, data_dir), _date(as_of))


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.default_label_check(read_loan_book(spark, data_dir))


def loan_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loan_book(spark, data_dir).select("loan_account_no", C.loan_to_income().alias(spec.RATIO))


def impute_median_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.impute_median_ratio(read_loan_book(spark, data_dir))


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    book = read_loan_book(spark, data_dir)
    stored = stored_columns(spark, data_dir, "loan_book")
    return FE.select_features(book.select(*[c for c in book.columns if c in stored]))


def normalize_for_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.normalize_for_drift(FE.current_predictions(read_prediction_log(spark, data_dir)))


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.complete_cases(FE.current_predictions(read_prediction_log(spark, data_dir)))


def canonical_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.canonical_categories(read_loan_book(spark, data_dir))


def bureau_score_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loan_book(spark, data_dir).select("loan_account_no", "bureau_score", C.score_bucket().alias("bucket"))


def ratio_band(spark: SparkSession, data_dir: str) -> DataFrame:
    book = FE.with_ratio(read_loan_book(spark, data_dir))
    return book.select("loan_account_no", spec.RATIO, C.ratio_band().alias("band"))


def missing_and_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per loan-book column, plus key repeats beyond the first occurrence, in one pass."""
    book = read_loan_book(spark, data_dir)
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in book.columns]
    aggs += [F.count(F.lit(1)).alias("_rows"), F.count_distinct("loan_account_no").alias("_keys")]
    wide = book.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("missing")) for c in book.columns]
    items.append(F.struct(F.lit("*duplicate_keys*").alias("column"), (F.col("_rows") - F.col("_keys")).cast("long").alias("missing")))
    return wide.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def maturity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    book = read_loan_book(spark, data_dir)
    flag = C.flag_text("label_is_mature")
    mature, pending = F.coalesce(flag == "true", F.lit(False)), F.coalesce(flag == "false", F.lit(False))
    agg = book.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(mature, 1)).alias("mature_rows"),
        F.count(F.when(pending, 1)).alias("pending_rows"),
        F.avg(F.col("TARGET").cast("double")).alias("naive_default_rate"),
        F.avg(F.when(mature, F.col("TARGET").cast("double"))).alias("matured_default_rate"),
    )
    return agg.select(
        F.col("rows").cast("long"),
        F.col("mature_rows").cast("long"),
        F.col("pending_rows").cast("long"),
        (F.col("rows") - F.col("mature_rows") - F.col("pending_rows")).cast("long").alias("other_rows"),
        F.when(F.col("rows") > 0, F.col("mature_rows") / F.col("rows")).alias("mature_share"),
        F.when(F.col("rows") > 0, F.col("pending_rows") / F.col("rows")).alias("pending_share"),
        "naive_default_rate",
        "matured_default_rate",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.matured_rows(read_loan_book(spark, data_dir))
    counts = m.groupBy("TARGET").agg(F.count(F.lit(1)).alias("count"))
    total = m.agg(F.count(F.lit(1)).alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select("TARGET", F.col("count").cast("long"), (F.col("count") / F.col("_t")).alias("share")).orderBy(F.asc_nulls_first("TARGET"))


def _rate_with_portfolio(df: DataFrame, group: F.Column, name: str) -> DataFrame:
    rows = df.filter(F.col("TARGET").isNotNull())
    per = rows.groupBy(group.alias(name)).agg(F.count(F.lit(1)).alias("loans"), F.avg(F.col("TARGET").cast("double")).alias("default_rate"))
    total = rows.agg(F.avg(F.col("TARGET").cast("double")).alias("portfolio_rate"))
    return per.crossJoin(F.broadcast(total))


def default_rate_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.matured_rows(read_loan_book(spark, data_dir))
    out = _rate_with_portfolio(m, C.canonical_category("occupation_type"), "occupation_type")
    return out.select("occupation_type", F.col("loans").cast("long"), "default_rate", "portfolio_rate").orderBy("default_rate", F.asc_nulls_first("occupation_type"))


def _label_table(spark: SparkSession, labels: list[str], name: str) -> DataFrame:
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], f"{name} string, {name}_order int")


def default_rate_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per bureau-score bucket, all six buckets in fixed order, empty ones kept."""
    m = FE.matured_rows(read_loan_book(spark, data_dir)).filter(F.col("TARGET").isNotNull() & F.col("bureau_score").isNotNull())
    per = m.groupBy(C.score_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("loans"), F.avg(F.col("TARGET").cast("double")).alias("default_rate"))
    buckets = _label_table(spark, [b for b, _ in C.SCORE_BUCKETS], "bucket")
    return (
        buckets.join(F.broadcast(per), "bucket", "left")
        .select("bucket", F.col("bucket_order").cast("int"), F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"), "default_rate")
        .orderBy("bucket_order")
    )


def default_rate_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.with_ratio(FE.matured_rows(read_loan_book(spark, data_dir))).filter(F.col("TARGET").isNotNull())
    per = m.filter(C.ratio_band().isNotNull()).groupBy(C.ratio_band().alias("band")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg(F.col("TARGET").cast("double")).alias("default_rate")
    )
    total = m.agg(F.avg(F.col("TARGET").cast("double")).alias("portfolio_rate"))
    bands = _label_table(spark, [b for b, _ in C.RATIO_BANDS], "band")
    return (
        bands.join(F.broadcast(per), "band", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "band",
            F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
            "default_rate",
            "portfolio_rate",
            F.coalesce(F.col("default_rate") > F.col("portfolio_rate"), F.lit(False)).alias("above_portfolio"),
        )
        .orderBy("band_order")
    )


def _quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    q = exact_quantiles(df, [group], value, [0.25, 0.5, 0.75])
    return q.groupBy(group).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of income per canonical occupation: quartiles, whiskers and outliers."""
    book = read_loan_book(spark, data_dir).filter(F.col("total_income").isNotNull())
    vals = book.select(C.canonical_category("occupation_type").alias("occupation_type"), F.col("total_income").cast("double").alias("v"))
    counts = value_counts(vals, ["occupation_type"], "v").persist()
    q = exact_quantiles_from_counts(counts, ["occupation_type"], "v", [0.25, 0.5, 0.75])
    qs = q.groupBy("occupation_type").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    # One row per occupation group: a canonical domain of six values plus null, so bounded.
    j = join_null_safe(counts, qs, ["occupation_type"], broadcast_right=True)
    out = j.groupBy("occupation_type").agg(
        F.sum("n").alias("n"),
        F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < lo) | (F.col("v") > hi), F.col("n")).otherwise(0)).alias("outliers"),
    )
    return out.select("occupation_type", F.col("n").cast("long"), "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outliers").cast("long")).orderBy("median")


GRID_POINTS = 100


def cost_density(spark: SparkSession, data_dir: str, grid_points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of asset cost per manufacturer on an evenly spaced grid, with quartiles.

    Values are first collapsed to (value, count) so the kernel sum costs one term per distinct value
    and grid point, whatever the number of repeated rows.
    """
    book = read_loan_book(spark, data_dir).filter(F.col("loan_asset_cost").isNotNull())
    vals = book.select(C.canonical_category("manufacturer").alias("manufacturer"), F.col("loan_asset_cost").cast("double").alias("v"))
    counts = value_counts(vals, ["manufacturer"], "v").persist()
    mean = counts.groupBy("manufacturer").agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("_mu"), F.sum("n").alias("_n"))
    stats = (
        join_null_safe(counts, mean, ["manufacturer"], broadcast_right=True)
        .groupBy("manufacturer")
        .agg(
            F.max("_n").alias("n"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
            F.sqrt(F.sum(F.col("n") * (F.col("v") - F.col("_mu")) ** 2) / F.nullif(F.max("_n") - 1, F.lit(0))).alias("sd"),
        )
    )
    q = exact_quantiles_from_counts(counts, ["manufacturer"], "v", [0.25, 0.5, 0.75]).groupBy("manufacturer").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    )
    stats = join_null_safe(stats, q, ["manufacturer"], "left")
    valid = (F.col("n") >= 2) & (F.col("hi") > F.col("lo")) & (F.col("sd") > 0)
    stats = stats.withColumn("h", F.when(valid, F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    grid = stats.select(
        "manufacturer",
        F.explode(F.when(F.col("_valid"), F.sequence(F.lit(0), F.lit(grid_points - 1))).otherwise(F.array(F.lit(0)))).alias("k"),
        "lo",
        "hi",
        "h",
        "_valid",
    ).withColumn("x", F.when(F.col("_valid"), F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(float(grid_points - 1))).otherwise(F.col("lo")))
    # The grid has at most grid_points rows per manufacturer group (a bounded domain), so it is broadcast.
    terms = join_null_safe(counts, grid.filter("_valid").select("manufacturer", "k", "x", "h"), ["manufacturer"], broadcast_right=True)
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = terms.groupBy("manufacturer", "k").agg(F.sum(F.col("n") * F.exp(-0.5 * z * z)).alias("_s"))
    out = join_null_safe(grid, dens, ["manufacturer", "k"], "left")
    out = join_null_safe(out, stats.select("manufacturer", "n", "q1", "median", "q3"), ["manufacturer"])
    density = F.when(F.col("_valid"), F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
    return out.select(
        "manufacturer", F.col("k").cast("int"), F.col("x").cast("double"), density.alias("density"), F.col("n").cast("long"), "q1", "median", "q3"
    ).orderBy(F.asc_nulls_first("manufacturer"), "k")


DESCRIBE_COLUMNS = spec.NUMERIC_FEATURES + ("days_past_due", "TARGET")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column, rounded to 2 places."""
    book = FE.with_ratio(read_loan_book(spark, data_dir))
    long = book.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in DESCRIBE_COLUMNS])).alias("r")).select("r.*")
    counts = value_counts(long, ["column"], "v").persist()
    base = counts.groupBy("column").agg(F.sum("n").alias("count"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"))
    var = counts.join(F.broadcast(base.select("column", F.col("mean").alias("_mu"), F.col("count").alias("_n"))), "column").groupBy("column").agg(
        F.when(F.max("_n") >= 2, F.sqrt(F.sum(F.col("n") * (F.col("v") - F.col("_mu")) ** 2) / (F.max("_n") - 1))).alias("std")
    )
    q = exact_quantiles_from_counts(counts, ["column"], "v", [0.25, 0.5, 0.75]).groupBy("column").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(n) for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    order = spark.createDataFrame([(c, i) for i, c in enumerate(DESCRIBE_COLUMNS)], "column string, _o int")
    out = order.join(base, "column", "left").join(var, "column", "left").join(q, "column", "left")
    r2 = {c: F.round(c, 2) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")}
    return out.orderBy("_o").select("column", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), *[r2[c].alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])


CORRELATION_COLUMNS = spec.NUMERIC_FEATURES + ("TARGET",)


def _pair_stats(df: DataFrame, cols) -> DataFrame:
    """Pair-complete n and Pearson r for every ordered pair, from one exploded aggregation.

    Each row is expanded to its column pairs (upper triangle and diagonal) inside the scan stage
    and partially aggregated there, so only one small row per pair and task is shuffled.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    items = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")) for a, b in pairs])
    long = df.select(F.explode(items).alias("p")).select("p.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("cov"), F.stddev_samp("x").alias("sa"), F.stddev_samp("y").alias("sb")
    )
    r = F.when((F.col("n") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cov") / (F.col("sa") * F.col("sb")))))
    r = F.when((F.col("a") == F.col("b")) & (F.col("n") >= 2) & (F.col("sa") > 0), F.lit(1.0)).otherwise(r)
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a, b in pairs], "a string, b string")
    upper = grid.join(agg, ["a", "b"], "left").select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), r.alias("r"))
    lower = upper.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "r")
    both = upper.unionByName(lower)
    return both.select(F.col("a").alias("column_a"), F.col("b").alias("column_b"), "n", "r")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.reference_rows(read_loan_book(spark, data_dir))
    return _pair_stats(m, CORRELATION_COLUMNS).orderBy("column_a", "column_b")


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.reference_rows(read_loan_book(spark, data_dir))
    items = F.array(*[F.struct(F.lit(a).alias("feature"), F.col(a).cast("double").alias("x")) for a in spec.NUMERIC_FEATURES])
    pairs = m.select(F.explode(items).alias("p"), F.col("TARGET").cast("double").alias("y")).select("p.*", "y").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("c"), F.stddev_samp("x").alias("sa"), F.stddev_samp("y").alias("sb"))
    r = F.when((F.col("n") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0), F.col("c") / (F.col("sa") * F.col("sb")))
    grid = spark.createDataFrame([(a,) for a in spec.NUMERIC_FEATURES], "feature string")
    long = grid.join(agg, "feature", "left").select("feature", r.alias("r"))
    ranked = long.select(
        "feature",
        "r",
        F.row_number().over(Window.orderBy(F.abs("r").desc_nulls_last(), "feature")).cast("int").alias("rank"),
    )
    return ranked.orderBy("rank")


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.matured_rows(read_loan_book(spark, data_dir))
    d = C.strict_iso_date("loan_origination_date")
    rows = m.filter(F.col("TARGET").isNotNull() & d.isNotNull()).withColumn("origination_month", F.trunc(d, "month"))
    return (
        rows.groupBy("origination_month")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(F.when(F.col("TARGET") == 1, 1)).alias("defaults"),
            F.avg(F.col("days_past_due").cast("double")).alias("mean_days_past_due"),
        )
        .select("origination_month", F.col("loans").cast("long"), F.col("defaults").cast("long"), (F.col("defaults") / F.col("loans")).alias("default_rate"), "mean_days_past_due")
        .orderBy("origination_month")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    m = FE.matured_rows(read_loan_book(spark, data_dir)).filter(F.col("TARGET").isNotNull())
    c = m.agg(F.count(F.when(F.col("TARGET") == 0, 1)).alias("negatives"), F.count(F.when(F.col("TARGET") == 1, 1)).alias("positives"))
    n = F.col("negatives") + F.col("positives")
    return c.select(
        F.col("negatives").cast("long"),
        F.col("positives").cast("long"),
        (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).alias("positive_weight"),
        F.when(F.col("negatives") > 0, n / (2 * F.col("negatives"))).alias("balanced_weight_negative"),
        F.when(F.col("positives") > 0, n / (2 * F.col("positives"))).alias("balanced_weight_positive"),
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    m = FE.matured_rows(read_loan_book(spark, data_dir))
    return split_rows(m, "TARGET", test_fraction, seed).select("loan_account_no", "TARGET", "split")
