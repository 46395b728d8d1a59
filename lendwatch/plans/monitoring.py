"""Drift monitoring jobs: matured loans (reference) against the prediction log (current)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators import drift as D
from lendwatch.operators import features as FE
from lendwatch.operators.ordered import exact_quantiles_from_counts
from lendwatch.session import output_path
from lendwatch.sources import read_loan_book, read_prediction_log
from lendwatch.sources.tables import stored_columns

POLICY = spec.DriftPolicy()


class DriftInputs:
    """Both sides of a drift comparison and their shared value-count tables (built once, persisted).

    With ``mixed`` numbers and categories are counted in one pass, for jobs that need both.
    """

    def __init__(self, spark: SparkSession, data_dir: str, log: DataFrame | None = None, mixed: bool = False):
        self.mixed = mixed
        self.spark = spark
        self.data_dir = data_dir
        self.reference = FE.reference_rows(read_loan_book(spark, data_dir))
        self.current = FE.current_predictions(read_prediction_log(spark, data_dir)) if log is None else log

    @cached_property
    def mixed_counts(self) -> DataFrame:
        return D.mixed_side_counts(self.reference, self.current).persist()

    @cached_property
    def numeric_counts(self) -> DataFrame:
        if self.mixed:
            return D.numbers_of(self.mixed_counts)
        return D.numeric_side_counts(self.reference, self.current, spec.NUMERIC_FEATURES).persist()

    @cached_property
    def category_counts(self) -> DataFrame:
        if self.mixed:
            return D.texts_of(self.mixed_counts)
        return D.category_side_counts(self.reference, self.current, spec.CATEGORICAL_FEATURES, spec.MISSING).persist()

    @cached_property
    def category_counts_no_null(self) -> DataFrame:
        if self.mixed:
            return D.texts_of(self.mixed_counts, null_label=None)
        return D.category_side_counts(self.reference, self.current, spec.CATEGORICAL_FEATURES, None).persist()

    @cached_property
    def side_rows(self) -> DataFrame:
        """One row: reference_rows and current_rows (every row of each side, nulls included)."""
        return self.reference.agg(F.count(F.lit(1)).alias("reference_side_rows")).crossJoin(
            self.current.agg(F.count(F.lit(1)).alias("current_side_rows"))
        )

    def missing_features(self, features) -> set[str]:
        """Features that a side's stored table lacks; the loan book's ratio is derived from two other columns."""
        book = stored_columns(self.spark, self.data_dir, "loan_book")
        if {"loan_asset_cost", "total_income"} <= book:
            book.add(spec.RATIO)
        return set(features) - (book & stored_columns(self.spark, self.data_dir, "prediction_log"))

    @cached_property
    def numeric_psi(self) -> DataFrame:
        edges = D.reference_edges(self.numeric_counts)
        return D.numeric_psi_from_counts(self.numeric_counts, edges, spec.NUMERIC_FEATURES)

    @cached_property
    def categorical_psi(self) -> DataFrame:
        return D.categorical_psi_from_counts(self.category_counts, spec.CATEGORICAL_FEATURES)

    def with_current_rows(self, df: DataFrame) -> DataFrame:
        # side_rows is a single row, so the broadcast is bounded.
        return df.crossJoin(F.broadcast(self.side_rows))


def _ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy("feature_order").select(*cols)


def numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each numeric feature over reference deciles, with range and row counts."""
    d = DriftInputs(spark, data_dir)
    return _ordered(d.numeric_psi, "feature", "reference_rows", "current_rows", "out_of_range_rows", "psi")


def categorical_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each category feature over the union of stored values (null as MISSING)."""
    d = DriftInputs(spark, data_dir)
    return _ordered(d.categorical_psi, "feature", "categories", "psi")


def _status_rows(d: DriftInputs) -> DataFrame:
    both = d.numeric_psi.select("feature", "feature_order", "psi").unionByName(
        d.categorical_psi.select("feature", (F.col("feature_order") + 100).alias("feature_order"), "psi")
    )
    status = D.psi_status(F.col("psi"), F.col("current_side_rows"))
    return d.with_current_rows(both).select("feature", "feature_order", F.col("psi"), status.alias("status"))


def psi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift status and alert flag per model feature from its PSI and the current row count."""
    d = DriftInputs(spark, data_dir, mixed=True)
    return _ordered(_status_rows(d), "feature", "status", D.is_alert(F.col("status")).alias("alert"))


def numeric_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DriftInputs(spark, data_dir)
    psi = d.with_current_rows(d.numeric_psi)
    rep = D.numeric_drift_report(d.numeric_counts, psi, F.col("current_side_rows"), d.missing_features(spec.NUMERIC_FEATURES))
    return _ordered(
        rep,
        "feature",
        "status",
        "reference_mean",
        "current_mean",
        "mean_difference",
        "reference_p50",
        "current_p50",
        "reference_p95",
        "current_p95",
        "psi",
    )


def categorical_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DriftInputs(spark, data_dir)
    psi = d.with_current_rows(d.categorical_psi)
    rep = D.categorical_drift_report(d.category_counts, psi, F.col("current_side_rows"), d.missing_features(spec.CATEGORICAL_FEATURES))
    return _ordered(rep, "feature", "status", "reference_top_category", "current_top_category", "unseen_categories_in_current", "psi")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DriftInputs(spark, data_dir)
    return D.unseen_values(d.category_counts).orderBy("feature", "value")


def decision_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    current = FE.current_predictions(read_prediction_log(spark, data_dir))
    return D.decision_mix(current).orderBy(F.desc("count"), F.asc_nulls_first("decision"))


def _summary(d: DriftInputs) -> DataFrame:
    cur = d.current.agg(
        F.count(F.lit(1)).alias("current_logged_predictions"),
        F.round(F.avg(C.nan_to_null("default_probability")), 4).alias("average_default_probability"),
        F.round(F.max(C.nan_to_null("default_probability")), 4).alias("max_default_probability"),
        F.round(F.avg(F.coalesce(F.upper("label_status").contains("PENDING"), F.lit(False)).cast("double")), 4).alias("pending_label_share"),
        F.round(F.avg(F.col("actual_TARGET").isNull().cast("double")), 4).alias("actual_target_blank_share"),
    )
    ref = d.reference.agg(F.count(F.lit(1)).alias("reference_rows_matured_training"))
    status = _status_rows(d)
    alerts = status.agg(
        F.count(F.when(D.is_alert(F.col("status")) & (F.col("feature_order") < 100), 1)).alias("numeric_drift_alert_count"),
        F.count(F.when(D.is_alert(F.col("status")) & (F.col("feature_order") >= 100), 1)).alias("categorical_drift_alert_count"),
    )
    note = F.when(
        F.col("current_logged_predictions") < POLICY.min_rows,
        F.lit("Current prediction log has too few rows for reliable drift detection."),
    ).otherwise(F.lit("Current prediction log has enough rows for basic drift checks."))
    return ref.crossJoin(cur).crossJoin(alerts).select(
        F.current_timestamp().alias("report_generated_at"),
        F.col("reference_rows_matured_training").cast("long"),
        F.col("current_logged_predictions").cast("long"),
        "average_default_probability",
        "max_default_probability",
        "pending_label_share",
        "actual_target_blank_share",
        F.col("numeric_drift_alert_count").cast("long"),
        F.col("categorical_drift_alert_count").cast("long"),
        note.alias("monitoring_note"),
    )


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(DriftInputs(spark, data_dir, mixed=True))


def drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DriftInputs(spark, data_dir, mixed=True)
    out = D.distribution_distances(d.numeric_counts, d.category_counts_no_null, spec.MODEL_FEATURES)
    return _ordered(out, "feature", "method", "distance", "drifted")


def drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DriftInputs(spark, data_dir, mixed=True)
    out = D.drift_tests(d.numeric_counts, d.category_counts_no_null, spec.MODEL_FEATURES)
    return _ordered(out, "feature", "method", "statistic", "p_value", "drifted")


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset verdict: distances for a large reference, tests otherwise; drift when half the features drift."""
    d = DriftInputs(spark, data_dir, mixed=True)
    large = d.reference.limit(POLICY.large_reference_rows + 1).count() > POLICY.large_reference_rows
    if large:
        per_feature, family = D.distribution_distances(d.numeric_counts, d.category_counts_no_null, spec.MODEL_FEATURES), "distance"
    else:
        per_feature, family = D.drift_tests(d.numeric_counts, d.category_counts_no_null, spec.MODEL_FEATURES), "test"
    n = len(spec.MODEL_FEATURES)
    return per_feature.agg(F.count(F.when(F.col("drifted"), 1)).alias("drifted_features")).select(
        F.lit(n).cast("long").alias("features"),
        F.col("drifted_features").cast("long"),
        (F.col("drifted_features") / F.lit(float(n))).alias("drifted_share"),
        (F.col("drifted_features") / F.lit(float(n)) >= 0.5).alias("dataset_drift"),
        F.lit(family).alias("method_family"),
    )


_INTEGER_FEATURES = {f.name for f in spec.LOAN_BOOK_SCHEMA.fields if f.dataType.typeName() == "integer"}


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and feature: counts, missing, distinct, mode and the numeric summary."""
    d = DriftInputs(spark, data_dir, mixed=True)
    nc = d.numeric_counts
    v = F.col("value")
    mode_num = F.min_by(v, F.struct((-F.col("n")).alias("k"), v.alias("v")))
    num = nc.groupBy("side", "feature").agg(
        F.sum("n").alias("_nonnull"),
        F.count(F.lit(1)).alias("distinct"),
        mode_num.alias("_mode"),
        (F.sum(v * F.col("n")) / F.sum("n")).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    var = nc.join(num.select("side", "feature", "mean", "_nonnull"), ["side", "feature"]).groupBy("side", "feature").agg(
        F.when(F.max("_nonnull") >= 2, F.sqrt(F.sum(F.col("n") * (v - F.col("mean")) ** 2) / (F.max("_nonnull") - 1))).alias("std")
    )
    q = exact_quantiles_from_counts(nc, ["side", "feature"], "value", [0.25, 0.5, 0.75])
    qc = q.groupBy("side", "feature").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name) for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    mode_text = F.when(F.col("feature").isin(*_INTEGER_FEATURES), F.col("_mode").cast("long").cast("string")).otherwise(F.col("_mode").cast("string"))
    num = num.join(var, ["side", "feature"]).join(qc, ["side", "feature"], "left").select(
        "side", "feature", "_nonnull", "distinct", mode_text.alias("mode"), "mean", "std", "min", "p25", "p50", "p75", "max"
    )
    cc = d.category_counts_no_null
    cat = cc.groupBy("side", "feature").agg(
        F.sum("n").alias("_nonnull"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("mode"),
    )
    for c in ("mean", "std", "min", "p25", "p50", "p75", "max"):
        cat = cat.withColumn(c, F.lit(None).cast("double"))
    stats = num.unionByName(cat)
    rows = d.side_rows
    sides = spark.createDataFrame([(D.REFERENCE, 0), (D.CURRENT, 1)], "side string, side_order int")
    grid = sides.crossJoin(spark.createDataFrame([(f, i) for i, f in enumerate(spec.MODEL_FEATURES)], "feature string, feature_order int"))
    side_rows = F.when(F.col("side") == D.REFERENCE, F.col("reference_side_rows")).otherwise(F.col("current_side_rows"))
    out = grid.crossJoin(F.broadcast(rows)).join(stats, ["side", "feature"], "left")
    distinct = F.coalesce(F.col("distinct"), F.lit(0))
    return out.orderBy("side_order", "feature_order").select(
        "side",
        "feature",
        side_rows.cast("long").alias("rows"),
        (side_rows - F.coalesce(F.col("_nonnull"), F.lit(0))).cast("long").alias("missing"),
        distinct.cast("long").alias("distinct"),
        "mode",
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        (distinct == 1).alias("constant"),
    )


def approx_numeric_psi(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Numeric PSI with approximate reference deciles (rank error about n/accuracy) for very large inputs."""
    d = DriftInputs(spark, data_dir)
    long_ref = d.reference.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), C.nan_to_null(F.col(f).cast("double")).alias("value")) for f in spec.NUMERIC_FEATURES])).alias("kv")
    ).select("kv.feature", "kv.value").filter(F.col("value").isNotNull())
    edges = D.approx_reference_edges(long_ref, accuracy=accuracy)
    out = D.numeric_psi_from_counts(d.numeric_counts, edges, spec.NUMERIC_FEATURES)
    return _ordered(out, "feature", "reference_rows", "current_rows", "psi")


def approx_data_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Profile with sketches: approximate distinct counts and quartiles, exact counts and extremes."""
    d = DriftInputs(spark, data_dir)
    parts = []
    for side, df in ((D.REFERENCE, d.reference), (D.CURRENT, d.current)):
        items = [F.struct(F.lit(f).alias("feature"), C.nan_to_null(F.col(f).cast("double")).alias("num"), F.lit(None).cast("string").alias("txt")) for f in spec.NUMERIC_FEATURES]
        items += [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("num"), F.col(f).alias("txt")) for f in spec.CATEGORICAL_FEATURES]
        parts.append(df.select(F.lit(side).alias("side"), F.explode(F.array(*items)).alias("kv")).select("side", "kv.*"))
    long = parts[0].unionByName(parts[1])
    is_num = F.col("feature").isin(*spec.NUMERIC_FEATURES)
    present = F.when(is_num, F.col("num").isNotNull()).otherwise(F.col("txt").isNotNull())
    quart = F.percentile_approx("num", F.lit([0.25, 0.5, 0.75]), F.lit(accuracy))
    agg = long.groupBy("side", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~present, 1)).alias("missing"),
        F.approx_count_distinct(F.coalesce(F.col("num").cast("string"), F.col("txt")), rsd).alias("distinct"),
        F.avg("num").alias("mean"),
        F.min("num").alias("min"),
        quart.alias("_q"),
        F.max("num").alias("max"),
    )
    order = F.when(F.col("side") == D.REFERENCE, 0).otherwise(1)
    feat_order = F.array_position(F.array(*[F.lit(f) for f in spec.MODEL_FEATURES]), F.col("feature"))
    return agg.orderBy(order, feat_order).select(
        "side",
        "feature",
        F.col("rows").cast("long"),
        F.col("missing").cast("long"),
        F.col("distinct").cast("long"),
        "mean",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def monitor_prediction_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True, log: DataFrame | None = None) -> DataFrame:
    """Full monitoring run: PSI and status per feature, and the side reports written as tables.

    ``log`` has the current predictions, one row each; without it they are read from the raw records.
    """
    d = DriftInputs(spark, data_dir, log, mixed=True)
    num_missing = d.missing_features(spec.NUMERIC_FEATURES)
    cat_missing = d.missing_features(spec.CATEGORICAL_FEATURES)
    num_psi = d.with_current_rows(d.numeric_psi)
    cat_psi = d.with_current_rows(d.categorical_psi)
    rows = F.col("current_side_rows")

    def status(missing: set[str]):
        miss = F.col("feature").isin(*missing) if missing else F.lit(False)
        return F.when(miss, F.lit("MISSING_FEATURE")).otherwise(D.psi_status(F.col("psi"), rows)), miss

    ns, nm = status(num_missing)
    cs, cm = status(cat_missing)
    result = num_psi.select("feature", "feature_order", F.lit("numeric").alias("kind"), F.when(~nm, F.col("psi")).alias("psi"), ns.alias("status")).unionByName(
        cat_psi.select("feature", (F.col("feature_order") + 100).alias("feature_order"), F.lit("categorical").alias("kind"), F.when(~cm, F.col("psi")).alias("psi"), cs.alias("status"))
    )
    if write:
        base = output_path(spark, "monitoring", out_dir, data_dir)
        D.numeric_drift_report(d.numeric_counts, num_psi, rows, num_missing).drop("feature_order").write.mode("overwrite").parquet(f"{base}/numeric_drift_report")
        D.categorical_drift_report(d.category_counts, cat_psi, rows, cat_missing).drop("feature_order").write.mode("overwrite").parquet(f"{base}/categorical_drift_report")
        D.decision_mix(d.current).write.mode("overwrite").parquet(f"{base}/decision_mix")
        _summary(d).write.mode("overwrite").parquet(f"{base}/monitoring_summary")
    return _ordered(result, "feature", "kind", "psi", "status")
