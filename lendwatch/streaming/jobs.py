"""Streaming jobs.

All three run with ``trigger(availableNow=True)`` so a scheduled run drains what has arrived and
stops; the checkpoint makes a restart resume where it stopped. Outputs are written per micro-batch
in an idempotent way (keyed appends, or one partition per batch id overwritten on replay), so a
batch replayed after a failure writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.operators import intake as I
from lendwatch.plans.models import trained_bundle
from lendwatch.plans.scores import application_records
from lendwatch.session import exists, is_dir, output_path
from lendwatch.sources.sinks import append_new
from lendwatch.sources.tables import table_path


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None):
    reader = spark.readStream.schema(spec.TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_score_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Validate, score, explain and log arriving applications; write rejects; restart-safe."""
    bundle, _ = trained_bundle(spark, data_dir)
    base = output_path(spark, "stream_scoring", out_dir, data_dir)
    log_path, reject_path = f"{base}/prediction_log", f"{base}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = I.parse_applications(batch.dropDuplicates(["application_id"])).persist()
        # An application is logged once, also when it is replayed after the model changed.
        append_new(spark, application_records(parsed, bundle), log_path, "application_id", "prediction_date")
        rejects = parsed.filter(~F.col("accepted")).select("application_id", "loan_account_no", "source", "received_at", "payload", "errors")
        append_new(spark, rejects, reject_path, "application_id")
        parsed.unpersist()

    query = (
        _stream(spark, data_dir, "applications", max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not exists(spark, log_path):
        return spark.createDataFrame([], "application_id bigint, prediction_id string, applicant_name string, decision string, default_probability double, risk_factors array<string>, top_reasons array<string>, expected_label_date date, label_status string")
    log = spark.read.parquet(log_path)
    return log.select("application_id", "prediction_id", "applicant_name", "decision", "default_probability", "risk_factors", "top_reasons", "expected_label_date", "label_status")


def _latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from its latest micro-batch (update-mode rows carry the full current value)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return updates.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


def _write_updates(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # One partition per micro-batch, overwritten if the batch is replayed after a failure.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    return handle


def stream_latest_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Newest known outcome per account from a stream of delinquency reports, in any arrival order."""
    base = output_path(spark, "stream_outcomes", out_dir, data_dir)
    reports = _stream(spark, data_dir, "loan_outcomes", max_files).filter(F.col("days_past_due").isNotNull()).dropDuplicates(["outcome_id"])
    newest = F.max(F.struct("arrival_date", "reported_at", "days_past_due"))
    agg = reports.groupBy("loan_account_no").agg(newest.alias("_o"), F.count(F.lit(1)).alias("reports"))
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_write_updates(f"{base}/updates"))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _latest_per_key(spark.read.parquet(f"{base}/updates"), ["loan_account_no"])
    return latest.select(
        "loan_account_no",
        F.col("_o.days_past_due").alias("days_past_due"),
        F.col("_o.arrival_date").alias("arrival_date"),
        F.col("_o.reported_at").cast("timestamp").alias("reported_at"),
        F.col("reports").cast("long"),
        (F.col("_o.days_past_due") >= spec.DEFAULT_DPD).alias("default"),
    )


def stream_daily_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Decisions per calendar day and model version from the prediction log as a stream."""
    base = output_path(spark, "stream_decisions", out_dir, data_dir)
    log = _stream(spark, data_dir, "prediction_log", max_files).select("prediction_id", "prediction_timestamp", "model_version", "decision").dropDuplicates(["prediction_id"])
    counts = log.groupBy(F.window("prediction_timestamp", "1 day").alias("w"), "model_version", "decision").agg(F.count(F.lit(1)).alias("count"))
    query = (
        counts.select(F.col("w.start").alias("window_start"), "model_version", "decision", "count")
        .writeStream.outputMode("update")
        .foreachBatch(_write_updates(f"{base}/updates"))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    updates = spark.read.parquet(f"{base}/updates").withColumn("_d", F.coalesce(F.col("decision"), F.lit("\u0000")))
    latest = _latest_per_key(updates, ["window_start", "model_version", "_d"]).drop("_d")
    return latest.select(F.col("window_start").cast("timestamp").alias("window_start"), "model_version", "decision", F.col("count").cast("long")).orderBy("window_start", "model_version", F.asc_nulls_first("decision"))
