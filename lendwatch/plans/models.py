"""Model jobs: train, evaluate, save and reload bundles; score, explain and encode.

Training is the expensive step, so a trained bundle is stored below the shared folder, keyed by
the input folder, the model parameters and a fingerprint of the loan-book files. Jobs that only
need the model (scoring, explanation, importances) load it; changed inputs retrain it.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators import boosting as B
from lendwatch.operators import explain as X
from lendwatch.operators import features as FE
from lendwatch.operators import metrics as M
from lendwatch.operators import model as MD
from lendwatch.operators.split import stratified_split
from lendwatch.session import fingerprint, output_path, write_text
from lendwatch.sources import read_loan_book
from lendwatch.sources.tables import table_path

BOOST = spec.BoostingParams()
FOREST = spec.ForestParams()
HOLDOUT_FRACTION = 0.2
# Bundles loaded in this process, keyed by application and folder: (input fingerprint, bundle). Loading a
# 300-tree model takes seconds, and several jobs of one session use the same bundle.
_LOADED: dict[tuple[str, str], tuple[str, MD.Bundle]] = {}


def _params(algorithm: str) -> tuple[dict, int]:
    if algorithm == "boosted_trees":
        p = asdict(BOOST)
    else:
        p = asdict(FOREST)
    seed = int(p.pop("seed"))
    return p, seed


def _bundle_dir(spark: SparkSession, data_dir: str, algorithm: str, params: dict, seed: int) -> str:
    key = hashlib.sha1(json.dumps({"a": algorithm, "p": params, "s": seed, "form": 2}, sort_keys=True).encode()).hexdigest()[:10]
    return output_path(spark, f"models/{algorithm}-{key}", None, data_dir)


def holdout_metrics(scored: DataFrame, threshold: float) -> DataFrame:
    rows = scored.withColumn("p", F.col("default_probability")).withColumn("y", F.col("TARGET"))
    m = M.classification_metrics(rows, threshold)
    auc = M.roc_auc(rows)
    return m.crossJoin(auc).select(
        F.col("rows").alias("holdout_rows"), "positive_rate", "auc_roc", "precision", "recall", "f1", "accuracy"
    )


def trained_bundle(spark: SparkSession, data_dir: str, algorithm: str = "boosted_trees", model_version: str | None = None) -> tuple[MD.Bundle, str]:
    """Load the stored bundle for these inputs and parameters, or train, evaluate and store it."""
    params, seed = _params(algorithm)
    path = _bundle_dir(spark, data_dir, algorithm, params, seed)
    fp = fingerprint(spark, table_path(data_dir, "loan_book"))
    cache_key = (spark.sparkContext.applicationId, path)
    cached = _LOADED.get(cache_key)
    if cached is not None and cached[0] == fp:
        return cached[1], path
    if MD.bundle_exists(spark, path):
        bundle = MD.load_bundle(spark, path)
        if bundle.manifest.data_fingerprint == fp:
            _LOADED[cache_key] = (fp, bundle)
            return bundle, path
    book = read_loan_book(spark, data_dir)
    matured = FE.matured_rows(book, require=True)
    split = stratified_split(matured, "TARGET", HOLDOUT_FRACTION, seed).persist()
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    version = model_version or f"{'gbt' if algorithm == 'boosted_trees' else 'rf'}_{fp and hashlib.sha1(fp.encode()).hexdigest()[:8]}"
    bundle = MD.fit_bundle(train, algorithm, params, seed, version)
    bundle.manifest.data_fingerprint = fp
    # Artifacts next to the bundle: holdout rows, metrics, importances and the scores at save time.
    cols = ["loan_account_no", *spec.MODEL_FEATURES]
    scored_test = MD.score(bundle, test, null_when_input_missing=False)
    scored_test.select(*cols, F.col("TARGET").alias("actual_TARGET"), "default_probability", C.binary_label("default_probability", bundle.manifest.threshold).alias("predicted_label")).write.mode("overwrite").parquet(f"{path}/holdout")
    split.unpersist()
    # The metrics read the stored scores, as every pass over the scored rows would run all trees again.
    metrics = holdout_metrics(spark.read.parquet(f"{path}/holdout").withColumnRenamed("actual_TARGET", "TARGET"), bundle.manifest.threshold).first().asDict()
    bundle.manifest.metrics = metrics
    write_text(spark, f"{path}/metrics.json", json.dumps(metrics, sort_keys=True))
    imp = MD.feature_importances(bundle)
    spark.createDataFrame(imp, "feature string, importance double").write.mode("overwrite").parquet(f"{path}/importances")
    _scores_by_content(bundle, book).write.mode("overwrite").parquet(f"{path}/saved_scores")
    # The bundle comes last: whoever finds it finds its artifacts too.
    MD.save_bundle(spark, bundle, path)
    _LOADED[cache_key] = (fp, bundle)
    return bundle, path


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the boosted-tree default model (trains and stores the bundle if needed)."""
    bundle, _ = trained_bundle(spark, data_dir, "boosted_trees")
    return _metrics_frame(spark, bundle)


def fit_default_series(sets: list[DataFrame], tasks: int | None = None) -> list[tuple[B.Trees | None, int]]:
    """Per training set the default model's trees and the number of loans they learnt from; no trees if a class is missing.

    The models are learnt together, which takes about as long as the largest one alone.
    """
    params, seed = _params("boosted_trees")
    counts = [MD.class_counts(s) for s in sets]
    able = [i for i, c in enumerate(counts) if all(c)]
    trees: dict[int, B.Trees] = {}
    if able:
        rows, weights = [sets[i].select("TARGET", *spec.MODEL_FEATURES) for i in able], [counts[i][0] / counts[i][1] for i in able]
        trees = dict(zip(able, B.fit_all(rows, "TARGET", list(spec.NUMERIC_FEATURES), list(spec.CATEGORICAL_FEATURES), params, weights, seed, tasks)))
    return [(trees.get(i), sum(c)) for i, c in enumerate(counts)]


def train_default_model_fast(spark: SparkSession, data_dir: str, out_dir: str | None = None, tasks: int | None = None) -> DataFrame:
    """Train the default model on every matured loan, store its trees, and report the holdout's counts and metrics.

    Loans that lack a feature are used too. The same data and seed give the same row,
    however the loans are partitioned.
    """
    params, seed = _params("boosted_trees")
    loans = FE.with_ratio(FE.matured_rows(read_loan_book(spark, data_dir), require=True)).where("TARGET is not null")
    split = stratified_split(loans, "TARGET", HOLDOUT_FRACTION, seed).select("TARGET", *spec.MODEL_FEATURES, "split").persist()
    train, holdout = (split.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    ((trees, training_rows),) = fit_default_series([train], tasks)
    if trees is None:
        raise ValueError("the matured loans lack a class to learn from")
    scored = B.predict(trees, holdout, "p").withColumn("y", F.col("TARGET"))
    measured = M.classification_metrics(scored, spec.DECISION_THRESHOLD).crossJoin(M.roc_auc(scored)).first()
    counts = [int(measured[c]) for c in ("true_negative", "false_positive", "false_negative", "true_positive")]
    row = (len(trees.feature), training_rows, sum(counts), *counts, *[measured[c] for c in ("auc_roc", "precision", "recall", "f1", "accuracy")])
    result = spark.createDataFrame(
        [row],
        "trees int, training_rows bigint, holdout_rows bigint, true_negative bigint, false_positive bigint, false_negative bigint, true_positive bigint, "
        "auc_roc double, precision double, recall double, f1 double, accuracy double",
    )
    path = output_path(spark, "models/fast-boosted-trees", out_dir, data_dir)
    write_text(spark, f"{path}/trees.json", trees.to_json())
    write_text(spark, f"{path}/manifest.json", json.dumps({"params": params, "seed": seed, "threshold": spec.DECISION_THRESHOLD, "metrics": result.first().asDict()}, sort_keys=True))
    split.unpersist()
    return result


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, _ = trained_bundle(spark, data_dir, "random_forest")
    return _metrics_frame(spark, bundle)


def _metrics_frame(spark: SparkSession, bundle: MD.Bundle) -> DataFrame:
    m = bundle.manifest.metrics
    return spark.createDataFrame(
        [(int(m["holdout_rows"]), m["positive_rate"], m["auc_roc"], m["precision"], m["recall"], m["f1"], m["accuracy"])],
        "holdout_rows bigint, positive_rate double, auc_roc double, precision double, recall double, f1 double, accuracy double",
    )


def feature_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    _, path = trained_bundle(spark, data_dir)
    imp = spark.read.parquet(f"{path}/importances")
    ranked = imp.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("rank", "feature", "importance").orderBy("rank")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, path = trained_bundle(spark, data_dir)
    return spark.read.parquet(f"{path}/holdout")


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, _ = trained_bundle(spark, data_dir)
    scored = MD.score(bundle, read_loan_book(spark, data_dir))
    return scored.select("loan_account_no", F.lit(bundle.manifest.model_version).alias("model_version"), "default_probability")


def _scores_by_content(bundle: MD.Bundle, book: DataFrame) -> DataFrame:
    """The score of each distinct row, named by a hash of the row, so that pairing doesn't depend on the file splits."""
    scored = MD.score(bundle, book.withColumn("_row", F.xxhash64(*book.columns)))
    return scored.groupBy("_row").agg(F.max("default_probability").alias("default_probability"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the stored bundle and compare its scores with the scores written when it was saved."""
    _, path = trained_bundle(spark, data_dir)
    reloaded = MD.load_bundle(spark, path)
    m = reloaded.manifest
    fresh = _scores_by_content(reloaded, read_loan_book(spark, data_dir)).withColumnRenamed("default_probability", "_new")
    saved = spark.read.parquet(f"{path}/saved_scores")
    diff = saved.join(fresh, "_row", "full").agg(F.max(F.abs(F.coalesce(F.col("default_probability"), F.lit(0.0)) - F.coalesce(F.col("_new"), F.lit(0.0)))).alias("d")).first()["d"]
    return spark.createDataFrame(
        [(m.model_version, m.algorithm, m.numeric_features, m.categorical_features, float(m.threshold), int(m.seed), m.ratio_median, m.metrics.get("auc_roc"), float(diff or 0.0))],
        "model_version string, algorithm string, numeric_features array<string>, categorical_features array<string>, threshold double, seed int, ratio_median double, holdout_auc double, max_score_difference double",
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle, _ = trained_bundle(spark, data_dir)
    pending = read_loan_book(spark, data_dir).filter(C.is_pending())
    return X.shapley_contributions(spark, bundle, pending)


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    contrib = shapley_contributions(spark, data_dir)
    agg = contrib.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"), F.avg("contribution").alias("mean_contribution"))
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature")).cast("int")).orderBy("rank")


def _fit_levels(matured: DataFrame) -> list:
    """String indexers fitted on matured rows: levels in code-point order, nulls and unseen kept apart."""
    stages = [StringIndexer(inputCol=c, outputCol=f"_idx_{c}", stringOrderType="alphabetAsc", handleInvalid="keep") for c in spec.CATEGORICAL_FEATURES]
    return Pipeline(stages=stages).fit(matured).stages


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numerics, the ratio (fit-set median for nulls), then one 0/1 slot per fitted level."""
    book = read_loan_book(spark, data_dir)
    matured = FE.matured_rows(book)
    median = FE.exact_median(FE.with_ratio(matured), spec.RATIO).first()[0]
    indexers = _fit_levels(matured)
    rated = MD.prepare_inputs(book, median)
    parts = [F.col(c).cast("double") for c in spec.NUMERIC_FEATURES]
    for c, model in zip(spec.CATEGORICAL_FEATURES, indexers):
        levels = list(model.labelsArray[0])
        parts += [F.when(F.col(c) == F.lit(lv or MD.BLANK_LEVEL), 1.0).otherwise(0.0) for lv in levels]
    missing = F.lit(False)
    for c in spec.NUMERIC_INPUTS:
        missing = missing | F.col(c).isNull()
    return rated.select("loan_account_no", F.when(~missing, F.array(*parts)).alias("features"))


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    book = read_loan_book(spark, data_dir)
    indexers = _fit_levels(FE.matured_rows(book))
    out = book
    for m in indexers:
        out = m.transform(out)
    cols = []
    for c, m in zip(spec.CATEGORICAL_FEATURES, indexers):
        n = len(m.labelsArray[0])
        idx = F.col(f"_idx_{c}")
        cols.append(F.when(idx >= n, 0).otherwise(idx).cast("int").alias(c))
    return out.select("loan_account_no", *cols)
