"""Default-risk models: encoding, training, bundles, scoring and importances.

A bundle is a model directory (boosted trees, or a ``PipelineModel`` with a random forest) plus a JSON
manifest (features, stored median ratio, threshold, seed, parameters, metrics). Scoring is one
shuffle-free plan shared by batch and streaming jobs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.functions import columns as C
from lendwatch.operators import boosting as B
from lendwatch.operators.features import exact_median, with_ratio
from lendwatch.session import exists, read_text, write_text

# Spark ML attribute names cannot be empty, so a blank category level is carried under this token.
BLANK_LEVEL = "\u2400"
# Stands for a missing number in the trees' inputs; far below every real value.
MISSING_NUMBER = -1.0e9
# A forest's training keeps numbers per row and tree, about 5 KB a row with 300 trees.
FOREST_ROWS_PER_TASK = 100_000
FEATURES_COL = "_features"
LABEL_COL = "_label"
WEIGHT_COL = "_weight"


@dataclass
class Manifest:
    model_version: str
    algorithm: str
    numeric_features: list[str]
    categorical_features: list[str]
    threshold: float
    seed: int
    ratio_median: float | None
    params: dict
    levels: dict[str, list[str]] = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)
    data_fingerprint: str = ""

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> Manifest:
        return Manifest(**json.loads(text))

    @property
    def encoded_names(self) -> list[str]:
        names = list(self.numeric_features)
        for c in self.categorical_features:
            names += [f"{c}_{lv}" for lv in self.levels.get(c, [])]
        return names


@dataclass
class Bundle:
    model: PipelineModel | B.Trees
    manifest: Manifest


def _encoders(categorical: list[str]) -> list:
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_idx_{c}", stringOrderType="alphabetAsc", handleInvalid="keep"))
    # Null and unseen values index to the extra slot, which dropLast removes: they encode as zeros.
    stages.append(OneHotEncoder(inputCols=[f"_idx_{c}" for c in categorical], outputCols=[f"_oh_{c}" for c in categorical], dropLast=True))
    return stages


def build_pipeline(algorithm: str, numeric: list[str], categorical: list[str], params: dict, seed: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(numeric) + [f"_oh_{c}" for c in categorical], outputCol=FEATURES_COL, handleInvalid="keep")
    if algorithm == "random_forest":
        clf = RandomForestClassifier(
            featuresCol=FEATURES_COL,
            labelCol=LABEL_COL,
            weightCol=WEIGHT_COL,
            numTrees=int(params["n_trees"]),
            maxDepth=int(params["max_depth"]),
            minInstancesPerNode=int(params["min_rows_per_leaf"]),
            seed=seed,
            cacheNodeIds=True,
            checkpointInterval=10,
        )
    else:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    return Pipeline(stages=_encoders(categorical) + [assembler, clf])


def fill_ratio(df: DataFrame, ratio_median: float | None) -> DataFrame:
    """Derive the ratio and fill its nulls with the stored training median."""
    out = with_ratio(df)
    return out if ratio_median is None else out.withColumn(spec.RATIO, F.coalesce(F.col(spec.RATIO), F.lit(float(ratio_median))))


def prepare_inputs(df: DataFrame, ratio_median: float | None) -> DataFrame:
    """``fill_ratio``, and blank categories under the token that Spark ML accepts."""
    out = fill_ratio(df, ratio_median)
    for c in spec.CATEGORICAL_FEATURES:
        if c in out.columns:
            out = out.withColumn(c, F.when(F.col(c) == "", F.lit(BLANK_LEVEL)).otherwise(F.col(c)))
    return out


def mark_missing(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Numeric inputs as doubles, missing ones as a value below all others that the trees can split on."""
    number = {c: F.col(c).cast("double") for c in numeric}
    return df.withColumns({c: F.when(n.isNull() | F.isnan(n), F.lit(MISSING_NUMBER)).otherwise(n) for c, n in number.items()})


def class_counts(train: DataFrame, label: str = "TARGET") -> tuple[int, int]:
    """How many rows are negative and positive."""
    counts = train.agg(F.count(F.when(F.col(label) == 0, 1)).alias("neg"), F.count(F.when(F.col(label) == 1, 1)).alias("pos")).first()
    return int(counts["neg"]), int(counts["pos"])


def class_weight_column(train: DataFrame, label: str = "TARGET") -> F.Column:
    """Balanced weights: n / (2 * class count)."""
    neg, pos = class_counts(train, label)
    n = neg + pos
    w_pos, w_neg = n / (2 * max(pos, 1)), n / (2 * max(neg, 1))
    return F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg))


def fit_boosted(
    trains: Sequence[DataFrame],
    params: dict,
    seed: int,
    versions: Sequence[str],
    threshold: float = spec.DECISION_THRESHOLD,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    label: str = "TARGET",
) -> list[Bundle]:
    """Boosted trees for each set of training rows, learnt together; that takes about as long as the largest set alone."""
    numeric, categorical = list(numeric or spec.NUMERIC_FEATURES), list(categorical or spec.CATEGORICAL_FEATURES)
    sets, medians, weights = [], [], []
    for train in trains:
        rated = with_ratio(train)
        medians.append(exact_median(rated, spec.RATIO).first()[0])
        sets.append(fill_ratio(rated, medians[-1]).filter(F.col(label).isNotNull()).select(label, *numeric, *categorical).persist())
        negatives, positives = class_counts(sets[-1], label)
        weights.append(negatives / max(positives, 1))
    models = B.fit_all(sets, label, numeric, categorical, params, weights, seed)
    for rows in sets:
        rows.unpersist()
    return [
        Bundle(model, Manifest(version, "boosted_trees", numeric, categorical, threshold, seed, median, dict(params), model.binning.levels))
        for model, version, median in zip(models, versions, medians)
    ]


def fit_bundle(
    train: DataFrame,
    algorithm: str,
    params: dict,
    seed: int,
    model_version: str,
    threshold: float = spec.DECISION_THRESHOLD,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    label: str = "TARGET",
) -> Bundle:
    """Fit encoders and classifier on training rows; the ratio median is taken from these rows only."""
    numeric = list(numeric or spec.NUMERIC_FEATURES)
    categorical = list(categorical or spec.CATEGORICAL_FEATURES)
    if algorithm == "boosted_trees":
        return fit_boosted([train], params, seed, [model_version], threshold, numeric, categorical, label)[0]
    rated = with_ratio(train)
    median_row = exact_median(rated, spec.RATIO).first()
    ratio_median = None if median_row is None else median_row[0]
    prepared = prepare_inputs(rated, ratio_median).filter(F.col(label).isNotNull())
    complete = mark_missing(prepared, numeric)
    fit_rows = complete.withColumn(LABEL_COL, F.col(label).cast("double")).withColumn(WEIGHT_COL, class_weight_column(complete, label))
    fit_rows = fit_rows.select(*numeric, *categorical, LABEL_COL, WEIGHT_COL)
    tasks = -(-sum(class_counts(train, label)) // FOREST_ROWS_PER_TASK)
    if tasks > 1:
        fit_rows = fit_rows.repartition(max(tasks, train.sparkSession.sparkContext.defaultParallelism))
    fit_rows.persist()
    model = build_pipeline(algorithm, numeric, categorical, params, seed).fit(fit_rows)
    fit_rows.unpersist()
    levels = {}
    for stage in model.stages:
        if hasattr(stage, "labelsArray") and stage.getOrDefault("inputCol") in categorical:
            levels[stage.getOrDefault("inputCol")] = ["" if lv == BLANK_LEVEL else lv for lv in stage.labelsArray[0]]
    manifest = Manifest(
        model_version=model_version,
        algorithm=algorithm,
        numeric_features=numeric,
        categorical_features=categorical,
        threshold=threshold,
        seed=seed,
        ratio_median=ratio_median,
        params=dict(params),
        levels=levels,
    )
    return Bundle(model, manifest)


def _input_missing(manifest: Manifest) -> F.Column:
    missing = F.lit(False)
    for c in manifest.numeric_features:
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
    return missing


def score(bundle: Bundle, df: DataFrame, null_when_input_missing: bool = True) -> DataFrame:
    """Add ``default_probability`` (probability of default) to each row; no shuffle."""
    m = bundle.manifest
    if isinstance(bundle.model, B.Trees):
        rows = fill_ratio(df, m.ratio_median)
        out = B.predict(bundle.model, rows.withColumns({c: F.col(c).cast("double") for c in m.numeric_features}))
        return out.withColumn("default_probability", F.when(~_input_missing(m), F.col("default_probability"))) if null_when_input_missing else out
    prepared = prepare_inputs(df, m.ratio_median)
    # The model reads encoded inputs; the row keeps its own values.
    given = {c: F.col(c).cast("double") for c in m.numeric_features}
    given |= {c: F.when(F.col(c) == BLANK_LEVEL, F.lit("")).otherwise(F.col(c)) for c in m.categorical_features}
    prepared = prepared.withColumn("_given", F.struct(*[v.alias(c) for c, v in given.items()]))
    out = bundle.model.transform(mark_missing(prepared, list(m.numeric_features)))
    out = out.withColumns({c: F.col(f"_given.{c}") for c in given}).drop("_given")
    p = vector_to_array(F.col("probability"))[1]
    if null_when_input_missing:
        p = F.when(~_input_missing(m), p)
    drop = [c for c in out.columns if c.startswith("_idx_") or c.startswith("_oh_")] + ["rawPrediction", "probability", "prediction"]
    return out.withColumn("default_probability", p).drop(*drop)


def classifier(bundle: Bundle):
    return bundle.model.stages[-1]


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    if isinstance(bundle.model, B.Trees):
        write_text(spark, f"{path}/model/trees.json", bundle.model.to_json())
    else:
        bundle.model.write().overwrite().save(f"{path}/model")
    write_text(spark, f"{path}/manifest.json", bundle.manifest.to_json())


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    manifest = Manifest.from_json(read_text(spark, f"{path}/manifest.json"))
    if manifest.algorithm == "boosted_trees":
        return Bundle(B.Trees.from_json(read_text(spark, f"{path}/model/trees.json")), manifest)
    return Bundle(PipelineModel.load(f"{path}/model"), manifest)


def bundle_exists(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/manifest.json") and exists(spark, f"{path}/model")


def feature_importances(bundle: Bundle) -> list[tuple[str, float]]:
    """Normalised split importances under encoded names (numerics, then '<column>_<level>' slots)."""
    names = bundle.manifest.encoded_names
    if isinstance(bundle.model, B.Trees):
        trees = bundle.model
        total = np.bincount(trees.slots()[trees.feature >= 0], trees.gain[trees.feature >= 0], len(names))
        imp = total / (total.sum() or 1.0)
    else:
        imp = classifier(bundle).featureImportances.toArray()
    return list(zip(names, [float(v) for v in imp]))
