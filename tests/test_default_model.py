"""The stored default model: its scores, explanations and importances. The hand-made tree is made up."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.operators import boosting as B
from lendwatch.operators import explain as X
from lendwatch.operators import model as MD
from lendwatch.plans import models
from lendwatch.sources import read_loan_book

PARAMS = {"n_trees": 3, "max_depth": 3, "learning_rate": 0.3, "subsample": 0.9, "feature_fraction": 0.9}


def test_bundle_explains_its_scores_and_reloads(spark, sf001, tmp_path):
    book = read_loan_book(spark, sf001)
    bundle = MD.fit_bundle(book.where("TARGET is not null"), "boosted_trees", PARAMS, 1, "v")
    MD.save_bundle(spark, bundle, str(tmp_path))
    loans = book.dropDuplicates(["loan_account_no"]).limit(200).persist()
    scored, again = ({r[0]: r[1] for r in MD.score(b, loans, False).select("loan_account_no", "default_probability").collect()} for b in (bundle, MD.load_bundle(spark, str(tmp_path))))
    assert scored == again
    sums = X.shapley_contributions(spark, bundle, loans).groupBy("loan_account_no").agg(F.sum("contribution") + F.first("base_value"), F.count("*")).collect()
    assert len(sums) == 200 and {r[2] for r in sums} == {len(spec.MODEL_FEATURES)}
    assert [r[1] for r in sums] == pytest.approx([np.log(scored[r[0]] / (1 - scored[r[0]])) for r in sums], abs=1e-9)
    importances = dict(MD.feature_importances(bundle))
    assert min(importances.values()) >= 0 and sum(importances.values()) == pytest.approx(1)


def test_contributions_equal_the_definition():
    """Against all orders of features, on one tree whose path asks twice about one feature."""
    binning = B.Binning({"a": [1.0, 2.0], "b": [1.0]}, {})
    trees = B.Trees(binning, 2, np.array([[0, 0, 1]]), np.array([[2, 1, 1]]), np.zeros((1, 3), bool), np.array([[1.0, 3.0, -2.0, 5.0]]), np.ones((1, 3)), np.array([[10.0, 6, 4, 2, 4, 1, 3]]))
    tables, base = X.leaf_tables(trees)
    assert base == pytest.approx(0.2 * 1 + 0.4 * 3 - 0.1 * 2 + 0.3 * 5)
    # Row a in bin 1, b in bin 2: f(a) = 1, f(b) = .2 + 1.2 + .4 * 5, f(a, b) = 1.
    got = X.shap_batch(np.array([[1], [2]], np.uint8), trees, tables)[:, 0]
    f_a, f_b = 1.0, 0.2 + 1.2 + 0.4 * 5
    assert got == pytest.approx([((f_a - base) + (1 - f_b)) / 2, ((f_b - base) + (1 - f_a)) / 2])


def test_forest_rows_are_spread_over_tasks(spark, sf001, monkeypatch):
    """More rows take more tasks, so that no task holds more than its share."""
    dealt, build = [], MD.build_pipeline

    def watched(*args):
        pipeline = build(*args)
        fit = pipeline.fit
        pipeline.fit = lambda rows: dealt.extend(rows.rdd.glom().map(len).collect()) or fit(rows)
        return pipeline

    monkeypatch.setattr(MD, "build_pipeline", watched)
    monkeypatch.setattr(MD, "FOREST_ROWS_PER_TASK", 100)
    loans = read_loan_book(spark, sf001).where("TARGET is not null").coalesce(1)
    MD.fit_bundle(loans, "random_forest", {"n_trees": 2, "max_depth": 2, "min_rows_per_leaf": 10}, 1, "v")
    assert sum(dealt) == loans.count() and max(dealt) <= 110


def test_metrics_read_the_stored_holdout_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "BOOST", replace(models.BOOST, n_trees=2, max_depth=2))
    plans, measure = [], models.holdout_metrics
    monkeypatch.setattr(models, "holdout_metrics", lambda rows, threshold: plans.append(rows._jdf.queryExecution().toString()) or measure(rows, threshold))
    bundle, path = models.trained_bundle(spark, sf001)
    # Each of the several passes over these rows would otherwise run all trees.
    assert len(plans) == 1 and "EvalPython" not in plans[0]
    assert bundle.manifest.metrics["holdout_rows"] == spark.read.parquet(f"{path}/holdout").count() > 0


def test_leaves_are_explained_together(monkeypatch):
    rng, calls, values_of = np.random.default_rng(1), [], X._pattern_values
    monkeypatch.setattr(X, "_pattern_values", lambda values, covers: calls.append(covers.shape) or values_of(values, covers))
    trees, inner = 20, 7
    cover = np.ones((trees, 15))
    cover[:, inner:] = rng.integers(1, 9, (trees, 8))
    for node in range(inner - 1, -1, -1):
        cover[:, node] = cover[:, 2 * node + 1] + cover[:, 2 * node + 2]
    binning = B.Binning({"x": [1.0, 2.0], "y": [1.0, 2.0], "z": [1.0]}, {})
    shape = (trees, inner)
    model = B.Trees(binning, 3, rng.integers(0, 3, shape), rng.integers(1, 3, shape), np.zeros(shape, bool), rng.random((trees, 8)), np.zeros(shape), cover)
    tables, base = X.leaf_tables(model)
    # One call for each number of features on a path, not one for each of the 160 leaves.
    assert len(calls) <= 3
    bins = rng.integers(0, 3, (3, 50)).astype(np.uint8)
    assert np.allclose(X.shap_batch(bins, model, tables).sum(axis=0) + base, model.margins(bins))
