"""Boosted trees on binned features. All rows here are made up."""

import os

import numpy as np
import pytest

from lendwatch.operators import boosting as B
from lendwatch.plans.models import train_default_model_fast

PARAMS = {"n_trees": 20, "max_depth": 3, "learning_rate": 0.3, "subsample": 0.9, "feature_fraction": 0.9}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(2)
    out = []
    for k in range(1500):
        x, z, kind = float(rng.integers(0, 1000)), float(rng.random()), str(rng.choice(["a", "b", "c"]))
        x = None if rng.random() < 0.2 else x
        # Missing x is as risky as a high one, and so is kind b.
        risk = 0.1 + 0.5 * (x is None or x > 700) + 0.3 * (kind == "b")
        out.append((x, float("nan") if k % 50 == 0 else z, None if k % 40 == 0 else kind, int(rng.random() < risk)))
    return spark.createDataFrame([*out, *out[:5], (None, None, None, None)], "x double, z double, kind string, y int")


def test_learns_the_same_trees_for_any_partitioning(rows):
    few = PARAMS | {"n_trees": 2}
    one, three, eight = (B.fit_trees(rows.repartition(n), "y", ["x", "z"], ["kind"], few, 1.5, tasks=t) for n, t in ((1, 1), (7, 3), (2, 8)))
    assert one.to_json() == three.to_json() == eight.to_json()


def test_learns_from_missing_values_and_levels(rows):
    one = B.fit_trees(rows, "y", ["x", "z"], ["kind"], PARAMS, 1.5)
    scored = {(r["x"] is None, (r["x"] or 0) > 700, r["kind"]): r["default_probability"] for r in B.predict(one, rows.where("y is not null")).collect()}
    assert min(scored[True, False, "a"], scored[False, True, "a"]) > 0.5 > scored[False, False, "a"]
    assert scored[False, False, "b"] > scored[False, False, "c"]
    assert B.Trees.from_json(one.to_json()).to_json() == one.to_json()


def test_split_equals_a_search_over_all_cuts():
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(0, 9, 400), rng.integers(0, 4, 400)]).astype(np.uint8)
    labels = (rng.random(400) < np.where(bins[0] > 5, 0.8, 0.3)).astype(float)
    params = PARAMS | {"n_trees": 1, "max_depth": 1, "subsample": 1.0, "feature_fraction": 1.0}
    got = B._grow(bins, labels, np.arange(400, dtype=np.uint64), 1.0, params, 1, 1, lambda x: x)

    def gain(left):
        g, h = 0.5 - labels, np.full(400, 0.25)
        parts = [(g[m].sum(), h[m].sum()) for m in (left, ~left)]
        return sum(a * a / (b + 1) for a, b in parts) - g.sum() ** 2 / (h.sum() + 1) if min(b for _, b in parts) >= 1 else 0

    options = {(0, c, m): gain(np.where(bins[0] == 0, m, bins[0] <= c)) for c in range(1, 9) for m in (False, True)} | {(1, c, False): gain(bins[1] == c) for c in range(1, 4)}
    assert options[got["feature"][0, 0], got["cut"][0, 0], bool(got["missing_left"][0, 0])] == pytest.approx(max(options.values()))


def test_models_learnt_together_equal_those_learnt_alone(spark, monkeypatch):
    monkeypatch.setattr(B, "REBUILD", 2)
    few = PARAMS | {"n_trees": 3}
    rng = np.random.default_rng(3)
    data = [(float(rng.integers(0, 90)), f"level {rng.integers(0, 400)}", int(rng.random() < 0.4)) for _ in range(3000)]
    rows = spark.createDataFrame(data, "x double, kind string, y int")
    sets, weights = [rows, rows.where("x < 50")], [1.5, 2.0]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("together", "")
    together = B.fit_all(sets, "y", ["x"], ["kind"], few, weights, tasks=3)
    # Barrier mode waited a second for each of a tree's levels, in every model.
    assert len(jobs.getJobIdsForGroup("together")) < 3 * 3 + 15
    spark.sparkContext.setJobGroup("rest", "")
    alone = [B.fit_trees(s, "y", ["x"], ["kind"], few, w, tasks=1) for s, w in zip(sets, weights)]
    assert [t.to_json() for t in together] == [t.to_json() for t in alone]
    assert len(together[0].binning.levels["kind"]) == rows.select("kind").distinct().count() > 255


@pytest.mark.parametrize("listened_to", [1, 32])
def test_several_trees_take_one_job(spark, rows, monkeypatch, listened_to):
    monkeypatch.setattr(B, "MOST_LISTENED_TO", listened_to)
    monkeypatch.setattr(B, "REBUILD", 10)
    some = PARAMS | {"n_trees": 12}
    group = f"heard from {listened_to}"
    spark.sparkContext.setJobGroup(group, "")
    spread = B.fit_trees(rows, "y", ["x", "z"], ["kind"], some, 1.5, tasks=3)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("rest", "")
    # A job for each level would make 36 of them.
    assert jobs < 25
    assert spread.to_json() == B.fit_trees(rows, "y", ["x", "z"], ["kind"], some, 1.5, tasks=1).to_json()


def test_rows_are_routed_by_their_bins():
    # The first feature is numeric, the second a category; bin 0 is a missing value.
    bins = np.array([[0, 1, 2, 3, 3], [1, 2, 2, 1, 0]], np.uint8)
    for missing_left, places in ((True, [0, 1, 1, 2, 2]), (False, [2, 1, 1, 2, 2])):
        assert B._leaf(bins, np.array([0, 1, -1]), np.array([2, 1, 0]), np.array([missing_left, False, False]), 1, 2).tolist() == places


def test_small_sets_are_learnt_in_one_task_beside_large_ones(spark, monkeypatch):
    monkeypatch.setattr(B, "ROWS_PER_TASK", 500)
    dealt, shares = [], B._shares
    monkeypatch.setattr(B, "_shares", lambda sets, label, binnings, tasks: dealt.append((len(sets), tasks is None)) or shares(sets, label, binnings, tasks))
    few = PARAMS | {"n_trees": 2}
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(float(rng.integers(0, 90)), "a", int(rng.random() < 0.4)) for _ in range(1200)], "x double, kind string, y int")
    sets = [rows, rows.where("x < 20"), rows.where("x < 80"), rows.where("x < 10")]
    mixed = B.fit_all(sets, "y", ["x"], ["kind"], few, [1.0, 2.0, 3.0, 4.0])
    assert dealt == [(2, True), (2, False)]
    alone = [B.fit_trees(s, "y", ["x"], ["kind"], few, w, tasks=1) for s, w in zip(sets, (1.0, 2.0, 3.0, 4.0))]
    assert [t.to_json() for t in mixed] == [t.to_json() for t in alone]


def test_full_model_within_minutes(spark, data_root, tmp_path):
    """300 trees on the loan book: the counts add up and the scores tell defaults apart."""
    row = train_default_model_fast(spark, os.path.join(data_root, "sf0.01"), str(tmp_path)).first()
    counts = [row[c] for c in ("true_negative", "false_positive", "false_negative", "true_positive")]
    assert row["trees"] == 300 and sum(counts) == row["holdout_rows"] and row["auc_roc"] > 0.6
    assert row["accuracy"] == pytest.approx((counts[0] + counts[3]) / sum(counts))
    (stored,) = tmp_path.rglob("trees.json")
    assert B.Trees.from_json(stored.read_text()).depth == 5
