"""Exact path-dependent tree SHAP values for a boosted-tree bundle, computed on executors.

For one tree, the path-dependent conditional expectation given a feature set ``S`` is a sum over
leaves: ``f_x(S) = sum_l v_l * prod_{u in U_l} (a_u(x) if u in S else c_u)``, where ``U_l`` are the
features split on along the leaf's path, ``a_u`` is 1 when ``x`` follows every split on ``u`` along
that path, and ``c_u`` is the product of the cover ratios of those splits (Lundberg et al., 2020).
Shapley values of that set function are linear in the leaves, and for one leaf only the ``a_u`` of
its path matter: at most ``2 ** depth`` patterns. Their values are computed once per leaf, and a row
looks up its own. A level of a category counts as a feature of its own; its values are added up per
category. Each row's values sum to its log-odds margin minus the base value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.operators.boosting import Trees
from lendwatch.operators.model import Bundle, fill_ratio


@dataclass
class Leaf:
    """The splits on a leaf's path as (node, left, slot's position), and per pattern the value of each slot's feature."""

    path: list[tuple[int, bool, int]]
    features: list[int]
    values: np.ndarray


def _pattern_values(leaf_values: np.ndarray, covers: np.ndarray) -> np.ndarray:
    """Shapley values of leaves with equally many slots: per leaf a line per slot, for each pattern of slots that a row follows (bit j: slot j)."""
    leaves, m = covers.shape
    follows = (np.arange(2**m)[None] >> np.arange(m)[:, None] & 1).astype(float)
    weights = np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)])
    out = np.zeros((leaves, m, 2**m))
    for i in range(m):
        # Coefficient k: the sum over all sets of k other slots.
        sums = np.ones((leaves, 1, 2**m))
        for j in range(m):
            if j != i:
                sums = np.pad(sums * covers[:, j, None, None], ((0, 0), (0, 1), (0, 0))) + np.pad(sums * follows[j], ((0, 0), (1, 0), (0, 0)))
        out[:, i] = leaf_values[:, None] * (follows[i] - covers[:, i, None]) * (weights @ sums)
    return out


def leaf_tables(trees: Trees) -> tuple[list[list[Leaf]], float]:
    """Per tree its leaves that rows can reach, and the expected margin."""
    tables, base, slots = [], 0.0, trees.slots()
    # Leaves by their number of slots, with value and covers; their patterns are worked out together.
    alike: dict[int, list[tuple[Leaf, float, np.ndarray]]] = {}
    for t, feature in enumerate(trees.feature):
        leaves: list[Leaf] = []
        open_nodes: list[tuple[int, list, dict[int, tuple[int, float]]]] = [(0, [], {})]
        while open_nodes:
            node, path, seen = open_nodes.pop()
            if node >= len(feature):
                value, covers = trees.value[t, node - len(feature)], np.array([c for _, c in seen.values()])
                base += value * covers.prod()
                if seen:
                    leaves.append(Leaf(path, [f for f, _ in seen.values()], np.empty(0)))
                    alike.setdefault(len(seen), []).append((leaves[-1], value, covers))
            elif feature[node] < 0:
                open_nodes.append((2 * node + 1, path, seen))
            else:
                slot = int(slots[t, node])
                place = list(seen).index(slot) if slot in seen else len(seen)
                for child, left in ((2 * node + 1, True), (2 * node + 2, False)):
                    ratio = seen.get(slot, (0, 1.0))[1] * trees.cover[t, child] / trees.cover[t, node]
                    open_nodes.append((child, [*path, (node, left, place)], seen | {slot: (int(feature[node]), ratio)}))
        tables.append(leaves)
    for found in alike.values():
        own, leaf_values, covers = zip(*found)
        for leaf, values in zip(own, _pattern_values(np.array(leaf_values), np.stack(covers))):
            leaf.values = values
    return tables, float(base)


def shap_batch(bins: np.ndarray, trees: Trees, tables: list[list[Leaf]]) -> np.ndarray:
    """Tree SHAP values in log-odds units, a line per feature, of binned rows."""
    phi = np.zeros(bins.shape)
    for t, leaves in enumerate(tables):
        lefts = trees.goes_left(t, bins)
        for leaf in leaves:
            follows: dict[int, np.ndarray] = {}
            for node, left, place in leaf.path:
                own = lefts[node] if left else ~lefts[node]
                follows[place] = follows[place] & own if place in follows else own
            pattern = np.zeros(bins.shape[1], np.int64)
            for place, own in follows.items():
                pattern |= own.astype(np.int64) << place
            for feature, values in zip(leaf.features, leaf.values):
                phi[feature] += values.take(pattern)
    return phi


def shapley_contributions(spark: SparkSession, bundle: Bundle, rows: DataFrame, key: str = "loan_account_no") -> DataFrame:
    """One row per input row and model feature: contribution and base value (log-odds units)."""
    if not isinstance(bundle.model, Trees):
        raise ValueError("tree SHAP here is defined for the boosted-tree model")
    names = bundle.model.binning.names
    shared = spark.sparkContext.broadcast((bundle.model, *leaf_tables(bundle.model)))
    numeric, categorical = bundle.manifest.numeric_features, bundle.manifest.categorical_features
    inputs = fill_ratio(rows, bundle.manifest.ratio_median).select(F.col(key).alias("_key"), *[F.col(c).cast("double").alias(c) for c in numeric], *categorical)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, tables, base = shared.value
        for batch in batches:
            phi = shap_batch(trees.binning.apply(batch), trees, tables)
            yield pd.DataFrame(
                {
                    key: np.repeat(batch["_key"].to_numpy(), len(names)),
                    "feature": np.tile(np.array(names, dtype=object), len(batch)),
                    "contribution": phi.T.reshape(-1),
                    "base_value": np.full(phi.size, base),
                }
            )

    return inputs.mapInPandas(run, f"{key} string, feature string, contribution double, base_value double")
