"""Boosted trees on binned features, learnt by all tasks together.

Each task holds its rows as small bin numbers, a byte per feature. Level by level the tasks sum the first and
second derivatives of the loss per node, feature and bin, and shuffle these sums to all tasks, which choose the same
best cuts from them; only finished trees travel to the driver. Derivatives are whole numbers, so the sums, and with
them the model, don't depend on how rows are spread over tasks. A missing value goes to the side on which it lowers
the loss; a category splits off one level.

Several models can be learnt at once: a level of all of them takes one short stage, about as long as for one.
Training sets that fit one task are learnt there, without a stage per level, also when others are larger.
"""

from __future__ import annotations

import gc
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.operators.ordered import exact_quantiles

BINS = 64  # of a numeric feature
UNIT = float(1 << 20)  # derivatives are counted in millionths or so
SMOOTH, LEAST = 1.0, 1.0  # added to, and least, sum of second derivatives of a leaf
ROWS_PER_TASK, MOST_ROWS_PER_TASK = 50_000, 1_000_000
REBUILD = 30  # trees after which margins are summed afresh, so that a lost task has few steps to repeat
TREES_PER_JOB = 5
MOST_LISTENED_TO = 32  # tasks that tell all others their sums; those of more tasks are added up first
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass
class Binning:
    """Upper edges of each numeric feature's bins and the levels of each categorical one. Bin 0: missing or unseen."""

    edges: dict[str, list[float]]
    levels: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        return [*self.edges, *self.levels]

    @property
    def widths(self) -> list[int]:
        """How many bins each feature has."""
        return [len(e) + 2 for e in self.edges.values()] + [len(v) + 1 for v in self.levels.values()]

    def apply(self, rows: pd.DataFrame) -> np.ndarray:
        """Bin numbers, one line per feature."""
        out = np.zeros((len(self.names), len(rows)), np.uint8 if max(self.widths) <= 256 else np.uint32)
        for i, (name, edges) in enumerate(self.edges.items()):
            values = rows[name].to_numpy(np.float64, na_value=np.nan)
            out[i] = np.where(np.isnan(values), 0, 1 + np.searchsorted(edges, values))
        for i, (name, levels) in enumerate(self.levels.items(), len(self.edges)):
            out[i] = 1 + pd.Categorical(rows[name], categories=levels).codes.astype(np.int64)
        return out


@dataclass
class Trees:
    """Complete binary trees. Node k has the children 2k + 1 and 2k + 2; a feature of -1 sends all rows left.

    ``gain`` is what a split lowers the loss by, ``cover`` the second derivatives summed over a node's rows, leaves included.
    """

    binning: Binning
    depth: int
    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    cover: np.ndarray

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Log-odds of each row: the sum of its leaves."""
        total = np.zeros(bins.shape[1])
        for t in range(len(self.feature)):
            total += self.value[t][_leaf(bins, self.feature[t], self.cut[t], self.missing_left[t], len(self.binning.edges), self.depth)]
        return total

    def goes_left(self, tree: int, bins: np.ndarray) -> np.ndarray:
        """Per inner node of a tree, whether each row would go left there."""
        nodes = zip(self.feature[tree], self.cut[tree], self.missing_left[tree])
        return np.stack([_goes_left(bins, *node, len(self.binning.edges)) if node[0] >= 0 else np.ones(bins.shape[1], bool) for node in nodes])

    def slots(self) -> np.ndarray:
        """What each node asks about: a numeric feature, or one level of a category, numbered in the binning's order."""
        numeric = len(self.binning.edges)
        starts = np.concatenate([np.arange(numeric), numeric + np.cumsum([0, *map(len, self.binning.levels.values())])])
        return starts[self.feature] + np.where(self.feature >= numeric, self.cut - 1, 0)

    def to_json(self) -> str:
        arrays = ("feature", "cut", "missing_left", "value", "gain", "cover")
        return json.dumps({"binning": asdict(self.binning), "depth": self.depth, **{k: getattr(self, k).tolist() for k in arrays}})

    @classmethod
    def from_json(cls, text: str) -> Trees:
        given = json.loads(text)
        return cls(Binning(**given.pop("binning")), given.pop("depth"), **{k: np.array(v) for k, v in given.items()})


def _goes_left(bins: np.ndarray, feature: int, cut: int, missing_left: bool, numeric: int) -> np.ndarray:
    """Whether each row goes left at a node that asks about a feature."""
    own = bins[feature]
    if feature >= numeric:
        return own == int(cut)
    # One less than bin 0, that of missing values, is the highest number.
    return own <= int(cut) if missing_left else own - own.dtype.type(1) < int(cut)


def _leaf(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, missing_left: np.ndarray, numeric: int, levels: int) -> np.ndarray:
    """Position of each row's node among those ``levels`` below the root."""
    # Comparing all rows' small numbers at every node is faster than looking up each row's own node.
    node = np.zeros(bins.shape[1], np.min_scalar_type(2**levels))
    for level in range(levels):
        right = np.zeros(len(node), bool)
        for k in range(2**level):
            at = 2**level - 1 + k
            if feature[at] >= 0:
                right |= (node == k) & ~_goes_left(bins, feature[at], cut[at], missing_left[at], numeric)
        node = 2 * node + right
    return node


def fit_binnings(sets: Sequence[DataFrame], numeric: list[str], categorical: list[str], bins: int = BINS) -> list[Binning]:
    """Per training set, exact quantiles of each numeric feature and the levels of each category that occur in it."""
    rows = reduce(DataFrame.unionByName, [s.select(*numeric, *categorical, F.lit(i).alias("_set")) for i, s in enumerate(sets)])
    values = rows.select("_set", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric])).alias("x")).select("_set", "x.*")
    probs = [i / (bins - 2) for i in range(bins - 1)]
    edges: list[dict[str, set[float]]] = [{c: set() for c in numeric} for _ in sets]
    for r in exact_quantiles(values, ["_set", "feature"], "value", probs).collect():
        edges[r["_set"]][r["feature"]].add(r["quantile"])
    levels = [{c: [] for c in categorical} for _ in sets]
    for r in rows.groupBy("_set").agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categorical]).collect():
        levels[r["_set"]] = {c: list(r[c]) for c in categorical}
    return [Binning({c: sorted(e[c])[:-1] for c in numeric}, v) for e, v in zip(edges, levels)]


@dataclass
class Cuts:
    """The best split of each node on a level, and the derivatives' sums on its two sides."""

    gain: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _best_cuts(sums: np.ndarray, feature: int, ordered: bool) -> Cuts:
    """One feature's best cuts from ``sums[node, bin, (first, second)]``; a gain of 0 means none."""

    def score(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / (part[..., 1] + SMOOTH)

    whole = sums.sum(axis=1)[:, None, None]
    known = sums[:, 1:, None]
    # Last but one axis: missing values go right, or left. Those of a category always go with the other levels.
    left = np.concatenate([np.cumsum(known, axis=1), np.cumsum(known, axis=1) + sums[:, :1, None]], axis=2) if ordered else known
    right = whole - left
    gain = score(left) + score(right) - score(whole)
    gain[(left[..., 1] < LEAST) | (right[..., 1] < LEAST)] = 0
    nodes, sides = np.arange(len(sums)), gain.shape[2]
    best = gain.reshape(len(sums), -1).argmax(axis=1)
    at = (nodes, best // sides, best % sides)
    return Cuts(gain[at], np.full(len(sums), feature), at[1] + 1, at[2] == 1, left[at], right[at])


def _choose(found: Sequence[Cuts]) -> Cuts:
    """The best feature of each node (the first of equals), or -1 with all rows on the left."""
    stacked = {k: np.stack([getattr(c, k) for c in found]) for k in Cuts.__annotations__}
    best = stacked["gain"].argmax(axis=0)
    one = Cuts(**{k: v[best, np.arange(len(best))] for k, v in stacked.items()})
    none = one.gain <= 1e-9
    one.feature[none], one.gain[none], one.missing_left[none] = -1, 0, False
    one.left[none], one.right[none] = (one.left + one.right)[none], 0
    return one


class _Growing:
    """The trees of one model while they grow."""

    def __init__(self, params: dict):
        self.depth, trees = params["max_depth"], params["n_trees"]
        inner = 2**self.depth - 1
        self.rate = params["learning_rate"]
        self.tables = {
            "feature": np.full((trees, inner), -1), "cut": np.zeros((trees, inner), np.int64), "missing_left": np.zeros((trees, inner), bool),
            "value": np.zeros((trees, inner + 1)), "gain": np.zeros((trees, inner)), "cover": np.zeros((trees, 2 * inner + 1)),
        }

    def splits(self, t: int) -> tuple[np.ndarray, ...]:
        return tuple(self.tables[k][t] for k in ("feature", "cut", "missing_left"))

    def add(self, t: int, level: int, cuts: Cuts) -> None:
        here = slice(2**level - 1, 2 ** (level + 1) - 1)
        for k in ("feature", "cut", "missing_left", "gain"):
            self.tables[k][t, here] = getattr(cuts, k)
        sides = np.stack([cuts.left, cuts.right], axis=1).reshape(-1, 2)
        if level == 0:
            self.tables["cover"][t, 0] = sides[:, 1].sum()
        self.tables["cover"][t, here.stop : here.stop + len(sides)] = sides[:, 1]
        if level == self.depth - 1:
            self.tables["value"][t] = -self.rate * sides[:, 0] / (sides[:, 1] + SMOOTH)


def _draws(params: dict, seed: int, features: int) -> Iterator[tuple[int, np.ndarray, np.uint64]]:
    """Per tree its number, the features it may use and what decides on its rows."""
    draw = np.random.default_rng(seed)
    for t in range(params["n_trees"]):
        used = draw.permutation(features)[: max(1, round(params["feature_fraction"] * features))]
        yield t, np.sort(used), np.uint64(draw.integers(1 << 63))


def _derivatives(margin: np.ndarray, labels: np.ndarray, keys: np.ndarray, weight: float, salt: np.uint64, subsample: float) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of each row's loss; 0 for rows that this tree leaves out."""
    mixed = keys ^ salt
    for factor in _MIX:
        mixed = (mixed ^ mixed >> np.uint64(31)) * factor
    weights = np.where(labels == 1, weight, 1.0) * ((mixed >> np.uint64(11)) / float(1 << 53) < subsample)
    p = 1 / (1 + np.exp(-margin))
    return np.rint(weights * (p - labels) * UNIT), np.rint(weights * p * (1 - p) * UNIT)


def _level_sums(bins: np.ndarray, node: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray], nodes: int, used: np.ndarray, widths: Sequence[int]) -> np.ndarray:
    """``_sums`` of all features that a tree may use, one after the other."""
    return np.concatenate([_sums(bins[f], node, derivatives, nodes, widths[f]).reshape(-1) for f in used])


def _level_cuts(sums: np.ndarray, nodes: int, used: np.ndarray, widths: Sequence[int], numeric: int) -> Cuts:
    """The best cut of each node from its ``_level_sums``."""
    parts = np.split(sums / UNIT, np.cumsum([2 * nodes * widths[f] for f in used])[:-1])
    return _choose([_best_cuts(part.reshape(nodes, widths[f], 2), f, f < numeric) for f, part in zip(used, parts)])


def _sums(own: np.ndarray, node: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray], nodes: int, width: int) -> np.ndarray:
    """Derivatives summed per node and bin of one feature."""
    place = (node.astype(np.min_scalar_type(nodes * width)) * width + own).astype(np.intp)
    return np.stack([np.bincount(place, d, nodes * width) for d in derivatives], axis=1).reshape(nodes, width, 2)


def _grow(bins: np.ndarray, labels: np.ndarray, keys: np.ndarray, weight: float, params: dict, seed: int, numeric: int, exchange: Callable[[np.ndarray], np.ndarray]) -> dict[str, np.ndarray]:
    """All trees from rows at hand; ``exchange`` may add the sums of rows held elsewhere."""
    growing, margin = _Growing(params), np.zeros(len(labels))
    widths = bins.max(axis=1, initial=0).astype(np.int64) + 2
    for t, used, salt in _draws(params, seed, len(bins)):
        derivatives = _derivatives(margin, labels, keys, weight, salt, params["subsample"])
        for level in range(growing.depth):
            node = _leaf(bins, *growing.splits(t), numeric, level)
            growing.add(t, level, _choose([_best_cuts(exchange(_sums(bins[f], node, derivatives, 2**level, widths[f])) / UNIT, f, f < numeric) for f in used]))
        margin += growing.tables["value"][t][_leaf(bins, *growing.splits(t), numeric, growing.depth)]
    return growing.tables


@dataclass
class _Share:
    """The rows of one training set that one task holds, and their log-odds by the trees so far."""

    set: int
    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    margin: np.ndarray


def _shares(sets: Sequence[DataFrame], label: str, binnings: list[Binning], tasks: int | None):
    """All training sets as binned rows, dealt to ``tasks`` tasks, or one set to a task."""
    numeric, categorical = list(binnings[0].edges), list(binnings[0].levels)
    columns = [F.col(c).cast("double").alias(c) for c in numeric]
    rows = reduce(DataFrame.unionByName, [
        s.select(*columns, *categorical, F.col(label).cast("double").alias("_label"), F.xxhash64(*s.columns).alias("_key"), F.lit(i).alias("_set")) for i, s in enumerate(sets)
    ])
    dealt = rows.repartitionByRange(len(sets), "_set") if tasks is None else rows.repartition(tasks)

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, own in batch.groupby("_set"):
                arrays = binnings[i].apply(own), own["_label"].to_numpy(np.uint8), own["_key"].to_numpy(np.int64)
                yield pd.DataFrame([(i, *[a.tobytes() for a in arrays])], columns=["set", "bins", "labels", "keys"])

    def gathered(parts) -> Iterator[_Share]:
        found: dict[int, list] = {}
        for p in parts:
            labels = np.frombuffer(p["labels"], np.uint8)
            kind = np.uint8 if max(binnings[p["set"]].widths) <= 256 else np.uint32
            found.setdefault(p["set"], []).append((np.frombuffer(p["bins"], kind).reshape(-1, len(labels)), labels, np.frombuffer(p["keys"], np.uint64)))
        for i, batches in found.items():
            bins, labels, keys = (np.concatenate(arrays, axis=-1) for arrays in zip(*batches))
            yield _Share(i, bins, labels, keys, np.zeros(len(labels)))

    return dealt.mapInPandas(binned, "set int, bins binary, labels binary, keys binary").rdd.mapPartitions(gathered)


@cache
def _spare_collector() -> None:
    # A Python worker collects garbage after each task. Over imported libraries alone that takes longer than a short task.
    # Once a process is enough; even asking how much is spared already takes milliseconds.
    gc.freeze()


def _grow_alone(sets: Sequence[DataFrame], binnings: list[Binning], weights: Sequence[float], label: str, params: dict, seed: int) -> list[dict[str, np.ndarray]]:
    """The trees of training sets that fit one task each."""
    numeric = len(binnings[0].edges)

    def grow(s: _Share) -> tuple[int, dict[str, np.ndarray]]:
        return s.set, _grow(s.bins, s.labels, s.keys, weights[s.set], params, seed, numeric, lambda own: own)

    grown = dict(_shares(sets, label, binnings, None).map(grow).collect())
    return [grown[i] for i in range(len(sets))]


def _place(task: int) -> int:
    return task


def _grow_together(base, binnings: list[Binning], weights: Sequence[float], params: dict, seed: int, tasks: int) -> list[dict[str, np.ndarray]]:
    """The trees of all training sets from rows spread over tasks: one job for several trees, with a shuffle per level.

    In a level's stage each task hears the sums that all tasks took on the level before, chooses the same cuts from
    them as the others, and sums the derivatives of its own rows below these cuts.
    """
    models = [_Growing(params) for _ in binnings]
    numeric, depth, subsample = len(binnings[0].edges), params["max_depth"], params["subsample"]
    widths = [b.widths for b in binnings]
    drawn = list(_draws(params, seed, len(binnings[0].names)))

    def dealt(shares):
        return shares.mapPartitionsWithIndex(lambda task, own: ((task, share) for share in own)).partitionBy(tasks, _place).persist(StorageLevel.MEMORY_AND_DISK)

    def advanced(source, trees: range):
        grown = [[(m.splits(t), m.tables["value"][t]) for t in trees] for m in models]

        def add(own: tuple[int, _Share]) -> _Share:
            share = own[1]
            for splits, value in grown[share.set]:
                share.margin = share.margin + value[_leaf(share.bins, *splits, numeric, depth)]
            return share

        return dealt(source.map(add))

    def grown_by(heard: tuple[np.ndarray, _Growing], i: int, step: int, trees: Sequence[tuple]) -> _Growing:
        """The trees with the level that these sums of all rows decide."""
        (sums, growing), (t, level) = heard, divmod(step, depth)
        growing.add(t, level, _level_cuts(sums, 2**level, trees[t][1], widths[i], numeric))
        return growing

    def add_up(one: tuple[np.ndarray, _Growing], other: tuple[np.ndarray, _Growing]) -> tuple[np.ndarray, _Growing]:
        return one[0] + other[0], one[1]

    def level_sums(source, step: int, trees: Sequence[tuple]):
        """Per share its set, its sums on this level and the trees so far."""
        t, level = divmod(step, depth)
        _, used, salt = trees[t]

        def sums(parts) -> Iterator[tuple[int, tuple[np.ndarray, _Growing]]]:
            _spare_collector()
            shares, heard = [], {}
            for _, part in parts:
                if isinstance(part, _Share):
                    shares.append(part)
                else:
                    i, told = part
                    heard[i] = add_up(heard[i], told) if i in heard else told
            growing = {i: grown_by(told, i, step - 1, trees) for i, told in heard.items()}
            for share in shares:
                own, margin = growing.get(share.set) or _Growing(params | {"n_trees": len(trees)}), share.margin
                for before in range(t):
                    margin = margin + own.tables["value"][before][_leaf(share.bins, *own.splits(before), numeric, depth)]
                derivatives = _derivatives(margin, share.labels, share.keys, weights[share.set], salt, subsample)
                node = _leaf(share.bins, *own.splits(t), numeric, level)
                yield share.set, (_level_sums(share.bins, node, derivatives, 2**level, used, widths[share.set]), own)

        return source.mapPartitions(sums)

    def told_to_all(sums):
        if tasks > MOST_LISTENED_TO:
            sums = sums.reduceByKey(add_up, min(tasks, len(models)))
        return sums.flatMap(lambda own: [(task, own) for task in range(tasks)]).partitionBy(tasks, _place)

    base, shares = dealt(base), None
    together = min(TREES_PER_JOB, REBUILD)
    for start in range(0, params["n_trees"], together):
        trees, before = drawn[start : start + together], shares
        shares = advanced(base, range(start)) if start % REBUILD == 0 else advanced(before, range(start - together, start))
        steps = len(trees) * depth
        sums = level_sums(shares, 0, trees)
        for step in range(1, steps):
            sums = level_sums(shares.union(told_to_all(sums)), step, trees)
        job = sums.reduceByKey(add_up, min(tasks, len(models))).map(lambda own: (own[0], grown_by(own[1], own[0], steps - 1, trees).tables))
        for i, tables in job.collect():
            for name, values in tables.items():
                models[i].tables[name][start : start + len(trees)] = values
        job._jrdd.rdd().cleanShuffleDependencies(False)  # many shuffles would stay on disk until the driver collects garbage
        if before is not None:
            before.unpersist()
    shares.unpersist()
    base.unpersist()
    return [m.tables for m in models]


def fit_all(sets: Sequence[DataFrame], label: str, numeric: list[str], categorical: list[str], params: dict, weights: Sequence[float], seed: int = 42, tasks: int | None = None) -> list[Trees]:
    """One model per training set, learnt from all its rows with a non-null label; missing features are allowed.

    Every set needs a row. ``weights`` count for each positive row of a set. The same rows and seed give the same trees.
    A task holds at most a million rows, about 120 bytes each with copies, unless ``tasks`` says how many tasks there are.
    """
    sets = [s.where(F.col(label).isNotNull()) for s in sets]
    binnings = fit_binnings(sets, numeric, categorical)
    small = range(len(sets)) if tasks == 1 else []
    if tasks is None:
        sizes = [s.count() for s in sets]
        small = [i for i, size in enumerate(sizes) if size <= ROWS_PER_TASK]
        rest = sum(sizes) - sum(sizes[i] for i in small)
        tasks = max(2, min(sets[0].sparkSession.sparkContext.defaultParallelism, -(-rest // ROWS_PER_TASK)), -(-rest // MOST_ROWS_PER_TASK))
    large = [i for i in range(len(sets)) if i not in small]
    tables: dict[int, dict[str, np.ndarray]] = {}
    for group in (small, large):
        own = [[given[i] for i in group] for given in (sets, binnings, weights)]
        if group:
            tables |= zip(group, _grow_alone(*own, label, params, seed) if group is small else _grow_together(_shares(own[0], label, own[1], tasks), *own[1:], params, seed, tasks))
    return [Trees(b, params["max_depth"], **tables[i]) for i, b in enumerate(binnings)]


def fit_trees(rows: DataFrame, label: str, numeric: list[str], categorical: list[str], params: dict, weight: float, seed: int = 42, tasks: int | None = None) -> Trees:
    """``fit_all`` for a single training set."""
    return fit_all([rows], label, numeric, categorical, params, [weight], seed, tasks)[0]


def predict(trees: Trees, rows: DataFrame, name: str = "default_probability") -> DataFrame:
    """Add the probability of each row; no shuffle."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)
    numeric, categorical = list(trees.binning.edges), list(trees.binning.levels)

    @F.pandas_udf("double")
    def probability(features: pd.DataFrame) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-shared.value.margins(shared.value.binning.apply(features)))))

    return rows.withColumn(name, probability(F.struct(*[F.col(c).cast("double").alias(c) for c in numeric], *categorical)))
