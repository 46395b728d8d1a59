"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each row against it.

Rows are leaves. The leaves of a group (such as a source), in order of their key, are hashed together in
runs of three, level by level, up to the group's own root; the groups' roots are joined the same way. The
levels are stored as runs, which link every node with its parent and its siblings. To check received
rows, a recursive query climbs from every leaf: each step finds the node's siblings and folds the received
hash with them. Whatever was changed on the way shows at the top, as the folded hash is not the root.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.llm.common import looked_up, numbered, settings, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
NO_LIMIT = {"spark.sql.cteRecursionRowLimit": "-1"}

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT place, 0 AS step, doc_id, leaf, cast(NULL AS binary) AS subroot, siblings, folded, up_level, up_first FROM {leaves}
    UNION ALL
    SELECT c.place, c.step + 1, cast(NULL AS bigint), cast(NULL AS binary), n.subroot, n.before || n.after,
           unhex(sha2(lower(hex(n.before) || hex(c.folded) || hex(n.after)), 256)), n.up_level, n.up_first
    FROM climb c JOIN {nodes} n ON n.level = c.up_level AND n.first = c.up_first
)
SELECT * FROM climb
"""


class Manifest(NamedTuple):
    """The stored tree.

    ``leaves``: place, doc_id, leaf, received, and for the first step siblings, folded, up_level, up_first.
    ``nodes``: level, first, before, after, subroot, up_level, up_first of every other node that has a parent.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str


def row_hash(fields: dict[str, str]) -> Column:
    """SHA-256 over the fields in order, each as its byte length, a colon and its value; ``-`` for null."""
    parts = []
    for column in fields.values():
        value = F.col(f"`{column}`").cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _joined(hashes: Column) -> Column:
    """The hashes of an array as one text of hexadecimal digits."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), "")


def _runs(nodes: DataFrame, step: int) -> DataFrame:
    """One row per run of siblings with their parent. nodes: tree, size, at, level, first, hash, and the leaves' columns."""
    member = F.struct("at", "level", "first", "hash", "doc_id", "received")
    runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / RUN).alias("up_at")).agg(F.array_sort(F.collect_list(member)).alias("run"), F.max("size").alias("size"))
    parent = F.unhex(F.sha2(_joined(F.col("run.hash")), 256))
    return written(runs.select("tree", "up_at", F.ceil(F.col("size") / RUN).alias("up_size"), "run", F.lit(step).alias("up_level"), F.col("run")[0]["first"].alias("up_first"), parent.alias("up_hash")), "manifest-runs")


def _parents(runs: DataFrame) -> DataFrame:
    empty = [F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("received")]
    return runs.select("tree", F.col("up_size").alias("size"), F.col("up_at").alias("at"), F.col("up_level").alias("level"), F.col("up_first").alias("first"), F.col("up_hash").alias("hash"), *empty)


def _children(runs: DataFrame) -> DataFrame:
    """Each member of a run with its siblings' hashes before and after it."""
    rows = runs.select("run", "up_level", "up_first", F.posexplode("run").alias("k", "x"))
    before, after = F.slice(F.col("run.hash"), F.lit(1), F.col("k")), F.slice(F.col("run.hash"), F.col("k") + 2, F.lit(RUN))
    return rows.select("x.*", F.unhex(_joined(before)).alias("before"), F.unhex(_joined(after)).alias("after"), "up_level", "up_first")


def _grow(nodes: DataFrame, step: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Join the nodes of every tree until one is left: (levels, what is left of each tree, last step)."""
    levels, left = [], [nodes.where("size = 1")]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        step += 1
        levels.append(_runs(nodes, step))
        nodes = _parents(levels[-1])
        left.append(nodes.where("size = 1"))
        size = -(-size // RUN)
    return levels, reduce(DataFrame.unionByName, left), step


def build_manifest(rows: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source", key: str = "doc_id", received: dict[str, str] | None = None) -> Manifest:
    """Hash all rows into one tree.

    ``received`` names, for fields that may have changed since, the column with the value to be checked.
    """
    received = {f: (received or {}).get(f, f) for f in fields}
    leaves = rows.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{group}`").cast("string").alias("group"), row_hash({f: f for f in fields}).alias("hash"), row_hash(received).alias("received"))
    leaves = written(numbered(leaves, ["group", "doc_id", "hash"], "manifest-leaves"), "manifest-places")
    groups = written(leaves.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size"), F.count("*").alias("rows")), "manifest-groups")
    leaves = looked_up(leaves, groups, "group", "rows", leaves.count())
    leaves = leaves.select("tree", "size", (F.col("place") - F.col("tree")).alias("at"), F.lit(0).alias("level"), F.col("place").alias("first"), "hash", "doc_id", "received")
    levels, subroots, step = _grow(leaves, 0)
    # The groups' roots follow their groups' order, which is that of their first leaves.
    subroots = written(numbered(subroots.drop("tree", "size", "at"), ["first"], "manifest-subroots"), "manifest-tops")
    subroots = subroots.select(F.lit(-1).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), F.col("place").alias("at"), "level", "first", "hash", "doc_id", "received")
    top_levels, top, _ = _grow(subroots, step)
    root = top.select(F.lower(F.hex("hash"))).first()

    none = F.lit(None).cast("binary").alias("subroot")
    nodes = [_children(level).withColumn("subroot", none) for level in levels[1:]]
    nodes += [_children(level).withColumn("subroot", F.col("hash") if k == 0 else none) for k, level in enumerate(top_levels)]
    nodes = [n.select("level", "first", "before", "after", "subroot", "up_level", "up_first") for n in nodes]
    lone = leaves.where("size = 1").select("first", "doc_id", "hash", "received", F.lit(b"").alias("before"), F.lit(b"").alias("after"), F.lit(0).alias("up_level"), F.col("first").alias("up_first"))
    first = lone if not levels else _children(levels[0]).select(*lone.columns).unionByName(lone)
    folded = F.unhex(F.sha2(F.lower(F.concat(F.hex("before"), F.hex("received"), F.hex("after"))), 256))
    # A group's only leaf is its root as it is.
    folded = F.when((F.col("up_level") == 0), F.col("received")).otherwise(folded)
    bottom = first.select(F.col("first").alias("place"), "doc_id", F.col("hash").alias("leaf"), F.concat("before", "after").alias("siblings"), folded.alias("folded"), "up_level", "up_first")
    every = written(reduce(DataFrame.unionByName, nodes), "manifest-nodes") if nodes else None
    return Manifest(written(bottom, "manifest-bottom"), every, root[0] if root else "")


def check_rows(manifest: Manifest) -> DataFrame:
    """Climb from every leaf with its received hash.

    Returns doc_id, leaf, subroot, root, proof_sha256 (a digest of all siblings up to the root), folded_root and
    verified: whether the received row leads to the root.
    """
    spark = manifest.leaves.sparkSession
    leaves = manifest.leaves
    climb = leaves.selectExpr("place", "0 step", "doc_id", "leaf", "cast(null as binary) subroot", "siblings", "folded")
    with settings(spark, NO_LIMIT):
        if manifest.nodes is not None:
            climb = spark.sql(CLIMB, leaves=leaves, nodes=manifest.nodes)
        path = F.array_sort(F.collect_list(F.struct("step", "siblings")))
        rows = climb.groupBy("place").agg(F.max("doc_id").alias("doc_id"), F.max("leaf").alias("leaf"), F.max("subroot").alias("subroot"), path.alias("path"), F.max_by("folded", "step").alias("folded"))
        text = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "folded")}
        root = F.lit(manifest.root)
        return written(
            rows.select(
                "doc_id", text["leaf"].alias("leaf"), F.coalesce(text["subroot"], root).alias("subroot"), root.alias("root"),
                F.sha2(_joined(F.col("path.siblings")), 256).alias("proof_sha256"), text["folded"].alias("folded_root"), (text["folded"] == root).alias("verified"),
            ),
            "manifest-checked",
        )


def verify_rows(rows: DataFrame, received: dict[str, str], fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check every row as received against a manifest of the rows as recorded; see ``check_rows``.

    Any column may be null. Rows of a source are ordered by doc_id, nulls first, and rows that repeat a doc_id by
    their hash. Every row has a result, repeated rows too; an empty table gives an empty table. Other columns are
    ignored.
    """
    return check_rows(build_manifest(rows, fields, received=received))
