"""Deal documents into shards of near-equal bytes with a k-d tree over their metadata.

A node of the tree is cut at the weighted median of its widest dimension (size, language, source, order of
arrival), until each leaf is one shard. The medians come from histograms that Spark counts for all
nodes of a level together and that are refined where the median falls; only bin totals reach the driver.

Equal texts are one point, so they share a shard. Texts that fill more than a fiftieth of a shard are
placed first, each on the emptiest shard, and the tree then fills the room that is left; the copies of a text
that alone exceed a shard are dealt out over several.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import shuffle_width, table, written

BINS = 512
UNIT = 1 << 30  # each dimension is scaled to 0 .. UNIT - 1; 32 bits of the text's hash break ties
HEAVY = 0.02
FULL = 1.05
DIMENSIONS = ("by_size", "by_lang", "by_source", "by_order")


@dataclass
class Node:
    """Part of the tree still to be cut: the shards it will fill, and the search for its cut."""

    shards: list[int]
    dim: int = 0
    low: int = 0
    width: int = 1
    below: float = 0.0
    goal: float = 0.0


def _points(rows: DataFrame) -> DataFrame:
    """One row per distinct text: its copies' bytes and its place in each dimension."""
    first, last = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    span = max(1, (last or 0) - (first or 0) + 1)
    groups = rows.groupBy("text_hash", "text_crc32", "size").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"), F.min("lang").alias("lang"), F.min("source").alias("source"), F.min("doc_id").alias("doc_id"))
    scaled = {
        "by_size": F.log2("size") / 40,
        "by_lang": F.pmod(F.xxhash64("lang"), F.lit(UNIT)) / UNIT,
        "by_source": F.pmod(F.xxhash64("source"), F.lit(UNIT)) / UNIT,
        "by_order": (F.coalesce("doc_id", F.lit(first or 0)) - (first or 0)) / span,
    }
    tie = F.col("text_hash").bitwiseAND(F.lit((1 << 32) - 1))
    places = [(F.least(F.floor(v * UNIT), F.lit(UNIT - 1)).cast("long") * (1 << 32) + tie).alias(k) for k, v in scaled.items()]
    return groups.select("text_hash", "text_crc32", "size", "bytes", "copies", *places)


def _place_heavy(points: DataFrame, shards: int, share: float) -> tuple[list[tuple], list[float]]:
    """(text_hash, text_crc32, size, piece, pieces, shard) of the heavy texts, and the bytes on each shard.

    At most ``shards / HEAVY`` texts can be heavy.
    """
    load, placed = [0.0] * shards, []
    for row in sorted(points.where(F.col("bytes") >= HEAVY * share).collect(), key=lambda r: (-r["bytes"], r["text_hash"])):
        pieces = 1 if row["bytes"] <= FULL * share else min(shards, row["copies"], -(-row["bytes"] // int(share)))
        for piece in range(pieces):
            shard = min(range(shards), key=load.__getitem__)
            load[shard] += row["bytes"] / pieces
            placed.append((row["text_hash"], row["text_crc32"], row["size"], piece, pieces, shard))
    return placed, load


def _cut_level(points: DataFrame, nodes: dict[int, Node], room: list[float], share: float) -> dict[int, tuple[int, int]]:
    """(dimension, key) of each node's cut; smaller keys go left."""
    spark = points.sparkSession
    ranges = {r["node"]: r for r in points.groupBy("node").agg(F.sum("bytes").alias("bytes"), *[f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("min", F.min), ("max", F.max))]).collect()}
    cuts, open_nodes = {}, {}
    for number, node in nodes.items():
        if number not in ranges:
            cuts[number] = (0, 0)
            continue
        r = ranges[number]
        node.dim = max(range(len(DIMENSIONS)), key=lambda i: r[f"max_{DIMENSIONS[i]}"] - r[f"min_{DIMENSIONS[i]}"])
        node.low = r[f"min_{DIMENSIONS[node.dim]}"]
        node.width = (r[f"max_{DIMENSIONS[node.dim]}"] - node.low) // BINS + 1
        left = node.shards[: len(node.shards) // 2]
        whole = sum(room[s] for s in node.shards)
        node.goal = r["bytes"] * (sum(room[s] for s in left) / whole if whole > 0 else 0.5)
        open_nodes[number] = node
    while open_nodes:
        search = F.broadcast(spark.createDataFrame([(k, n.dim, n.low, n.width) for k, n in open_nodes.items()], "node int, dim int, low long, width long"))
        key = F.element_at(F.array(*DIMENSIONS), F.col("dim") + 1)
        bins = points.join(search, "node").withColumn("bin", F.floor((key - F.col("low")) / F.col("width"))).where(f"bin between 0 and {BINS - 1}")
        totals: dict[int, dict[int, int]] = {k: {} for k in open_nodes}
        for row in bins.groupBy("node", "bin").agg(F.sum("bytes").alias("bytes")).collect():
            totals[row["node"]][row["bin"]] = row["bytes"]
        for number, node in list(open_nodes.items()):
            for b in range(BINS):
                inside = totals[number].get(b, 0)
                if node.below + inside >= node.goal or b == BINS - 1:
                    break
                node.below += inside
            start = node.low + b * node.width
            if node.width == 1 or inside <= 0.001 * share:
                nearer = node.below + inside - node.goal < node.goal - node.below
                cuts[number] = (node.dim, start + node.width if nearer else start)
                del open_nodes[number]
            else:
                node.low, node.width = start, node.width // BINS + 1
    return cuts


def _grow(points: DataFrame, shards: int, room: list[float], share: float) -> DataFrame:
    """Add ``shard`` to the points by growing the tree level by level."""
    points = points.withColumn("node", F.lit(0))
    level, leaves, count = {0: Node(list(range(shards)))}, {}, 1
    while level:
        leaves |= {k: n.shards[0] for k, n in level.items() if len(n.shards) == 1}
        inner = {k: n for k, n in level.items() if len(n.shards) > 1}
        if not inner:
            break
        cuts = _cut_level(points.where(F.col("node").isin(list(inner))), inner, room, share)
        level, node = {}, F.col("node")
        for number, (dim, key) in cuts.items():
            half = len(inner[number].shards) // 2
            level[count], level[count + 1] = Node(inner[number].shards[:half]), Node(inner[number].shards[half:])
            node = F.when(F.col("node") == number, F.when(F.col(DIMENSIONS[dim]) < key, count).otherwise(count + 1)).otherwise(node)
            count += 2
        points = points.withColumn("node", node)
    shard = F.element_at(F.create_map(*[F.lit(x) for pair in leaves.items() for x in pair]), F.col("node"))
    return points.withColumn("shard", shard)


def deal(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document.

    Size is the UTF-8 length of the text (null: none) plus 8. The law is ``bytes``: sizes near equal; so
    ``grown_shard`` is null. Slots count from 0 in each shard without gaps. ``docs`` needs doc_id, text, lang and
    source, any of them null; repeated rows stay, and an empty table gives an empty table.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    rows = written(rows, "shards-rows")
    points = written(_points(rows), "shards-points")
    share = (points.agg(F.sum("bytes")).first()[0] or 0) / shards
    placed, load = _place_heavy(points, shards, share)
    room = [max(0.0, share - x) for x in load]
    light = _grow(points.where(F.col("bytes") < HEAVY * share), shards, room, share)
    group = ["text_hash", "text_crc32", "size"]
    heavy = F.broadcast(spark.createDataFrame(placed, "text_hash long, text_crc32 long, size long, piece int, pieces int, shard int"))
    light_rows = rows.join(light.select(*group, "shard"), group).select("doc_id", "size", "text_crc32", "text_hash", "shard")
    # The copies of a text that needs several shards are dealt out by doc_id.
    heavy_rows = rows.join(heavy, group).where(F.pmod(F.xxhash64("doc_id", "source"), "pieces") == F.col("piece")).select("doc_id", "size", "text_crc32", "text_hash", "shard")
    dealt = written(light_rows.unionAll(heavy_rows).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(4 * shuffle_width(spark))).cast("int")), "shards-dealt")

    # Slots: rows are numbered inside many small parts of a shard, and each part starts where the one before ends.
    parts = dealt.groupBy("shard", "part").count()
    start = parts.withColumn("start", F.expr("sum(count) over (partition by shard order by part) - count")).drop("count")
    slots = dealt.join(start, ["shard", "part"]).withColumn("slot", F.col("start") + F.expr("row_number() over (partition by shard, part order by doc_id)") - 1)
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return deal(table(spark, data_dir, "documents"))
