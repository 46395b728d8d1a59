"""Link documents whose sets of word n-grams have a high Jaccard similarity, with a token-group matrix.

1. Documents with equal sets count once from here on.
2. Similar sets are put into small groups by their lowest hashes, and linked inside each group.
   What is linked already needs no further comparison, so a large group of near copies stays cheap.
3. The token-group matrix says which tokens occur in a group's sets. A document and a group that share
   fewer tokens than a link needs can't be linked; only the groups left over are opened and compared.
   As in prefix filtering, the matrix needs only each set's rarest tokens. Groups that a document is
   linked to already are left out.
4. Wherever sets meet, their rarest tokens meet first. They bound what two sets can have in common, so that only
   sets that may have a link are moved in full.

Sets are compared by 64-bit hashes, at their full size. No pair is dropped by a cap; what is left out
are comparisons between documents that a chain of links joins already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import grouped, looked_up, remove_tables, shuffle_width, table, tables_made, window_hashes, word_hashes, written
from lendwatch.llm.graph import components

SKETCH_BITS = 17
GROUP = 200
PIVOTS = 3
SHARED = 2
FILTER_BITS = 22


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of the word windows; a shorter text is one window, no words give none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    return np.unique(window_hashes(word_hashes(words), size))


def needed(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Tokens that a set of ``n`` shares with every set linked to it, at least."""
    return -(-percent * n // 100)


def token_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Over all documents: how often tokens fall into each of 2^17 slots of the hash range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                tokens = np.concatenate([shingles(text, size) for text in batch.column(0).slice(at, 500).to_pylist()])
                total += np.bincount((tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots])], ["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    total[rows["slot"]] = rows["n"]
    return total


class Rarity:
    """Renames tokens one to one so that smaller numbers are (about) rarer in the whole corpus."""

    def __init__(self, frequencies: np.ndarray):
        self.rank = np.empty(len(frequencies), np.uint64)
        self.rank[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies), dtype=np.uint64)

    def __call__(self, tokens: np.ndarray) -> np.ndarray:
        low = np.uint64(64 - SKETCH_BITS)
        renamed = self.rank[tokens >> low] << low | tokens & ((np.uint64(1) << low) - np.uint64(1))
        renamed.sort()
        return renamed


def node_of(tokens: np.ndarray) -> int | None:
    """A 64-bit name of the set; equal sets have equal names, the empty set has none."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())))) if len(tokens) else None


def summaries(docs: DataFrame, rarity, size: int, percent: int) -> DataFrame:
    """Per document: a hash of its text, set size, the set's name, its pivots (lowest hashes) and its rarest tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rename = rarity.value
        for batch in batches:
            counts, nodes, pivots, rare = [], [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingles(text, size)
                n = len(tokens)
                counts.append(n)
                nodes.append(node_of(tokens))
                mixed = [np.min(tokens * np.uint64(2 * k + 0x9E3779B97F4A7C15)) for k in range(PIVOTS)] if n else []
                pivots.append(np.array(mixed, np.uint64).view(np.int64))
                rare.append(rename(tokens)[: n - needed(n, percent) + SHARED].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(pivots, pa.list_(pa.int64())), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n", "node", "pivots", "rare"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, "doc_id long, text_hash long, n long, node long, pivots array<long>, rare array<long>")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit per slot of doc_id, set for the given ids. Its size is fixed; when it fills up, it only saves less."""
    slot = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(1 << FILTER_BITS))
    words = ids.select(slot.alias("slot")).selectExpr("cast(slot div 32 as int) word", "shiftleft(1L, cast(slot % 32 as int)) bit").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    found = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    found[words["word"]] = words["bits"]
    return found


def token_sets(docs: DataFrame, wanted: DataFrame, rarity, size: int) -> DataFrame:
    """(node, tokens) of the wanted sets (node, doc_id of one holder), rarest tokens first.

    Texts are read again rather than moved: only sets whose holder passes the filter leave the scan. A few
    others pass too; the caller's join by node drops them.
    """
    asked = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rename, bits = rarity.value, asked.value
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy() % (1 << FILTER_BITS)
            rows = np.flatnonzero(bits[ids >> 5] >> (ids & 31) & 1)
            sets = [shingles(text, size) for text in batch.column(1).take(pa.array(rows)).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([node_of(s) for s in sets], pa.int64()), pa.array([rename(s).tobytes() for s in sets], pa.binary())], ["node", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "node long, tokens binary").where("node is not null").dropDuplicates(["node"])


def may_link(classes: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """Which members may have a link to a member of another class, judged by their rarest tokens alone.

    ``tokens`` holds each member's ``lengths`` rarest tokens in ascending order, one member after another. Up to the
    lower of two members' last tokens all common ones are known; beyond it, they share at most what that member has left.
    """
    count = len(sizes)
    last = tokens[np.cumsum(lengths) - 1]
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], np.repeat(np.arange(count), lengths)[order]
    common = np.zeros(count * count, np.int64)
    at, step = np.arange(len(tokens)), 1
    while len(at := at[at + step < len(tokens)]) and len(at := at[tokens[at] == tokens[at + step]]):
        common += np.bincount(owner[at] * count + owner[at + step], minlength=count * count)
        step += 1
    a, b = np.divmod(np.flatnonzero(common), count)
    left = np.where(last[a] <= last[b], sizes[a] - lengths[a], sizes[b] - lengths[b])
    most = np.minimum(common[a * count + b] + left, np.minimum(sizes[a], sizes[b]))
    possible = (classes[a] != classes[b]) & ((100 + percent) * most >= percent * (sizes[a] + sizes[b]))
    found = np.zeros(count, bool)
    found[a[possible]] = found[b[possible]] = True
    return found


def likely_members(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows (task, node, doc_id, class) that may have a link to another class of their task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "task"):
            if group.num_rows > 1:
                rare = group["rare"].combine_chunks()
                tokens, lengths = rare.flatten().to_numpy().view(np.uint64), pc.list_value_length(rare).to_numpy()
                found = may_link(group["class"].to_numpy(), group["n"].to_numpy(), lengths, tokens, percent)
                if found.any():
                    yield from group.select(["task", "node", "doc_id", "class"]).filter(pa.array(found)).to_batches()

    joined = rows.join(sets.select("node", "n", "rare"), "node").select("task", "node", "doc_id", "class", "n", "rare")
    return joined.repartition(shuffle_width(rows.sparkSession), "task").sortWithinPartitions("task").mapInArrow(run, "task long, node long, doc_id long, class long")


def link_members(classes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(class, lowest class joined to it) for the classes that links between members join.

    Members meet only if they share one of their rarest tokens and are in different classes at that time.
    """
    names, root = np.unique(classes, return_inverse=True)
    given = root.copy()
    sizes = np.array([len(s) for s in sets])
    heads = [s[: len(s) - needed(len(s), percent) + 1] for s in sets]
    tokens, owner = np.concatenate(heads), np.repeat(np.arange(len(sets)), [len(h) for h in heads])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    for i, head in enumerate(heads):
        first, last = np.searchsorted(tokens, head), np.searchsorted(tokens, head, "right")
        others = np.unique(np.concatenate([owner[a:b] for a, b in zip(first, last) if b - a > 1] or [owner[:0]]))
        others = others[others < i]
        while len(others := others[root[others] != root[i]]):
            j, others = others[0], others[1:]
            if 100 * min(sizes[i], sizes[j]) < percent * max(sizes[i], sizes[j]):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    joined = np.unique(np.stack([given, root], 1)[given != root], axis=0)
    return [(int(names[a]), int(names[b])) for a, b in joined]


def link_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Link the members of each ``task``; rows: task, class, tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "task"):
            if group.num_rows > 1:
                sets = [np.frombuffer(t, np.uint64) for t in group["tokens"].to_pylist()]
                if links := link_members(group["class"].to_numpy(), sets, percent):
                    a, b = zip(*links)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    width = shuffle_width(rows.sparkSession)
    return rows.select("task", "class", "tokens").repartition(width, "task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def linked_sets(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(documents, sets): every row with its set (``node``, null without words), and every set with its group.

    ``first`` is the group's first document as (no_id, doc_id, text_hash); ``rows`` says how many documents have the set.
    """
    with tables_made() as made:
        every, sets = _linked_sets(docs, size, percent)
        remove_tables(docs.sparkSession, made, keep=(every, sets))
    return every, sets


def _linked_sets(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(Rarity(token_frequencies(docs, size)))
    every = written(summaries(docs, rarity, size, percent), "jaccard-documents")
    sets = written(every.where("node is not null").dropDuplicates(["node"]), "jaccard-sets")

    # Groups of similar sets, each cut into parts that one task can hold. The largest part that a set is in is its home.
    pivots = sets.select("node", "doc_id", F.posexplode("pivots").alias("k", "pivot"))
    sizes = pivots.groupBy("k", "pivot").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / GROUP))
    members = written(pivots.join(sizes, ["k", "pivot"]).select("node", "doc_id", "count", F.xxhash64("k", "pivot", F.pmod("node", "parts")).alias("task")), "jaccard-groups")
    near = written(likely_members(members.withColumn("class", F.col("node")), sets, percent), "jaccard-near")
    classes = written(components(link_groups(near.join(token_sets(docs, near, rarity, size), "node"), percent)), "jaccard-classes")

    # The matrix: which groups have which rare tokens. Only tokens that occur in several sets matter.
    tokens = sets.where("n > 1").select("node", F.explode("rare").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("token")
    homes = members.groupBy("node").agg(F.max(F.struct("count", "task"))["task"].alias("home"))
    cells = tokens.join(shared, "token").join(sets.select("node", "doc_id", "n"), "node").join(classes, "node", "left").join(homes, "node", "left")
    cells = written(cells.select("token", "node", "doc_id", "n", F.coalesce("class", "node").alias("class"), F.coalesce("home", "node").alias("home")), "jaccard-cells")
    matrix = cells.groupBy("token", "home").agg(F.min("class").alias("first"), F.max("class").alias("last"), F.min("n").alias("low"), F.max("n").alias("high"))
    crowds = cells.select("home", "node").distinct().groupBy("home").agg(F.count("*").alias("sets"))
    matrix = written(matrix.join(crowds, "home"), "jaccard-matrix")
    # Two groups may hold a link if they share SHARED rare tokens, their sizes fit, and they aren't one class already.
    left, right = ([F.col(c).alias(f"{side}_{c}") for c in matrix.columns] for side in "ab")
    unlinked = F.least("a_first", "b_first") != F.greatest("a_last", "b_last")
    fits = (F.col("a_low") * percent <= F.col("b_high") * 100) & (F.col("b_low") * percent <= F.col("a_high") * 100)
    pairs = matrix.select(*left).join(matrix.select(*right), F.col("a_token") == F.col("b_token")).where((F.col("a_home") < F.col("b_home")) & unlinked & fits)
    # The smaller group asks: only its members move.
    asks = (F.col("a_sets") < F.col("b_sets")) | ((F.col("a_sets") == F.col("b_sets")) & (F.col("a_home") < F.col("b_home")))
    asked = [F.when(asks, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(c) for c in ("home", "first", "last", "low", "high")]
    pairs = pairs.select(F.when(asks, F.col("a_home")).otherwise(F.col("b_home")).alias("asking"), *asked).groupBy("asking", F.col("home").alias("group"))
    pairs = pairs.agg(F.count("*").alias("tokens"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high")).where(F.col("tokens") >= SHARED)
    members = cells.select("home", "node", "doc_id", "class", "n").distinct()
    unlinked = (F.col("first") != F.col("class")) | (F.col("last") != F.col("class"))
    fits = (F.col("n") * percent <= F.col("high") * 100) & (F.col("low") * percent <= F.col("n") * 100)
    opened = written(pairs.join(members, F.col("asking") == F.col("home")).where(unlinked & fits).select("node", "doc_id", "class", "group"), "jaccard-open")

    # Each opened group meets its askers in blocks; its members with shared tokens go to every block.
    asked = opened.groupBy("group").count().select("group", F.ceil(F.col("count") / GROUP).alias("blocks"))
    askers = opened.join(asked, "group").select("node", "doc_id", "class", F.xxhash64("group", F.pmod("node", "blocks")).alias("task"))
    holders = cells.select("node", "doc_id", "class", F.col("home").alias("group")).distinct().join(asked, "group")
    holders = holders.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select("node", "doc_id", "class", F.xxhash64("group", "block").alias("task"))
    meeting = written(likely_members(askers.unionByName(holders), sets, percent), "jaccard-meeting")
    far = components(link_groups(meeting.join(token_sets(docs, meeting, rarity, size), "node"), percent))

    # Classes of sets, joined where later links joined them; then the first document of each.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    nodes = every.groupBy("node").agg(first, F.count("*").alias("rows")).join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    joined = far.select(F.col("node").alias("class"), F.col("class").alias("joined"))
    nodes = written(nodes.join(joined, "class", "left").withColumn("class", F.coalesce("joined", "class")).drop("joined"), "jaccard-nodes")
    lowest = written(nodes.groupBy("class").agg(F.min("first").alias("first"), F.count("*").alias("members")), "jaccard-first")
    return every.select("doc_id", "text_hash", "n", "node"), written(looked_up(nodes.select("node", "class", "rows"), lowest, "class", "members", nodes.count()), "jaccard-names")


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Per document its number of distinct n-grams and the smallest doc_id that links lead to.

    Two documents are linked when ``100 * common >= percent * union`` of their lower-cased (A-Z) word
    n-grams. Documents without words have no set and are linked with nothing. There is one row per input row;
    rows that repeat a doc_id with another text are linked by that text. Rows without a doc_id get the
    component of their text, which is null if no other row is in it. Other columns are ignored.
    """
    every, sets = linked_sets(docs, size, percent)
    found = looked_up(every, sets.select("node", "rows", F.col("first.doc_id").alias("lowest")), "node", "rows", every.count())
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.coalesce("lowest", "doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents: 4-word shingles, similarity of at least 0.85."""
    return similar_documents(table(spark, data_dir, "documents"))


def one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep of each component the document with the smallest id, with its own columns; lone ones stay.

    One row stays per component, also when ids repeat or are null (those come last): rows are told apart by doc_id
    and text. Of rows that repeat both, any one stays. Texts without words are in no component and all stay.
    """
    every, sets = linked_sets(docs, size, percent)
    found = looked_up(every.where("node is not null"), sets.select("node", "rows", "first"), "node", "rows", every.count())
    keys = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("copies"), F.min("first").alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    keys = written(keys.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), stays.alias("_stays"), "copies").where("not _stays or copies > 1").drop("copies"), "jaccard-copies")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    kept = docs.join(keys, same, "left_anti")
    if keys.where("_stays").isEmpty():
        return kept  # no row repeats both id and text, so the documents are read and moved once
    repeated = docs.join(keys.where("_stays"), same, "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")
    return kept.unionByName(repeated)
