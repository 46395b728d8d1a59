"""Link documents whose SimHash fingerprints differ in few bits, with covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority over the hashes of the text's word shingles. Candidates
come from tables keyed by a part of the bits. The parts are chosen so that none is missed: every bit has a
short vector over {0, 1}, and table v keeps the bits whose vector has an odd product with v. For up to r
differing bits and vectors of length r + 1 there is always a v whose products with theirs are all even,
so that the pair has the same key in table v.

Equal fingerprints count once. A bucket with many fingerprints is cut again in the same way by the bits that
its key leaves free, until each fits one task; near copies in any number stay exact and cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import looked_up, shuffle_width, table, written
from lendwatch.llm.graph import components

SEED = 42
BUCKET = 1000
CHUNK = 100_000


def fingerprint(text: str | None, size: int = 3) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are cut at blanks and control characters 9 to 13, with A-Z in lower case. A text of fewer than ``size`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip([0, *ends[:-size].tolist()], (ends[size - 1 :] - 1).tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, print) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([fingerprint(t.as_py(), size) for t in batch.column(1)], pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the bits of ``free``: any ``radius`` of its bits are left out of at least one mask together."""
    bits = [b for b in range(64) if free >> b & 1]
    count = (2 << radius) - 1
    return [sum(1 << b for k, b in enumerate(bits) if (k % count + 1 & v).bit_count() % 2) for v in range(1, count + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _link(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Tie each fingerprint to one that it is linked with inside its bucket, directly or by others. Rows are sorted by bucket."""
    root = np.arange(len(prints))
    left = np.arange(len(prints))
    for shift in range(1, len(prints)):
        left = left[left + shift < len(prints)]
        left = left[buckets[left] == buckets[left + shift]]
        if not len(left):
            break
        close = left[(root[left] != root[left + shift]) & (np.bitwise_count((prints[left] ^ prints[left + shift]).view(np.uint64)) <= radius)]
        a, b = close, close + shift
        while len(a):
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root != root[root]).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    tied = np.flatnonzero(root != np.arange(len(root)))
    return prints[tied], prints[root[tied]]


def link_buckets(rows: DataFrame, radius: int) -> DataFrame:
    """(a, b) that tie together what is linked in each bucket. rows: mask, value, print; few rows per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((0, 3), np.int64)]
        count = 0

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[0], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]) if len(rows) else rows[:, 0]
            a, b = _link(np.cumsum(new), rows[:, 2], radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
            count += batch.num_rows
            if count > CHUNK:
                whole = np.concatenate(held)
                # The last bucket may go on in the next batch.
                cut = int(np.flatnonzero((whole[:, :2] != whole[-1, :2]).any(axis=1))[-1]) + 1 if (whole[0, :2] != whole[-1, :2]).any() else 0
                if cut:
                    yield linked(whole[:cut])
                held, count = [whole[cut:]], len(whole) - cut
        yield linked(np.concatenate(held))

    width = shuffle_width(rows.sparkSession)
    return rows.select("mask", "value", "print").repartition(width, "mask", "value").sortWithinPartitions("mask", "value").mapInArrow(run, "a long, b long")


def close_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints (column print) that differ in at most ``radius`` bits.

    Not every such pair is returned, but all pairs are joined by a chain of returned ones.
    """
    spark = prints.sparkSession
    masks = {0: covering_masks((1 << 64) - 1, radius)}
    rows, links = prints.select("print", F.lit(0).cast("long").alias("mask")), None
    while True:
        finer = [(_signed(old), _signed(old | new)) for old, own in masks.items() for new in own]
        # At most a few thousand masks, given by the radius alone.
        steps = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        rows = rows.join(steps, "mask").select("print", F.col("finer").alias("mask")).withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        sizes = written(rows.groupBy("mask", "value").count().where("count > 1"), "simhash-buckets")
        large = sizes.where(F.col("count") > BUCKET).drop("count")
        found = link_buckets(rows.join(sizes.where(F.col("count") <= BUCKET), ["mask", "value"], "left_semi"), radius)
        found = written(found, "simhash-links")
        links = found if links is None else links.unionByName(found)
        if large.isEmpty():
            return links
        rows = written(rows.join(large, ["mask", "value"], "left_semi").select("print", "mask").distinct(), "simhash-large")
        used = {r["mask"] % (1 << 64) for r in large.select("mask").distinct().collect()}
        masks = {m: covering_masks(~m % (1 << 64), radius) for m in used}


def similar_prints(docs: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """Per document its fingerprint and the smallest doc_id that links lead to.

    One row per input row. Texts without words (null, empty, blank) have the fingerprint 0 and are linked like any
    other. Rows without a doc_id get the component of their text, which is null if no row with a doc_id is in it.
    Other columns are ignored; an empty table gives an empty table.
    """
    every = written(fingerprints(docs, size), "simhash-documents")
    prints = written(every.groupBy("print").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("rows")), "simhash-prints")
    classes = components(close_prints(prints, radius))
    named = written(prints.join(classes.withColumnRenamed("node", "print"), "print", "left").withColumn("class", F.coalesce("class", "print")), "simhash-classes")
    lowest = named.groupBy("class").agg(F.min("lowest").alias("component_id"), F.count("*").alias("members"))
    named = looked_up(named.drop("lowest"), written(lowest, "simhash-lowest"), "class", "members", named.count())
    ids = written(named.select("print", "rows", "component_id"), "simhash-names")
    return looked_up(every, ids, "print", "rows", every.count()).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their near-duplicate groups: 3-word shingles, at most 3 differing bits."""
    return similar_prints(table(spark, data_dir, "documents"))
