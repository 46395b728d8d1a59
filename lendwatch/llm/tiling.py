"""Find benchmark texts inside documents by greedy string tiling, also when passages were reordered.

Every document is scanned for runs of ``min_match`` words that a benchmark item also has (the seeds).
For each item that shares a seed, the longest match of unmarked words is marked again and again, found
by running Karp-Rabin hashing over windows of shrinking length. The share of the item's words under
tiles is its coverage, whatever the order of the tiles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import table, window_hashes, word_hashes

WORD = re.compile(r"\w+")


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words; punctuation and white space don't count."""
    return word_hashes([w.encode() for w in WORD.findall((text or "").lower())])


def _free_windows(marked: np.ndarray, size: int) -> np.ndarray:
    """Whether the window of ``size`` words that starts at each position has no marked word."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[size:] == total[:-size]


def tile(doc: np.ndarray, item: np.ndarray, min_match: int) -> int:
    """Words of ``item`` under non-overlapping tiles of at least ``min_match`` words shared with ``doc``."""
    marked_doc, marked_item = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    size = min(len(doc), len(item))
    while size >= min_match:
        in_doc, in_item = window_hashes(doc, size), window_hashes(item, size)
        free_doc, free_item = _free_windows(marked_doc, size), _free_windows(marked_item, size)
        places = defaultdict(list)
        for at in np.flatnonzero(free_doc & np.isin(in_doc, in_item[free_item])):
            places[in_doc[at]].append(at)
        for start in np.flatnonzero(free_item) if places else ():
            for at in places.get(in_item[start], ()):
                # Longer matches were marked before, so a match of this size can't be extended.
                if not marked_item[start : start + size].any() and not marked_doc[at : at + size].any() and np.array_equal(doc[at : at + size], item[start : start + size]):
                    marked_item[start : start + size] = marked_doc[at : at + size] = True
                    break
        size = _next_size(doc, item, marked_doc, marked_item, size - 1, min_match)
    return int(marked_item.sum())


def _next_size(doc: np.ndarray, item: np.ndarray, marked_doc: np.ndarray, marked_item: np.ndarray, most: int, min_match: int) -> int:
    """Length of the longest match of unmarked words, at most ``most``; below ``min_match`` if there is none.

    A match of n words holds matches of every shorter length, so a binary search finds it.
    """
    low, high = min_match - 1, most
    while low < high:
        size = (low + high + 1) // 2
        found = np.isin(window_hashes(item, size)[_free_windows(marked_item, size)], window_hashes(doc, size)[_free_windows(marked_doc, size)]).any()
        low, high = (size, high) if found else (low, size - 1)
    return low


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[dict[int, tuple[int, np.ndarray]]]:
    """The benchmark's items in blocks of about ``block_words`` words, read one partition at a time."""
    block: dict[int, tuple[int, np.ndarray]] = {}
    held = 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").distinct().toLocalIterator():
        words = tokens(row["text"])
        if not len(words):
            continue
        key = len(block)
        block[key] = (row["item_id"], words)
        held += len(words)
        if held >= block_words:
            yield block
            block, held = {}, 0
    if block:
        yield block


def _match_block(docs: DataFrame, block: dict[int, tuple[int, np.ndarray]], min_match: int, min_coverage: float) -> DataFrame:
    sizes = {key: min(min_match, len(words)) for key, (_, words) in block.items()}
    seeds = {}
    for size in set(sizes.values()):  # items shorter than a seed are sought whole
        own = [(window_hashes(words, size), key) for key, (_, words) in block.items() if sizes[key] == size]
        hashes = np.concatenate([h for h, _ in own])
        order = np.argsort(hashes, kind="stable")
        seeds[size] = (hashes[order], np.repeat([k for _, k in own], [len(h) for h, _ in own])[order])
    shared = docs.sparkSession.sparkContext.broadcast((block, sizes, seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, least, index = shared.value
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = tokens(text)
                for size, (hashes, keys) in index.items():
                    own = np.unique(window_hashes(words, size))
                    first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
                    hits = np.flatnonzero(last > first)
                    if not len(hits):
                        continue
                    seeded = np.concatenate([keys[first[h] : last[h]] for h in hits])
                    for key, count in zip(*np.unique(seeded, return_counts=True)):
                        item_id, item = items[key]
                        # Each seed covers at most ``size`` words, so few seeds can't reach the coverage.
                        if count * size < min_coverage * len(item):
                            continue
                        covered = tile(words, item, least[key])
                        if covered >= min_coverage * len(item):
                            found.append((doc_id, item_id, covered, len(item)))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "covered_words", "item_words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, covered_words long, item_words long")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8, block_words: int = 2_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers by at least ``min_coverage``.

    The benchmark is sent to the executors in blocks of bounded size, and every block meets all
    documents; a benchmark under ``block_words`` words takes one scan. Null and empty texts match
    nothing, rows without an item_id are left out, repeated rows give repeated pairs once per document row.
    """
    parts = [_match_block(docs, block, min_match, min_coverage) for block in benchmark_blocks(benchmark, block_words)]
    if not parts:
        parts = [docs.select(F.col("doc_id").cast("long"), *[F.lit(0).cast("long").alias(c) for c in ("item_id", "covered_words", "item_words")]).limit(0)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out.withColumn("coverage", F.col("covered_words") / F.col("item_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """The documents that cover no benchmark item, with their own columns.

    Rows are dropped by their text, so null and repeated ids make no difference; null texts stay.
    """
    found = contaminated(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark, min_match, min_coverage).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.xxhash64("text") == F.col("_found"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark text, with the items and their coverage."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
