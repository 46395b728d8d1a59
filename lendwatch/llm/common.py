"""Helpers shared by the corpus operators: word hashing, scratch tables, grouped Arrow streams."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.session import shared_dir

#: Paths of the tables that the innermost ``tables_made`` block has written so far.
_MADE: ContextVar[list[str] | None] = ContextVar("tables made", default=None)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers the 64-bit hash of each word; emptied when full, so memory stays bounded."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


_HASHES = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words. ``bytes.split()`` cuts exactly at space and the controls 9 to 13."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive word hashes (a polynomial modulo 2^64, then mixed)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _MULTIPLIER
        out += hashes[k : k + n]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the cluster's shared folder and read it back.

    This cuts the lineage, survives lost executors and gives the optimizer the table's real size.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/lendwatch-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (made := _MADE.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """The paths of all tables that ``written`` makes inside the block, so that they can be removed once unneeded.

    Paths still in the list at the end pass on to the block around this one.
    """
    made: list[str] = []
    token = _MADE.set(made)
    try:
        yield made
    finally:
        _MADE.reset(token)
        if (outer := _MADE.get()) is not None:
            outer.extend(made)


def remove_tables(spark: SparkSession, made: list[str], keep: tuple[DataFrame, ...] = ()) -> None:
    """Delete tables that ``tables_made`` has listed, but for those that ``keep`` reads, and take them off the list."""
    needed = {file.rsplit("/", 1)[0].rsplit("/", 1)[-1] for df in keep for file in df.inputFiles()}
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path in [p for p in made if p.rsplit("/", 1)[-1] not in needed]:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
        made.remove(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what is written inside the block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def few_rows_at_a_time(spark: SparkSession):
    """Send whole documents to Python workers in small batches, as each may be long."""
    return settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``key`` into one Arrow table per key.

    Only one group is held at a time, and many small groups cost little.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``place``: 0, 1, 2 and so on in the given order over all rows, nulls first.

    Each task sorts one range of the rows; only the ranges' sizes meet in one task.
    """
    ranges = rows.repartitionByRange(shuffle_width(rows.sparkSession), *order).sortWithinPartitions(*order)
    ranges = written(ranges.withColumn("_row", F.monotonically_increasing_id()), name)
    part, inside = F.shiftright("_row", 33), F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ranges.groupBy(part.alias("_part")).count()
    starts = sizes.select("_part", F.expr("sum(count) over (order by _part) - count").alias("_start"))
    return ranges.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("place", F.col("_start") + inside).drop("_part", "_start", "_row")


def looked_up(rows: DataFrame, names: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Left join with a table that has every key once (null is a key too) and says how many rows carry it.

    Keys of over a thousandth of all ``total`` rows are joined by broadcast, as there are under a thousand of
    them; so no task gets all rows of a hot key. The others are joined by a shuffle, or as Spark sees fit.
    """
    hot = names.where(F.col(count) * 1000 > total)
    few = F.broadcast(hot.withColumnRenamed(key, "_key").drop(count))
    same = F.col(key).eqNullSafe(F.col("_key"))
    often = rows.join(few, same).drop("_key")
    seldom = rows.join(few, same, "left_anti").join(names.where(F.col(count) * 1000 <= total).withColumnRenamed(key, "_key").drop(count), same, "left").drop("_key")
    return often.unionByName(seldom)
