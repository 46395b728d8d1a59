"""The prediction log: one table of all decisions, partitioned by day, that scoring, outcomes and monitoring share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.session import exists

DAY = "prediction_date"
#: Columns that the log has beside those of the raw records: what wrote the row, and the state of its label when last merged.
OWN_COLUMNS = {"logged_by": "string", "label_is_mature_at_evaluation": "boolean", DAY: "date"}


class PredictionLog:
    """A log table at ``path``. Rows are appended once and later changed in place, day by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        fields = {f.name: f.dataType for f in spec.TABLE_SCHEMAS["prediction_log"].fields}
        self.types = fields | OWN_COLUMNS

    def read(self) -> DataFrame:
        """All rows; an empty table before the first append."""
        if exists(self.spark, self.path):
            return self.spark.read.parquet(self.path).select(*self.types)
        empty = self.spark.range(0)
        return empty.select(*[F.lit(None).cast(t).alias(c) for c, t in self.types.items()])

    def _store(self, rows: DataFrame, mode: str) -> None:
        rows.hint("rebalance", DAY).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.path)

    def append(self, rows: DataFrame, key: str, logged_by: str) -> None:
        """Add the rows whose ``key`` no stored row carries; of rows that repeat a key, one is added.

        The whole log is searched by key, as a decision may have been logged on another day than its source says.
        Spark commits a write as a whole, so that a stopped run adds nothing and a rerun adds just what is missing.
        """
        given = rows.withColumn("logged_by", F.lit(logged_by)).withColumn(DAY, F.to_date("prediction_timestamp"))
        typed = given.select(*[(F.col(c) if c in given.columns else F.lit(None)).cast(t).alias(c) for c, t in self.types.items()])
        known = self.read().select(F.col(key).alias("_known")).where("_known is not null").distinct()
        new = typed.dropDuplicates([key]).join(known, F.col(key) == F.col("_known"), "left_anti").persist()
        if not new.isEmpty():
            self._store(new, "append")
        new.unpersist()

    def merge(self, change: Callable[[DataFrame], DataFrame], columns: list[str]) -> int:
        """Apply ``change`` to the log's rows and rewrite only the days on which one of ``columns`` comes out different.

        ``change`` keeps every row and its other columns. Returns the number of days that were rewritten; the same
        change a second time rewrites none.
        """
        log = self.read()
        before = log.withColumn("_before", F.struct(*columns))
        changed = change(before).where(~F.struct(*columns).eqNullSafe(F.col("_before")))
        days = [r[0] for r in changed.select(DAY).distinct().collect()]  # a row per day at most
        if days:
            # A day is replaced once all its new rows are written.
            self._store(change(log.where(F.coalesce(F.col(DAY).isin([d for d in days if d]), F.lit(False)) | (F.col(DAY).isNull() & F.lit(None in days)))).select(*self.types), "overwrite")
        return len(days)
