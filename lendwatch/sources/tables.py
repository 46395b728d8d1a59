"""Scans of the input tables with their declared schemas.

Every reader takes the folder that holds the tables; a table is ``<folder>/<name>.parquet``
(a file or a directory of parts) or ``<folder>/<name>.csv`` with a header row. Declaring the
schema keeps scans cheap (no inference pass) and makes a drifted file fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import spec
from lendwatch.session import exists


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; a missing table is an error."""
    schema = spec.TABLE_SCHEMAS.get(name)
    path = table_path(data_dir, name, fmt)
    if not exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    df = reader.parquet(path)
    if schema is None:
        return df
    return conform(df, schema)


def conform(df: DataFrame, schema) -> DataFrame:
    """Project a scan onto the declared schema: declared order, declared types, absent columns as null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df[field.name]
            if df.schema[field.name].dataType != field.dataType:
                src = src.cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> set[str]:
    """Columns that the stored table really has; readers show absent ones as null."""
    return set(spark.read.parquet(table_path(data_dir, name)).columns)


def read_loan_book(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "loan_book", fmt)


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def read_prediction_log(spark: SparkSession, data_dir: str, require_rows: bool = False) -> DataFrame:
    """Scan the prediction log; with ``require_rows`` an empty log is an error."""
    df = read_table(spark, data_dir, "prediction_log")
    if require_rows and df.isEmpty():
        raise ValueError("prediction log is empty")
    return df


def read_loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_outcomes")


def read_model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")
