"""Prepare the documents table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; all but the last keep the columns of
``documents``. Every stage's result must be written as a table before the next stage is called, which reads that
table and removes what the stage before it left in the shared folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lendwatch.llm.common import remove_tables, table, tables_made, written
from lendwatch.llm.jaccard import one_per_group
from lendwatch.llm.personal import mask_personal
from lendwatch.llm.pieces import MODEL_FILE, encode_documents
from lendwatch.llm.quality import reject_poor
from lendwatch.llm.tiling import without_benchmark


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the result of the last stage reads.
_left: list[str] = []


def cleaned(stage: Stage) -> Stage:
    """Remove the tables behind the last stage's result, which is stored by now, and note those behind this one's."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_tables(spark, _left)
        with tables_made() as made:
            result = stage(spark, docs, data_dir)
        _left.extend(made)
        return result

    return run_stage


@cleaned
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the labels table sets their cutoffs."""
    return reject_poor(docs, table(spark, data_dir, "labels"))


@cleaned
def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word n-grams, similarity from 0.8)."""
    return one_per_group(docs, size=5, percent=80)


@cleaned
def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


@cleaned
def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal(docs)


@cleaned
def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the model in ``TOKENIZER_DIR``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", mask_people),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, last = table(spark, data_dir, "documents"), []
    for name, stage in STAGES:
        with tables_made() as made:
            docs = written(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
        remove_tables(spark, last)
        last = made[-1:]
    return docs
