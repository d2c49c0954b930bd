"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet, and returns
those that it keeps. ``run`` applies all of them to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontamination, jaccard_join, pu_quality, source_mixing, substring_dedup
from tributary.llm.storage import stored
from tributary.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _counted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with texts that a stage has shortened."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return pu_quality.keep_good(docs, _table(spark, tables_dir, "labels"))


def first_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.first_of_groups(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has too."""
    return _counted(substring_dedup.remove_repeats(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without benchmark passages."""
    return _counted(decontamination.remove_contamination(docs, _table(spark, tables_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their place in a mixture that follows tempered source weights."""
    return source_mixing.mix(docs, source_mixing.tempered_weights(docs))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", first_of_similar),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("source mixture", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over ``<tables_dir>/documents.parquet``."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
