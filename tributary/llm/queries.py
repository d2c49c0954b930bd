"""Corpus jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

Tables are read from ``<tables_dir>/<name>.parquet``: ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels``. Every job covers all rows and whole texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    decontamination,
    exact_topk,
    jaccard_join,
    license_rules,
    pseudo_likelihood,
    pu_quality,
    source_mixing,
    style_tree,
    substring_dedup,
    token_rules,
    whitening,
)
from tributary.sources.tables import table_path

#: Candidate vectors that one task of the top-k search holds.
VECTORS_PER_SHARD = 100_000
#: The vocabulary that measures texts, in the folder of public tokenizers.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Vectors are whitened as integers: this many steps to one, from this zero point.
WHITENING_SCALE = 64
WHITENING_ZERO = 1_000_000
WHITENED_COMPONENTS = 32


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are, given their neighbours."""
    docs = _table(spark, tables_dir, "documents")
    return pseudo_likelihood.score(docs, *pseudo_likelihood.train(docs))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return style_tree.main_text(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th vector the five others with the highest inner product."""
    vectors = exact_topk.quantise(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    shards = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // VECTORS_PER_SHARD))
    found = exact_topk.top_k(vectors, vectors.where("id % 50 = 0"), 5, shards)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of an earlier one, and what is left."""
    return substring_dedup.repeat_digests(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard_join.similar_groups(_table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark items, and in which."""
    found = decontamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in a mixture that follows tempered source weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return source_mixing.mix(docs, source_mixing.tempered_weights(docs))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and statements of each document.

    ``score`` is the confidence of the surest detection, 0 without any.
    """
    found = license_rules.detect(_table(spark, tables_dir, "documents"))
    base = F.transform("base", lambda b: b["label"])
    labels = F.concat(base, F.transform("detections", lambda d: d["label"]))

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["start"])).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(labels).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, and the decision taken on it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    scores = pu_quality.score(docs, pu_quality.fit(docs, labels))
    return scores.select(
        "doc_id",
        pu_quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= pu_quality.LEAST_SCORE).cast("int").alias("predicted"),
    )


def token_quality(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Which documents a public tokenizer and simple counts accept as ordinary text.

    ``tokenizers`` is the folder of the vocabulary files, by default that of the environment
    variable ``TOKENIZER_DIR``.
    """
    ranks = Path(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes()
    judged = token_rules.judge(_table(spark, tables_dir, "documents"), ranks)
    return judged.select("doc_id", *token_rules.COUNTS, "base_failed", "kept", *token_rules.MEASURES)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's components of greatest variance, uncorrelated and of variance one.

    ``deviation`` is null where it doesn't fit a long.
    """
    cells = exact_topk.quantise(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", WHITENING_SCALE)
    moved = cells.withColumn("cells", F.transform("cells", lambda x: x + F.lit(WHITENING_ZERO)))
    whitened = whitening.whitened_vectors(moved, WHITENED_COMPONENTS)
    return whitened.select(
        F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error",
    )
