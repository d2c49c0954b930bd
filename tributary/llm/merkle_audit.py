"""Fixity audit of WARC replicas with Merkle trees over offset ranges.

A record's leaf is the hash of its bytes. A node covers an ordered range of offsets
of one archive file: at level 0 a span of ``leaf_span`` bytes, above it ``fan_out``
nodes of the level below, up to one root per file. A node's hash is taken over its
children in offset order, so two replicas agree on a file exactly when their roots do.
The audit compares roots and then follows only the branches that differ, down to the
records that are missing, added or changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF_SPAN = 1 << 20
FAN_OUT = 64


def leaves(records: DataFrame, file: str = "file", offset: str = "offset", record: str = "record") -> DataFrame:
    """``file, offset, digest`` of each record, its fixity manifest.

    A null record hashes like no other record; rows with the same file and offset
    are taken together, in the order of their hashes.
    """
    digest = F.coalesce(F.sha2(F.col(record).cast("binary"), 256), F.lit("null"))
    return (
        records.select(F.col(file).alias("file"), F.col(offset).cast("long").alias("offset"), digest.alias("digest"))
        .groupBy("file", "offset")
        .agg(F.array_join(F.array_sort(F.collect_list("digest")), "").alias("digest"))
    )


def _combined(place: str, digest: str) -> Column:
    ordered = F.array_sort(F.collect_list(F.struct(place, digest)))
    text = F.transform(ordered, lambda x: F.concat_ws(":", x[place].cast("string"), x[digest]))
    return F.sha2(F.array_join(text, ","), 256)


def tree(manifest: DataFrame, levels: int, leaf_span: int = LEAF_SPAN, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """Nodes ``file, node, digest`` of each level, from spans of records to roots.

    Each level is kept once it is hashed, so the next one and the audit don't hash it again.
    """
    spans = manifest.withColumn("node", F.floor(F.col("offset") / leaf_span))
    nodes = [spans.groupBy("file", "node").agg(_combined("offset", "digest").alias("digest")).checkpoint()]
    for _ in range(levels - 1):
        parents = nodes[-1].withColumn("parent", F.floor(F.col("node") / fan_out))
        hashed = parents.groupBy("file", "parent").agg(_combined("node", "digest").alias("digest"))
        nodes.append(hashed.withColumnRenamed("parent", "node").checkpoint())
    return nodes


def levels_for(size: int, leaf_span: int = LEAF_SPAN, fan_out: int = FAN_OUT) -> int:
    """Levels until one node covers ``size`` bytes."""
    levels, covered = 1, leaf_span
    while covered <= size:
        covered *= fan_out
        levels += 1
    return levels


def _differing(ours: DataFrame, theirs: DataFrame, place: str) -> DataFrame:
    """``file, place, ours, theirs`` where the hashes differ or one side is missing."""
    theirs = theirs.select(F.col("file").alias("_file"), F.col(place).alias("_place"), F.col("digest").alias("theirs"))
    same = F.col("file").eqNullSafe(F.col("_file")) & F.col(place).eqNullSafe(F.col("_place"))
    return (
        ours.withColumnRenamed("digest", "ours")
        .join(theirs, same, "full_outer")
        .where(~F.col("ours").eqNullSafe(F.col("theirs")))
        .select(F.coalesce("file", "_file").alias("file"), F.coalesce(place, "_place").alias(place), "ours", "theirs")
    )


def audit(our_records: DataFrame, their_records: DataFrame, leaf_span: int = LEAF_SPAN, fan_out: int = FAN_OUT) -> DataFrame:
    """Records ``file, offset, record`` in which two replicas differ.

    Returns ``file, offset, fault`` with fault ``missing`` (in ours only), ``added``
    (in theirs only) or ``changed``. Equal replicas give no row. Records are read and hashed
    once; from then on only the stored manifests are used.
    A null file or offset is a place like any other: its records are compared and reported too.
    """
    ours, theirs = leaves(our_records).checkpoint(), leaves(their_records).checkpoint()
    last = ours.unionByName(theirs).agg(F.max("offset")).first()[0] or 0
    levels = levels_for(last, leaf_span, fan_out)
    our_tree, their_tree = (tree(m, levels, leaf_span, fan_out) for m in (ours, theirs))
    branches = _differing(our_tree[-1], their_tree[-1], "node").select("file", "node").checkpoint()
    for our_level, their_level in zip(our_tree[-2::-1], their_tree[-2::-1], strict=True):
        below = [_below(level, branches, F.floor(F.col("node") / fan_out)) for level in (our_level, their_level)]
        branches = _differing(*below, "node").select("file", "node").checkpoint()
    records = [_below(m, branches, F.floor(F.col("offset") / leaf_span)) for m in (ours, theirs)]
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return _differing(*records, "offset").select("file", "offset", fault.alias("fault"))


def _below(nodes: DataFrame, branches: DataFrame, parent: Column) -> DataFrame:
    """The children of differing branches."""
    wanted = branches.select(F.col("file").alias("_file"), F.col("node").alias("_branch"))
    inside = F.col("file").eqNullSafe(F.col("_file")) & F.col("_parent").eqNullSafe(F.col("_branch"))
    return nodes.withColumn("_parent", parent).join(wanted, inside, "left_semi").drop("_parent")
