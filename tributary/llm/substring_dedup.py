"""Substring deduplication by seed and extend.

Seeds: of all 10-word runs inside a window of ``length`` words, the one with the smallest
hash is the window's anchor (winnowing). Equal windows have equal anchors, so documents
that share a passage of ``length`` words meet in a join on anchors. Consecutive windows
with the same anchor form a stretch.

Extension: a stretch is compared as a whole first, from the first word of its first window
to the last word of its last. Where an earlier document has the same stretch, all of it is
repeated. Only the first document of each different stretch of a shared anchor is compared
further, window by window, which finds where exactly the match begins and ends.

Repeated windows that touch are merged, which gives the maximal repeats. Nothing is paired
within a group: every comparison is with the smallest document id of an equal hash pair
(window and anchor, 128 bits).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import (
    PLAIN,
    PLAIN_WORD,
    join_hashes,
    cut_words,
    document_of_windows,
    hash_words,
    plain_words,
    text_blocks,
    window_hashes,
    window_minima,
)

LENGTH = 50
SEED_WORDS = 10


def _windows(texts: list[bytes | None], length: int):
    """Of each window in a block of documents: document, start, hash and anchor."""
    seed = min(SEED_WORDS, length)
    words, counts = hash_words(texts, PLAIN)
    starts, document = document_of_windows(counts, length)
    anchors = window_minima(window_hashes(words, seed), length - seed + 1)
    first = np.cumsum(counts) - counts
    return document, starts - first[document], window_hashes(words, length)[starts], anchors[starts]


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, stretch, doc, first, last``: runs of windows with one anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, "text"):
                document, start, window, anchor = _windows(texts, length)
                if not len(start):
                    continue
                # A stretch has fewer windows than a window has words, so that its first
                # and its last window together hold all of its words.
                new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(document) != 0)) + 1
                opens = np.concatenate([[0], new])
                sizes = np.diff(np.append(opens, len(anchor)))
                pieces = -(-sizes // length)
                opens = np.repeat(opens, pieces) + length * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                closes = np.append(opens[1:], len(anchor)) - 1
                whole = join_hashes(join_hashes(window[opens], window[closes]), (closes - opens).astype(np.uint64))
                ids = rows.column("doc").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[opens].view(np.int64)),
                        pa.array(whole.view(np.int64)),
                        pa.array(ids[document[opens]]),
                        pa.array(start[opens].astype(np.int32)),
                        pa.array(start[closes].astype(np.int32)),
                    ],
                    ["anchor", "stretch", "doc", "first", "last"],
                )

    return docs.mapInArrow(find, "anchor long, stretch long, doc long, first int, last int")


def _repeated_windows(docs: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """``doc, first, last`` of windows that an earlier document has too, looking only at
    the windows of the given stretches."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, "text"):
                document, start, window, anchor = _windows(texts, length)
                wanted = np.zeros(len(start) + 1, np.int64)
                base = np.searchsorted(document, np.arange(len(texts)))
                places = rows.column("places")
                owner = np.repeat(base, places.value_lengths().to_numpy(zero_copy_only=False))
                flat = places.flatten()
                np.add.at(wanted, owner + flat.field("first").to_numpy(), 1)
                np.add.at(wanted, owner + flat.field("last").to_numpy() + 1, -1)
                at = np.flatnonzero(np.cumsum(wanted[:-1]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window[at].view(np.int64)),
                        pa.array(anchor[at].view(np.int64)),
                        pa.array(rows.column("doc").to_numpy()[document[at]]),
                        pa.array(start[at].astype(np.int32)),
                    ],
                    ["window", "anchor", "doc", "first"],
                )

    places = stretches.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    windows = stored(docs.join(places, "doc").mapInArrow(expand, "window long, anchor long, doc long, first int"), "windows")
    earliest = windows.groupBy("window", "anchor").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest"))
    shared = earliest.where("earliest < latest").drop("latest")
    return windows.join(shared, ["window", "anchor"]).where("earliest < doc").select("doc", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Words that stand in a run of ``length`` words which also starts in a document with
    a smaller id: ``key, spans array<struct<first, last>>``.

    ``first`` and ``last`` are the first and last window of a repeated stretch; it covers
    the words from ``first`` to ``last + length - 1``. Documents without repeats, and
    those with fewer than ``length`` words or no text, have no row. Ids must be unique;
    a run that recurs only within one document isn't a repeat.
    """
    plain = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    stretches = _stretches(plain, length)
    earliest = stretches.groupBy("anchor", "stretch").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest"))
    seeds = earliest.groupBy("anchor").agg(
        F.min("earliest").alias("leader"), F.max("latest").alias("last_doc"), F.count("*").alias("variants")
    )
    shared = earliest.drop("latest").join(seeds.where("leader < last_doc").select("anchor", "variants"), "anchor")
    met = stretches.join(shared, ["anchor", "stretch"]).where("earliest < doc or variants > 1")
    met = stored(met.select("doc", "first", "last", (F.col("earliest") < F.col("doc")).alias("whole")), "stretches")
    whole, partial = (met.where(test).drop("whole") for test in ("whole", "not whole"))
    found = whole.unionByName(_repeated_windows(plain, partial, length))
    return found.groupBy(F.col("doc").alias(key)).agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _covered(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Merge window ranges into disjoint word ranges ``(start, end)``: the maximal repeats."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["first"], s["last"] + length) for s in spans or ()):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _with_spans(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    return docs.join(repeated_spans(docs, key, text, length).withColumnRenamed("spans", "_spans"), key, "left")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents without their repeated words; other columns stay as they are.

    A document of which nothing is left is dropped. Documents without repeats keep their
    text to the letter, null and empty texts included.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("_spans").to_pylist()
            out, keep = batch.column(text).to_pylist(), np.ones(batch.num_rows, bool)
            for i, found in enumerate(spans):
                if found:
                    out[i] = cut_words(out[i], _covered(found, length), PLAIN_WORD)
                    keep[i] = bool(out[i])
            rows = batch.drop_columns(["_spans"])
            at = rows.schema.get_field_index(text)
            yield rows.set_column(at, rows.schema.field(at), pa.array(out, rows.schema.field(at).type)).filter(pa.array(keep))

    marked = _with_spans(docs, key, text, length).select(*docs.columns, "_spans")
    return marked.mapInArrow(cut, docs.schema)


def repeat_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and the SHA-256 of the kept words, joined
    by one blank. A null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, text):
                total, removed, hashes = [], [], []
                for content, found in zip(texts, rows.column("_spans").to_pylist(), strict=True):
                    words = plain_words(content)
                    total.append(len(words))
                    for start, end in reversed(_covered(found, length)):
                        del words[start:end]
                    removed.append(total[-1] - len(words))
                    hashes.append(hashlib.sha256(b" ".join(words)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(hashes, pa.string())],
                    [key, "n_words", "n_removed", "kept_sha256"],
                )

    kind = docs.schema[key].dataType.simpleString()
    marked = _with_spans(docs.select(key, text), key, text, length)
    return marked.mapInArrow(digest, f"`{key}` {kind}, n_words long, n_removed long, kept_sha256 string")
