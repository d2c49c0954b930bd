"""N-gram Jaccard join: groups of documents whose shingle sets overlap by 0.75 or more.

Two sets of that similarity share a token within a short prefix, whatever global order the
tokens are sorted by. Candidates must pass several such orders:

1. Order by hash. All documents show the tokens with small hashes. A document of whose shown
   tokens too many stand nowhere else can't have a partner and drops out.
2. Order by rarity, counted among the documents that remain. Tokens of one document only come
   first and use up the prefix; passages that thousands of documents share come last and stay
   out of it. Documents that share a prefix token at fitting places are candidates.
3. Further hash orders. A candidate pair must also share a prefix token under each of them
   before its sets are compared in full.

Only connectivity is asked for, so a group of n candidates isn't expanded into n * n pairs.
Each group's documents are compared with one *hub* first (the one with the fewest tokens of
its own). After that, only documents that are still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import components
from tributary.llm.storage import stored
from tributary.llm.words import FOLDED, hash_words, text_blocks, window_hashes
from tributary.operators.sizing import broadcast_if_small

WORDS = 5
#: Similarity as parts of 100, so that the threshold is tested in whole numbers.
PERCENT = 75
#: Documents with more shingles than this show only tokens whose hash is in the lowest third.
SHOW_ALL = 200
SHOWN = np.uint64((1 << 64) // 3)
#: Ids of surviving documents that are sent to every task; with more, texts are joined by id.
SENT_IDS = 2_000_000


def _sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document."""
    words, counts = hash_words(texts, FOLDED)
    shingles = window_hashes(words, size)
    out, at = [], 0
    for count in counts:
        own = shingles[at : at + count - size + 1] if count >= size else window_hashes(words[at : at + count], count) if count else words[:0]
        out.append(np.unique(own))
        at += count
    return out


def _needed(n: int, percent: int) -> int:
    """Tokens that a set of ``n`` must share with any partner."""
    return -(-n * percent // 100)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """``doc, n`` (set size) and a 128-bit fingerprint of the set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, "text"):
                sets = _sets(texts, size)
                spread = [s * np.uint64(0x9E3779B97F4A7C15) for s in sets]
                marks = [
                    np.array([x.sum(dtype=np.uint64) for x in kind], np.uint64).view(np.int64)
                    for kind in (sets, [s ^ (s >> np.uint64(29)) for s in spread])
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, marks)], ["doc", "n", "mark_a", "mark_b"]
                )

    return docs.mapInArrow(profile, "doc long, n long, mark_a long, mark_b long")


def _packed(values: np.ndarray) -> bytes:
    """64-bit values as bytes, first all lowest bytes, then all second ones, and so on.

    High bytes of ids and of shortened hashes hardly change, so they compress to nothing.
    """
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    parts = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(kind).ravel() for b in column.to_pylist() if b is not None]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _dealt(by: np.ndarray, columns: dict[str, np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    """One row for each value of ``by`` with the packed values that belong to it."""
    order = np.argsort(by, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(by[order])) + 1) if len(order) else []
    rows = [{schema.names[0]: int(by[at[0]])} | {name: _packed(values[at]) for name, values in columns.items()} for at in groups]
    return pa.RecordBatch.from_pylist(rows, schema=schema)


_SHOWN_TOKENS = pa.schema([("part", pa.int64()), ("tokens", pa.binary()), ("docs", pa.binary()), ("shared", pa.binary()), ("need", pa.binary())])
_COUNTS = pa.schema([("part", pa.int64()), ("docs", pa.binary()), ("shared", pa.binary()), ("need", pa.binary())])


def _announced(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, ...]:
    """What a batch shows to others, and what it can settle itself.

    Returns tokens and their documents (-1: only to tell others that the token exists), and
    for each document the tokens found shared within the batch and the number it needs.
    """
    tokens, owners, need = [], [], []
    for number, own in enumerate(sets):
        low = own[: np.searchsorted(own, SHOWN)]
        judged = own if len(own) * 100 <= SHOW_ALL * percent else low
        shown = own if len(own) <= SHOW_ALL else low
        # So many of the judged tokens may stand nowhere else.
        need.append(len(judged) - (len(own) - _needed(len(own), percent)))
        tokens.append(shown)
        owners.append(np.where(np.arange(len(shown)) < len(judged), number, -1))
    token, owner = np.concatenate(tokens), np.concatenate(owners)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    first = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.empty(0, np.int64)
    sizes = np.diff(np.append(first, len(token)))
    many = sizes > 1
    shared = np.bincount(owner[np.repeat(many, sizes) & (owner >= 0)], minlength=len(docs))
    # A token of several documents is sent twice without a document: enough to tell others.
    single = np.where(many | (owner[first] < 0), -1, docs[owner[first]])
    return np.append(token[first], token[first[many]]), np.append(single, np.full(int(many.sum()), -1)), shared, np.array(need)


def _with_company(sets: DataFrame, percent: int, parts: int, read: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, list[np.ndarray]]]]) -> DataFrame:
    """``doc`` of the sets that may have a partner by the tokens they show (first order).

    Tokens travel in blocks: of each batch, those of one hash range form one row. Tokens of
    several documents of a batch are settled at once and only announced, so a token of very
    many documents stays a small part of any task's input.
    """
    counters = max(1, parts // 8)

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [(d, s) for d, s in read(batch) if len(d)]
            if blocks:
                docs, sets_ = np.concatenate([d for d, _ in blocks]), [s for _, block in blocks for s in block]
                token, owner, shared, need = _announced(docs, sets_, percent)
                # Within its part, 40 bits tell a token from others. Should two be taken for one,
                # a document stays that could have gone; none is lost.
                mixed = token * np.uint64(0xD6E8FEB86659FD93)
                part = (mixed >> np.uint64(40)).astype(np.int64) % parts
                yield _dealt(part, {"tokens": mixed & np.uint64((1 << 40) - 1), "docs": owner}, _SHOWN_TOKENS)
                yield _dealt(docs % parts, {"docs": docs, "shared": shared, "need": need}, _SHOWN_TOKENS)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            shown = pc.is_valid(batch.column("tokens"))
            counted = batch.filter(pc.invert(shown))
            columns = {name: _unpacked(counted.column(name), np.int64) for name in ("docs", "shared", "need")}
            yield _dealt(columns["docs"] // parts % counters, columns, _COUNTS)
            batch = batch.filter(shown)
            tokens.append(_unpacked(batch.column("tokens"), np.uint64))
            owners.append(_unpacked(batch.column("docs"), np.int64))
        token, owner = np.concatenate(tokens), np.concatenate(owners)
        order = np.argsort(token)
        token, owner = token[order], owner[order]
        same = token[1:] == token[:-1]
        found = owner[np.append(same, False) | np.append(False, same)] if len(token) else owner
        doc, shared = np.unique(found[found >= 0], return_counts=True)
        yield _dealt(doc // parts % counters, {"docs": doc, "shared": shared, "need": np.full(len(doc), np.iinfo(np.int64).min)}, _COUNTS)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[np.empty(0, np.int64)] for _ in range(3)]
        for batch in batches:
            for column, name in zip(columns, ("docs", "shared", "need"), strict=True):
                column.append(_unpacked(batch.column(name), np.int64))
        docs, shared, need = map(np.concatenate, columns)
        doc, at = np.unique(docs, return_inverse=True)
        least = np.full(len(doc), np.iinfo(np.int64).min)
        np.maximum.at(least, at, need)
        yield pa.RecordBatch.from_arrays([pa.array(doc[np.bincount(at, shared, len(doc)) >= least])], ["doc"])

    shown = sets.mapInArrow(show, "part long, tokens binary, docs binary, shared binary, need binary")
    met = shown.repartition(parts, "part").mapInArrow(meet, "part long, docs binary, shared binary, need binary")
    return met.repartition(counters, "part").mapInArrow(decide, "doc long")


def _sets_of_texts(size: int) -> Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, list[np.ndarray]]]]:
    def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        for rows, texts in text_blocks(batch, "text"):
            pairs = [(d, s) for d, s in zip(rows.column("doc").to_pylist(), _sets(texts, size), strict=True) if len(s)]
            yield np.array([d for d, _ in pairs], np.int64), [s for _, s in pairs]

    return read


def _stored_sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    yield batch.column("doc").to_numpy(), [s.view(np.uint64) for s in _arrays(batch.column("tokens"))]


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    """``doc, n, tokens``: whole sets as sorted 64-bit hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, "text"):
                sets = _sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                    ["doc", "n", "tokens"],
                )

    return docs.mapInArrow(build, "doc long, n long, tokens array<long>")


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``token, doc, n, own, place``: tokens of each set's prefix in order of rarity (second
    order). ``own``: tokens that no other set has; they come first."""
    tokens = sets.select("doc", "n", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = tokens.join(counts, "token").groupBy("doc", "n").agg(F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("common"))
    length = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1
    return (
        ranked.withColumn("own", F.col("n") - F.size("common"))
        .withColumn("left", (length - F.col("own")).cast("int"))
        .where("left > 0")
        .select("doc", "n", "own", F.posexplode(F.slice("common", 1, F.col("left"))).alias("at", "entry"))
        .select("doc", "n", "own", F.col("entry.token").alias("token"), (F.col("own") + F.col("at") + 1).alias("place"))
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, after further prefix orders."""
    sides = [sets.select(F.col("doc").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab"]

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(x, y, percent) for x, y in zip(_arrays(batch.column("a_tokens")), _arrays(batch.column("b_tokens")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(test, "a long, b long")


def _arrays(column: pa.ListArray) -> list[np.ndarray]:
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(), ends[:-1]) if len(ends) else []


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Exact test of two sets in ascending order as unsigned hashes.

    Their lowest and their highest hashes are prefixes under two more global orders.
    """
    p, q = (len(s) - _needed(len(s), percent) + 1 for s in (x, y))
    if not len(np.intersect1d(x[:p], y[:q], True)) or not len(np.intersect1d(x[-p:], y[-q:], True)):
        return False
    both = len(np.intersect1d(x, y, True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _candidates_left(prefixes: DataFrame, labels: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a prefix token at fitting places but aren't in one component yet."""

    def least(n: Column, m: Column) -> Column:
        return F.ceil((n + m) * percent / F.lit(100 + percent))

    label = F.coalesce("component", "doc")
    rows = prefixes.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("label", label).drop("component")
    groups = rows.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("n").alias("smallest"))
    hub = hubs.select("token", F.col("hub").alias("doc")).join(rows.select("token", "doc", F.col("label").alias("main")), ["token", "doc"]).drop("doc")
    mixed = rows.join(groups.where("low < high").join(hub, "token").select("token", "main", "smallest"), "token")
    fits = F.col("place") <= F.col("n") - least(F.col("n"), F.col("smallest")) + 1
    ours = mixed.where(fits)
    outside = ours.where("label <> main").select("token", *[F.col(c).alias(f"{c}_x") for c in ("doc", "n", "place", "label")])
    alpha = least(F.col("n"), F.col("n_x"))
    met = outside.join(ours, "token").where(
        (F.col("label") != F.col("label_x")) & (F.col("place") <= F.col("n") - alpha + 1) & (F.col("place_x") <= F.col("n_x") - alpha + 1)
    )
    return met.select(F.least("doc", "doc_x").alias("a"), F.greatest("doc", "doc_x").alias("b")).distinct()


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` of every document.

    Shingles are runs of ``words`` words with A-Z lower-cased; a shorter text is one shingle.
    Documents are linked when 100 * common >= ``percent`` * united shingles;
    ``component_id`` is the smallest id reachable by links. Texts without words, null
    included, have no shingles and stay alone. Ids must be unique.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    profiles = stored(_profiles(plain, words), "profiles")
    # Documents with equal sets are represented by the first of them from here on.
    same = ["n", "mark_a", "mark_b"]
    first = profiles.where("n > 0").groupBy(*same).agg(F.min("doc").alias("first"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * docs.rdd.getNumPartitions())
    alive = _with_company(plain, percent, parts, _sets_of_texts(words)).join(first.select(F.col("first").alias("doc")), "doc", "left_semi")
    alive = broadcast_if_small(stored(alive, "survivors"), SENT_IDS)
    sets = stored(_set_table(plain.join(alive, "doc", "left_semi"), words), "sets")
    # Without the copies and the documents that dropped out, more of the rest stand alone.
    alive = broadcast_if_small(stored(_with_company(sets, percent, parts, _stored_sets), "survivors"), SENT_IDS)
    prefixes = stored(_prefixes(sets.join(alive, "doc", "left_semi"), percent), "prefixes")
    hubs = prefixes.groupBy("token").agg(F.min(F.struct("own", "doc")).alias("least"), F.count("*").alias("size"))
    hubs = hubs.where("size > 1").select("token", F.col("least.doc").alias("hub"))
    spokes = prefixes.join(hubs, "token").where("doc <> hub").select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct()
    links = stored(_verify(spokes, sets, percent), "links")
    rest = _verify(_candidates_left(prefixes, components(links), hubs, percent), sets, percent)
    groups = components(links.unionByName(rest))
    members = profiles.join(first, same, "left").select("doc", "n", F.coalesce("first", "doc").alias("node")).join(groups, "node", "left")
    return members.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of similar ones, that with the smallest id, unchanged."""
    kept = similar_groups(docs, key, text).where(F.col(key) == F.col("component_id")).select(key)
    return docs.join(kept, key, "left_semi")
