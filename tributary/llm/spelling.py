"""Spelling variants: words that differ by one letter, led to the most common form.

The vocabulary is compared with itself through a bit-sliced position index. For a tile of
words it holds, for each position and letter, one bit per word. Reading a word letter by
letter keeps two kinds of sets up to date for all words of the tile at once: those without an
error so far, and those with one (a replaced letter, or an inserted one that shifts the
following positions).

Two words with one difference share half of the shorter one, at its start or at its end. So
only words with such a half in common meet in a tile, and very common halves are dealt out
over several tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import join_hashes, text_blocks

#: Words with a common half that one tile holds; more are split into tiles that meet in pairs.
SPLIT_WORDS = 4096
#: Small groups of words are put together up to this size.
TILE_WORDS = 1024
#: Bytes of a word that have a random number of their own for each place.
PLACES = 64
#: Forms lead to words at least this many times as frequent.
FORM_RATIO = 5

_NUMBERS = join_hashes(np.arange(PLACES * 256, dtype=np.uint64), np.uint64(0x5851F42D4C957F2D))
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b == 0xC3 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def letter_runs(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 bytes.

    All of the latter are written as the byte C3 and one more.
    """
    inside = _LETTER[joined]
    inside[1:] |= joined[:-1] == 0xC3
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _run_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run."""
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(before, lengths)
    body = joined[place + np.repeat(starts, lengths)]
    hashes = np.add.reduceat(_NUMBERS[(place % PLACES) * 256 + body], before)
    for i in np.flatnonzero(lengths > PLACES):
        hashes[i] = int.from_bytes(blake2b(joined[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n`` of all words with so many letters and occurrences, A-Z lower-cased.

    Null and empty texts hold no words. Repeated rows count as often as they stand there.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch, text):
                joined = _LOWER[np.frombuffer(b"\n".join(t or b"" for t in texts), np.uint8)]
                starts, ends = letter_runs(joined)
                marks = np.append(0, np.cumsum(joined == 0xC3))
                long = ends - starts - (marks[ends] - marks[starts]) >= least_letters
                starts, ends = starts[long], ends[long]
                if len(starts):
                    _, first, n = np.unique(_run_hashes(joined, starts, ends), return_index=True, return_counts=True)
                    body = joined.tobytes()
                    words = [body[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _meetings(words: DataFrame) -> DataFrame:
    """Each word once for every tile it belongs to: ``unit, side, word, n``.

    A unit is one half of a word with the length of the shorter word; ``side`` tells the two
    tiles of a split group apart.
    """
    halves = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short"))
    half = (F.col("short") / 2).cast("int")
    start = F.concat_ws(" ", "short", F.lit("start"), F.left("word", half))
    end = F.concat_ws(" ", "short", F.lit("end"), F.right("word", half))
    placed = halves.select("word", "n", F.explode(F.array(start, end)).alias("half"))
    crowded = placed.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / SPLIT_WORDS).cast("int").alias("tiles")).where("tiles > 1")
    dealt = placed.join(crowded, "half", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return dealt.select("*", other.alias("other")).select(
        F.concat_ws(" ", "half", F.least("tile", "other"), F.greatest("tile", "other")).alias("unit"),
        F.when(F.col("tile") == F.col("other"), 0).when(F.col("tile") < F.col("other"), 1).otherwise(2).alias("side"),
        "word",
        "n",
    )


def near_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions of words where the second has one letter replaced or inserted.

    A replaced letter gives both orders of a pair, an inserted one only that from the shorter
    word to the longer.
    """
    letters = np.array(words)
    width = letters.itemsize // 4
    grid = np.zeros((len(words), width + 2), np.uint32)
    grid[:, :width] = letters.view(np.uint32).reshape(len(words), width)
    size = (grid != 0).sum(1)
    alphabet, codes = np.unique(grid, return_inverse=True)
    codes = codes.reshape(grid.shape)

    def sets(member: np.ndarray) -> np.ndarray:
        """Bits along the first axis as 64-word machine words, now along the last."""
        packed = np.packbits(np.moveaxis(member, 0, -1), axis=-1)
        padded = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)])
        return np.ascontiguousarray(padded).view(np.uint64)

    at = [sets(codes[:, p, None] == np.arange(len(alphabet))) for p in range(width + 2)]
    lengths = sets(size[:, None] == np.arange(width + 2))
    exact = np.repeat(sets(np.ones(len(words), bool))[None], len(words), 0)
    replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
    for p in range(width + 1):
        here, next_one = at[p][codes[:, p]], at[p + 1][codes[:, p]]
        inserted = (inserted | exact) & next_one
        replaced = replaced & here | exact & ~here
        exact = exact & here
    found = replaced & lengths[size] | inserted & lengths[size + 1]
    return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1)[:, : len(words)])


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``word, n`` that differ by exactly one inserted,
    deleted or replaced letter. Each ordered pair comes once. Words have two letters or more."""

    def compare(units: list[str], sides: list[int], texts: list[str], counts: list[int]) -> pa.RecordBatch:
        left, right = near_words(texts)
        pairs = []
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            if units[a] != units[b] or (sides[a] == sides[b] != 0):
                continue
            short, kind, _ = units[a].split(" ", 2)
            half = int(short) // 2
            # A pair with both halves in common is taken at the start, one of two longer words elsewhere.
            if min(len(texts[a]), len(texts[b])) != int(short) or (kind == "end" and texts[a][:half] == texts[b][:half]):
                continue
            pairs.append((texts[a], texts[b], counts[b]))
            if len(texts[a]) != len(texts[b]):
                pairs.append((texts[b], texts[a], counts[a]))
        word, near, n = zip(*pairs, strict=True) if pairs else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())], ["word", "near", "near_n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str, int, str, int]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(held) >= TILE_WORDS and row[0] != held[-1][0]:
                    yield compare(*map(list, zip(*held, strict=True)))
                    held = []
                held.append(row)
        if held:
            yield compare(*map(list, zip(*held, strict=True)))

    met = _meetings(words).repartition("unit").sortWithinPartitions("unit")
    return met.mapInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of each word end.

    A form is several times as frequent as its word, so no chain has over 32 links, and
    doubling the steps five times reaches every end.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    for _ in range(5):
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_ahead"))
        further = stored(steps.join(ahead, "root", "left"), "spelling-roots")
        steps = further.select("word", F.coalesce("_ahead", "root").alias("root"))
        if further.where("_ahead is not null").isEmpty():
            break
    return steps


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``word, n``.

    ``form`` is the most frequent word one letter away (ties: the first in code-point order) if
    it's at least five times as frequent, else null; ``root`` is the end of the chain of forms,
    the word itself without one. ``n_near`` counts the words one letter away.
    """
    words = stored(words, "spelling-words")
    best = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    frequent = -F.col("best.n") >= FORM_RATIO * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
