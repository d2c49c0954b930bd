"""Quality rules from how well a public tokenizer fits a text.

A vocabulary learned from ordinary text cuts such text into few, varied tokens. Markup
remains, shouted lines, random letters and wrongly decoded characters need more tokens for a
character, fall back to single bytes, or repeat few tokens. What is usual depends on the
language and on the length of a text, so the limits are taken from the corpus itself: from
the quartiles of each measure over all texts of the same language and similar length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import PLAIN, document_of_windows, hash_words, join_hashes, text_blocks, window_hashes

#: How the vocabularies' own tokenizer cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that are tokenized at once; longer texts are cut at white space.
PIECE_BYTES = 1 << 20
#: Texts of fewer words fail, as do those with a greater share of words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW = 3
#: How many times the distance between the quartiles a measure may lie outside of them, and
#: the least such distance as a share of the median, for corpora of nearly equal texts.
REACH = 3.0
LEAST_SPREAD = 0.02

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "fragment_share", "token_entropy"]
_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"


class Vocabulary:
    """A byte-level vocabulary, read from the text of its rank file."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        #: Tokens that are only a part of a character, or of two.
        self.fragment = np.zeros(max(tokens.values()) + 1, bool)
        for token, rank in tokens.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                self.fragment[rank] = True

    def tokens(self, text: bytes) -> np.ndarray:
        pieces, start = [], 0
        while start < len(text):
            end = start + PIECE_BYTES
            if end < len(text):
                blank = max(text.rfind(bytes([c]), start + 1, end) for c in _SPACES)
                end = blank if blank > 0 else end
            pieces.append(self._encoding.encode_to_numpy(text[start:end].decode(errors="replace")))
            start = end
        return np.concatenate(pieces) if pieces else np.empty(0, np.uint32)

    def measure(self, text: bytes) -> tuple[int, float, float, float]:
        """Number of tokens, characters per token, share of fragments and entropy in bits."""
        tokens = self.tokens(text)
        if not len(tokens):
            return 0, 0.0, 0.0, 0.0
        share = np.unique(tokens, return_counts=True)[1] / len(tokens)
        chars = len(text.decode(errors="replace"))
        return len(tokens), chars / len(tokens), float(self.fragment[tokens].mean()), float(-(share * np.log2(share)).sum())


def repeated_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those of them in a window of three that the text has twice or more."""
    hashes, counts = hash_words(texts, PLAIN)
    starts, document = document_of_windows(counts, WINDOW)
    covered = np.zeros(len(hashes), bool)
    if len(starts):
        windows = join_hashes(window_hashes(hashes, WINDOW)[starts], document.astype(np.uint64))
        _, place, n = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = starts[n[place] > 1]
        for step in range(WINDOW):
            covered[repeated + step] = True
    return counts, np.bincount(np.repeat(np.arange(len(counts)), counts), covered, len(counts)).astype(np.int64)


def _surface(text: bytes) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that equal an earlier line."""
    chars = len(text.translate(None, _SPACES).decode(errors="replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return chars, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines))


def measure(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", group: str = "lang") -> DataFrame:
    """Counts and token measures of each whole text; null texts count as empty.

    ``ranks`` is the content of a rank file: lines of a token in base64 and its number.
    Columns: ``key``, ``group``, those of ``COUNTS``, ``n_tokens`` and those of ``MEASURES``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            for rows, texts in text_blocks(batch, "_text"):
                words, repeated = repeated_words(texts)
                surface = zip(*(_surface(t or b"") for t in texts), strict=True)
                tokens = zip(*(vocabulary.measure(t or b"") for t in texts), strict=True)
                columns = [pa.array(words, pa.int64()), *(pa.array(c, pa.int64()) for c in surface), pa.array(repeated)]
                n_tokens, *measures = tokens
                columns += [pa.array(n_tokens, pa.int64()), *(pa.array(m, pa.float64()) for m in measures)]
                yield pa.RecordBatch.from_arrays([rows.column("_key"), rows.column("_group"), *columns], names)

    names = ["_key", "_group", *COUNTS, "n_tokens", *MEASURES]
    picked = docs.select(F.col(key).alias("_key"), F.col(group).cast("string").alias("_group"), F.col(text).alias("_text"))
    kinds = ", ".join([f"{c} long" for c in [*COUNTS, "n_tokens"]] + [f"{m} double" for m in MEASURES])
    counted = picked.mapInArrow(count, f"_key {docs.schema[key].dataType.simpleString()}, _group string, {kinds}")
    return counted.withColumnsRenamed({"_key": key, "_group": group})


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much, whatever its language."""
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeats


def _length_class() -> Column:
    """Texts of similar length: the number of tokens doubles from class to class."""
    return F.floor(F.log2(F.greatest(F.col("n_tokens"), F.lit(1)))).cast("int")


def bands(measured: DataFrame, group: str = "lang") -> DataFrame:
    """The accepted range of each measure per language and length class: ``<measure>_low``, ``_high``.

    Texts that fail already don't count. Rows without a language form a group of their own.
    """
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in MEASURES]
    found = measured.where(~base_failed()).groupBy(group, _length_class().alias("length_class")).agg(*quartiles)
    limits = []
    for m in MEASURES:
        first, middle, third = (F.col(m)[i] for i in range(3))
        reach = REACH * F.greatest(third - first, LEAST_SPREAD * F.greatest(middle, F.lit(0.5)))
        limits += [(first - reach).alias(f"{m}_low"), (third + reach).alias(f"{m}_high")]
    return found.select(group, "length_class", *limits)


def judge(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", group: str = "lang") -> DataFrame:
    """The measures of each text with ``base_failed`` and ``kept``.

    A text is kept if it doesn't fail and every measure lies in the band of its language and
    length. Bands are learned from all texts.
    """
    measured = stored(measure(docs, ranks, key, text, group), "token-measures").withColumn("length_class", _length_class())
    limits = bands(measured, group).withColumnsRenamed({group: "_group", "length_class": "_class"})
    same = measured[group].eqNullSafe(limits["_group"]) & (measured["length_class"] == limits["_class"])
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    judged = measured.join(limits, same, "left").withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop("_group", "_class")
