"""Word splitting and hashing of document batches, shared by the operators.

Two word definitions are used. *Plain* words are the runs between ASCII white
space, unchanged. *Normalised* words are runs of ASCII letters, digits and any
non-ASCII characters, with A-Z lower-cased. Both work on the UTF-8 bytes, where
an ASCII byte never occurs inside another character.

Hashing turns a block of documents into one array of 64-bit word hashes, so that
windows of consecutive words are hashed for all documents of a block at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

PLAIN_WORD = re.compile(r"[^\x20\x09-\x0D]+")
NORMALISED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
def _separators(blank: str, fold: bool) -> bytes:
    """A byte table that turns separators into blanks and, on demand, A-Z into a-z."""
    separator = re.compile(blank.encode())
    return bytes(32 if separator.match(bytes([c])) else c + 32 if fold and 65 <= c <= 90 else c for c in range(256))


PLAIN = _separators(r"[\x20\x09-\x0D]", False)
FOLDED = _separators(r"[\x20\x09-\x0D]", True)
NORMALISED = _separators(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", True)
#: Text bytes handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 19
#: Bytes of a word that are hashed by their place; a longer word is hashed in pieces.
PLACES = 64


def plain_words(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def normalised_words(text: bytes | None) -> list[bytes]:
    return text.translate(NORMALISED).split() if text else []


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch into runs of rows with about ``BLOCK_BYTES`` of text each."""
    texts = batch.column(column).cast(pa.binary()).to_pylist()
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= BLOCK_BYTES or end == len(texts):
            yield batch.slice(start, end - start), texts[start:end]
            start, size = end, 0


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its two parts; order matters."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


#: A random number for each byte at each place of a word; blanks count nothing.
_NUMBERS = join_hashes(np.arange(PLACES * 256, dtype=np.uint64), np.uint64(0x2545F4914F6CDD1D))
_NUMBERS[32::256] = 0


def hash_words(texts: list[bytes | None], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each document.

    A word's hash is the sum of one random number for each of its bytes and their places,
    which is computed for all documents at once. ``table`` says what separates words.
    """
    parts = [(t or b"").translate(table) for t in texts]
    joined = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
    inside = joined != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(joined) and inside[0]:
        starts = np.append(0, starts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    lengths = np.diff(np.append(starts, len(joined)))
    place = np.arange(starts[0], len(joined), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    body = joined[starts[0] :]
    hashes = np.add.reduceat(_NUMBERS[(place % PLACES) * 256 + body], starts - starts[0])
    for i in np.flatnonzero(lengths > PLACES):
        word = joined[starts[i] : starts[i] + lengths[i]].tobytes().rstrip(b" ")
        if len(word) > PLACES:
            pieces = [word[at : at + PLACES] for at in range(0, len(word), PLACES)]
            hashes[i : i + 1] = reduce(join_hashes, np.split(hash_words(pieces, table)[0], len(pieces)))
    return hashes, counts


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive items; item i starts run i.

    Runs are built from runs of 1, 2, 4, ... items, so the cost grows with the
    logarithm of ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, part, width = None, 0, hashes, 1
    while True:
        if size & width:
            piece = part[done : done + n]
            out = piece if out is None else join_hashes(out, piece)
            done += width
        if done == size:
            return out
        part = join_hashes(part[:-width], part[width:])
        width *= 2


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each run of ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, values.dtype)
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:n], values[size - width : size - width + n])


def document_of_windows(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For windows of ``size`` words over concatenated documents: the starts that
    stay inside one document, and the document of each."""
    per_document = np.maximum(counts - size + 1, 0)
    document = np.repeat(np.arange(len(counts)), per_document)
    first = np.cumsum(counts) - counts
    before = np.cumsum(per_document) - per_document
    return np.arange(len(document)) - before[document] + first[document], document


def cut_words(text: str, spans: list[tuple[int, int]], word: re.Pattern[str]) -> str:
    """The text without the words of the spans ``(start, end)``, which are disjoint and
    in order. What stood around a cut is kept apart by a line break."""
    places = [m.span() for m in word.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]].rstrip())
        at = places[end - 1][1]
    kept.append(text[at:].lstrip())
    return "\n".join(part for part in kept if part)
