"""Masked pseudo-likelihood of documents under a bidirectional window network.

The network sees the two words on either side of a position, never the word itself, and
predicts it. A document's pseudo-log-likelihood is the sum of these conditional
log-probabilities over all its words.

Every distinct word of the corpus is counted in a Spark table, which grows with the corpus.
From it comes a vocabulary of bounded size, sorted into classes by frequency. The network first
predicts the class of the masked word and then, with a second softmax inside the class, the
word itself. For words too rare for that, their share of the class, counted over the corpus,
takes the place of the second step; the rarest are looked up by a join with the table of counts.

Training covers every document once. In each round, tasks train copies of the current network
on their part of the documents, and the copies are averaged by their number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import NORMALISED, hash_words, text_blocks

#: Most words that tasks hold in memory; all others are in the table of counts only.
KNOWN_WORDS = 1 << 17
#: The most frequent words are classes of their own; the next ones share classes of GROUP words.
SINGLES = 24
GROUPS, GROUP = 16, 64
#: Classes of known words that are too rare to be told apart by context. One more class holds all unknown words.
TAILS = 7
UNKNOWN = SINGLES + GROUPS + TAILS
CLASSES = UNKNOWN + 1
#: Neighbours are seen as words if they are among the most frequent ones, else as classes.
SEEN_WORDS = 1024
OUTSIDE = SEEN_WORDS + CLASSES
#: Units of the hidden layer; the first one is constant.
WIDTH = 12
#: Positions around the masked word that the network sees.
CONTEXT = (-2, -1, 1, 2)
ROUNDS = 4
#: Step size of the first round; later ones take smaller steps.
RATE = 8.0
BATCH = 4096
#: Distinct words that a counting task collects before it passes them on.
COUNTED_AT_ONCE = 1 << 21

_ONES = np.ones(max(CLASSES, GROUP), np.float32)


@dataclass
class Vocabulary:
    """Known words in order of their hashes, and what the network knows of each.

    The arrays have one more entry than ``words``, for all unknown words: ``classes``,
    ``places`` within a class of several predicted words, ``shares`` (the logarithm of the
    word's part of its class, 0 where the network predicts the word) and ``symbols``, as which
    the word is seen by its neighbours. ``masses`` counts the words of each class, ``sizes``
    those of each place in a class.
    """

    words: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    shares: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray, unknown: int) -> Vocabulary:
        """``unknown`` is the number of occurrences of all other words."""
        order = np.lexsort((words, -counts))
        rank = np.empty(len(words) + 1, np.int64)
        rank[order], rank[-1] = np.arange(len(words)), len(words)
        n = np.append(counts, max(unknown, 0.5)).astype(float)
        grouped = rank - SINGLES
        classes = np.where(grouped < 0, rank, SINGLES + grouped // GROUP)
        first_tail = SINGLES + GROUPS * GROUP
        tail = np.flatnonzero(rank[:-1] >= first_tail)
        tail = tail[np.argsort(rank[tail])]
        mass = np.cumsum(n[tail])
        classes[tail] = SINGLES + GROUPS + (np.minimum(mass / mass[-1] * TAILS, TAILS - 1).astype(np.int64) if len(tail) else 0)
        classes[-1] = UNKNOWN
        masses = np.bincount(classes, n, CLASSES)
        shares = np.where(classes >= SINGLES + GROUPS, np.log(n / masses[classes]), 0.0)
        shares[-1] = 0
        places = np.where((classes >= SINGLES) & (classes < SINGLES + GROUPS), grouped % GROUP, 0)
        sizes = np.zeros((GROUPS, GROUP))
        inside = (classes >= SINGLES) & (classes < SINGLES + GROUPS)
        sizes[classes[inside] - SINGLES, places[inside]] = n[inside]
        symbols = np.where(rank < SEEN_WORDS, rank, SEEN_WORDS + classes)
        symbols[-1] = SEEN_WORDS + UNKNOWN
        return cls(words, classes, places, shares, symbols, masses, sizes)

    def find(self, words: np.ndarray) -> np.ndarray:
        """The entry of each word; that of unknown words is the last one."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))


class WindowNetwork:
    """Context words -> hidden layer -> class of the masked word -> word within the class.

    The hidden layer lies between -1 and 1, so the scores stay small enough for ``exp``.
    """

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.seen, self.out, self.inner = self.weights = weights

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, seed: int = 11) -> WindowNetwork:
        """A network that predicts every word by its frequency alone."""
        rng = np.random.default_rng(seed)
        seen = rng.normal(0, 0.3, (len(CONTEXT), OUTSIDE + 1, WIDTH))
        out, inner = np.zeros((WIDTH, CLASSES)), np.zeros((GROUPS, WIDTH, GROUP))
        masses, sizes = vocabulary.masses + 0.01, vocabulary.sizes + 1e-6
        out[0], inner[:, 0] = np.log(masses / masses.sum()), np.log(sizes / sizes.sum(1, keepdims=True))
        return cls([w.astype(np.float32) for w in (seen, out, inner)])

    def forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and class probabilities; ``context`` has a row for each position seen."""
        hidden = np.tanh(sum(table.take(seen, 0) for table, seen in zip(self.seen, context, strict=True)))
        hidden[:, 0] = 1
        chance = hidden @ self.out
        np.exp(chance, out=chance)
        chance /= (chance @ _ONES[:CLASSES])[:, None]
        return hidden, chance

    def within(self, hidden: np.ndarray, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each class of several predicted words: its number, its rows, and their word probabilities."""
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        ends = np.searchsorted(classes[order], np.arange(SINGLES, SINGLES + GROUPS + 1))
        for group in np.flatnonzero(np.diff(ends)):
            rows = order[ends[group] : ends[group + 1]]
            chance = hidden[rows] @ self.inner[group]
            np.exp(chance, out=chance)
            chance /= (chance @ _ONES[:GROUP])[:, None]
            yield group, rows, chance

    def learn(self, context: np.ndarray, classes: np.ndarray, places: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch of masked words."""
        n = len(classes)
        hidden, slope = self.forward(context)
        slope[np.arange(n), classes] -= 1
        back = slope @ self.out.T
        for group, rows, inner in self.within(hidden, classes):
            inner[np.arange(len(rows)), places[rows]] -= 1
            back[rows] += inner @ self.inner[group].T
            inner *= np.float32(rate / 8 / max(len(rows), 32))
            self.inner[group] -= hidden[rows].T @ inner
        slope *= np.float32(rate / n)
        self.out -= hidden.T @ slope
        back *= 1 - hidden * hidden
        cells = np.arange(WIDTH)
        for table, seen in zip(self.seen, context, strict=True):
            total = np.bincount((seen[:, None] * WIDTH + cells).ravel(), back.ravel(), table.size).reshape(table.shape)
            # Rare neighbours take larger steps than their part of the batch would give them.
            table -= rate / 4 * total / np.sqrt(np.maximum(np.bincount(seen, minlength=len(table)), 1) * n)[:, None]

    def log_chances(self, context: np.ndarray, classes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of each masked word, or of its class if the network goes no further."""
        hidden, chance = self.forward(context)
        out = np.log(chance[np.arange(len(classes)), classes])
        for _, rows, inner in self.within(hidden, classes):
            out[rows] += np.log(inner[np.arange(len(rows)), places[rows]])
        return out


def _contexts(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The symbols seen around each word; ``OUTSIDE`` stands for what lies outside its document."""
    reach = max(map(abs, CONTEXT))
    gaps = np.repeat(np.arange(len(counts)) + 1, counts) * reach
    padded = np.full(len(symbols) + reach * (len(counts) + 1), OUTSIDE)
    at = np.arange(len(symbols)) + gaps
    padded[at] = symbols
    return np.stack([padded[at + step] for step in CONTEXT])


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = hash_words(texts, NORMALISED)
    return words.view(np.int64), counts


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each distinct word occurs; words are named by their hashes."""

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        return words, np.bincount(at, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, texts in text_blocks(batch, text):
                parts.append(np.unique(_words(texts)[0], return_counts=True))
                size += len(parts[-1][0])
                if size > COUNTED_AT_ONCE:
                    parts = [packed(parts)]
                    size = len(parts[0][0])
                    if size > COUNTED_AT_ONCE // 2:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, parts[0])], ["word", "n"])
                        parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, packed(parts))], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_vocabulary(counts: DataFrame, known_words: int = KNOWN_WORDS) -> Vocabulary:
    """The most frequent words, at most ``known_words``.

    Words are taken by bands of frequency, so that nothing has to be sorted: all words of a
    band are known or none is.
    """
    band = F.floor(8 * F.log2("n"))
    bands = counts.groupBy(band.alias("band")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    least, size, unknown = None, 0, sum(b.n for b in bands)
    for b in sorted(bands, key=lambda b: -b.band):
        size += b.words
        if size > known_words:
            break
        least, unknown = b.band, unknown - b.n
    known = counts.where(band >= least if least is not None else F.lit(False)).select("word", "n").toArrow()
    words, n = (known.column(c).to_numpy() for c in ("word", "n"))
    order = np.argsort(words)
    return Vocabulary.of(words[order], n[order], unknown)


def train(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = ROUNDS, known_words: int = KNOWN_WORDS
) -> tuple[DataFrame, Vocabulary, WindowNetwork]:
    """Count all words and fit the network on all documents; each takes part in one round."""
    context = docs.sparkSession.sparkContext
    counts = stored(count_words(docs, text), "word-counts")
    vocabulary = choose_vocabulary(counts, known_words)
    network = WindowNetwork.untrained(vocabulary)
    sizes = [w.size for w in network.weights]
    for turn in range(rounds):
        shared = context.broadcast((vocabulary, network.weights))

        def descend(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            known, weights = shared.value
            own, seen = WindowNetwork([w.copy() for w in weights]), 0
            for batch in batches:
                for _, texts in text_blocks(batch, text):
                    words, counts = _words(texts)
                    at = known.find(words)
                    classes, places, around = known.classes[at], known.places[at], _contexts(known.symbols[at], counts)
                    order = np.random.default_rng(len(at)).permutation(len(at))
                    for start in range(0, len(at), BATCH):
                        part = order[start : start + BATCH]
                        own.learn(around[:, part], classes[part], places[part], RATE / (1 + turn))
                    seen += len(at)
            if seen:
                # Cell -1 carries the number of words; cells that didn't change are left out.
                moved = np.concatenate([(a - b).ravel() for a, b in zip(own.weights, weights, strict=True)]).astype(np.float64) * seen
                cells = np.flatnonzero(moved)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(moved[cells], seen))], ["cell", "value"])

        part = docs.where(F.pmod(F.xxhash64(key), F.lit(rounds)) == turn).select(text)
        moved = part.mapInArrow(descend, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        if len(moved):
            flat = np.zeros(sum(sizes) + 1)
            flat[moved.column("cell").to_numpy()] = moved.column("value").to_numpy()
            steps = np.split(flat[:-1] / flat[-1], np.cumsum(sizes)[:-1])
            network = WindowNetwork([(w + s.reshape(w.shape)).astype(np.float32) for w, s in zip(network.weights, steps, strict=True)])
    return counts, vocabulary, network


def score(
    docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, n_words, log_likelihood, per_word`` of every document.

    ``log_likelihood`` is the sum over all words, 0 for a text without words, whose
    ``per_word`` mean is null. Null texts count as empty. A word that ``counts`` lacks is
    taken as one seen half a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network.weights))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        model = WindowNetwork(weights)
        for batch in batches:
            for rows, texts in text_blocks(batch, text):
                words, counts = _words(texts)
                at = known.find(words)
                classes, places, around = known.classes[at], known.places[at], _contexts(known.symbols[at], counts)
                chance = known.shares[at]
                for start in range(0, len(at), 4 * BATCH):
                    part = slice(start, start + 4 * BATCH)
                    chance[part] += model.log_chances(around[:, part], classes[part], places[part])
                document = np.repeat(np.arange(len(counts)), counts)
                total = np.bincount(document, chance, len(counts))
                unknown = at == len(known.words)
                ends = np.append(0, np.cumsum(np.bincount(document[unknown], minlength=len(counts))))
                rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[unknown]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), pa.array(counts), pa.array(total), rare], [key, "n_words", "log_likelihood", "_rare"]
                )

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(key, text).mapInArrow(rate, f"`{key}` {kind}, n_words long, log_likelihood double, _rare array<long>")
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "word-chances")
    share = F.log(F.coalesce("n", F.lit(0.5)) / F.lit(float(vocabulary.masses[UNKNOWN])))
    rare = scored.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(share).alias("_share"))
    total = F.col("log_likelihood") + F.coalesce("_share", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        key, "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    )
