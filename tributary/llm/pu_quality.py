"""Quality classifier learned from positive and unlabelled documents.

Some documents are known to be good; nothing is known about the rest of the web text, which
is a mixture of good and bad. With the share of good text, the error on bad text can be
written as the error on unlabelled text minus that on good text. Where this difference becomes
negative, the model has begun to learn single documents by heart, and the step is taken the
other way (non-negative risk).

The model is linear over random units, smooth functions of text statistics, and its loss is
squared. So the risk depends on the documents only through the sums of the units and of their
products. Spark adds these up over all good and all unlabelled documents, in one pass; the fit
itself then works on matrices whose size doesn't depend on the corpus.

The share of good text is estimated from the same sums, without any example of bad text: the
mean density ratio of good to unlabelled text, taken over good text, is its inverse.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import plain_words, text_blocks

#: Units of the model; the first one is constant.
UNITS = 96
STEPS = 300
#: How many documents the assumption of small weights counts for. With few examples it outweighs
#: chance differences between them; with many it hardly matters.
PRIOR_DOCUMENTS = 10
#: Scores from which ``keep_good`` keeps a document.
LEAST_SCORE = 0.3
_LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
_CASELESS = bytes(c for c in range(256) if not (65 <= c <= 90 or 97 <= c <= 122))
FEATURES = 16


def features(text: bytes | None) -> list[float]:
    """Statistics of a whole text: length, characters, words, repetition and lines."""
    words = plain_words(text)
    if not words:
        return [0.0] * FEATURES
    n, size = len(words), len(text)
    counts = Counter(words)
    letters = size - len(text.translate(None, _LETTERS))
    cased = len(text.translate(None, _CASELESS)) or 1
    blanks = size - sum(map(len, words))
    lines = text.splitlines()
    top = counts.most_common(3)
    alone = sum(c for w, c in counts.items() if len(w) == 1 and not w.isalnum())
    digits = size - len(text.translate(None, b"0123456789"))
    return [
        np.log1p(n),
        letters / size,
        len(text.translate(None, _NOT_UPPER)) / cased,
        digits / size,
        blanks / size,
        (size - letters - digits - blanks) / size,
        alone / n,
        len(counts) / n,
        len(counts) / n**0.75,
        top[0][1] / n,
        sum(c for _, c in top) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        sum(map(len, counts)) / len(counts) / 10,
        np.log1p(len(lines)),
        len(set(lines)) / max(1, len(lines)),
        (text.count(b".") + text.count(b",")) / n,
    ]


class Units:
    """Random smooth functions of the features, after scaling by those of good documents."""

    def __init__(self, middle: np.ndarray, spread: np.ndarray, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.middle, self.spread = middle, spread + 1e-3
        self.slopes = rng.normal(0, FEATURES**-0.5, (FEATURES, UNITS - 1))
        self.shifts = rng.normal(0, 1, UNITS - 1)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.middle) / self.spread, -8, 8)
        return np.hstack([np.ones((len(x), 1)), np.tanh(scaled @ self.slopes + self.shifts)])


def good_share(good: np.ndarray, n_good: float, inverse: np.ndarray) -> float:
    """Share of good text in unlabelled text.

    ``good`` holds the mean products of units over good text, ``inverse`` the inverse of those
    over unlabelled text. What the mean's own variance adds to its square is taken off again.
    """
    mean = good[0]
    ratio = mean @ inverse @ mean - np.trace(inverse @ (good - np.outer(mean, mean))) / n_good
    return float(np.clip(1 / max(ratio, 1e-9), 0.02, 0.98))


class PositiveUnlabelledModel:
    """Weights of the units with the least non-negative risk.

    Both arguments are sums of products of units, over good and over unlabelled documents.
    As the first unit is constant, their first rows are the sums of the units and their first
    cells the numbers of documents.
    """

    def __init__(self, units: Units, good: np.ndarray, unlabelled: np.ndarray) -> None:
        self.units = units
        n_good = good[0, 0]
        n = min(n_good, unlabelled[0, 0])
        # The second part falls more slowly, since copies make documents seem more than they are.
        ridge = PRIOR_DOCUMENTS / n + 0.1 / np.sqrt(n)
        good, unlabelled = good / n_good, unlabelled / unlabelled[0, 0]
        inverse = np.linalg.inv(unlabelled + ridge * np.eye(UNITS))
        self.prior = good_share(good, n_good, inverse)
        self.weights = np.zeros(UNITS)
        self.weights[0] = 2 * self.prior - 1
        for step in range(STEPS):
            w = self.weights
            # Squared loss: good text should get 1, bad text -1.
            on_good, on_all = good @ w, unlabelled @ w
            bad = (1 + 2 * on_all[0] + w @ on_all) - self.prior * (1 + 2 * on_good[0] + w @ on_good)
            as_bad = unlabelled[0] + on_all - self.prior * (good[0] + on_good)
            slope = self.prior * (on_good - good[0]) + as_bad + ridge * w if bad >= 0 else -as_bad
            self.weights = w - 0.25 * (1 - step / STEPS) * (inverse @ slope)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance that each document is good, from 0 to 1."""
        return np.clip((self.units(x) @ self.weights + 1) / 2, 0, 1)


def held_out(key: Column) -> Column:
    """The fifth of the documents that takes no part in the fit."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def _measured(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_key, _x``: the features of each document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, "_text"):
                x = pa.array([features(t) for t in texts], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows.column("_key"), x], ["_key", "_x"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(measure, f"_key {kind}, _x array<double>")


def _products(measured: DataFrame, units: Units) -> dict[bool, np.ndarray]:
    """Sums of products of units over the good and over the unlabelled documents."""
    upper = np.triu_indices(UNITS)
    shared = measured.sparkSession.sparkContext.broadcast(units)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, UNITS, UNITS))
        for batch in batches:
            x = batch.column("_x").flatten().to_numpy().reshape(-1, FEATURES)
            good = batch.column("_good").to_numpy(zero_copy_only=False).astype(bool)
            for kind in (0, 1):
                own = shared.value(x[good == kind])
                sums[kind] += own.T @ own
        for kind in (0, 1):
            if sums[kind, 0, 0]:
                cells = sums[kind][upper]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), bool(kind))), pa.array(np.arange(len(cells))), pa.array(cells)], ["good", "cell", "value"])

    out = {False: np.zeros((UNITS, UNITS)), True: np.zeros((UNITS, UNITS))}
    for r in measured.mapInArrow(add, "good boolean, cell long, value double").groupBy("good", "cell").agg(F.sum("value").alias("value")).collect():
        i, j = upper[0][r.cell], upper[1][r.cell]
        out[r.good][i, j] = out[r.good][j, i] = r.value
    return out


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality") -> PositiveUnlabelledModel | None:
    """Learn from all documents labelled 1 and all documents without a label.

    The held-out fifth takes no part, nor do documents labelled otherwise: with another number,
    with null or with both 1 and 0. None if there are no good or no unlabelled documents.
    """
    known = labels.groupBy(F.col(key).alias("_key")).agg((F.count_if(F.col(quality) == 1) == F.count("*")).alias("_good"), F.lit(True).alias("_known"))
    measured = _measured(docs.where(F.coalesce(~held_out(F.col(key)), F.lit(True))), key, text).join(known, "_key", "left")
    measured = stored(measured.where("_good or _known is null").select("_x", F.coalesce("_good", F.lit(False)).alias("_good")), "quality-features")
    places = range(FEATURES)
    scale = measured.where("_good").agg(*(f(F.col("_x")[i]) for f in (F.avg, F.stddev_pop) for i in places)).first()
    if scale[0] is None:
        return None
    units = Units(*np.array(scale, float).reshape(2, FEATURES))
    sums = _products(measured, units)
    return PositiveUnlabelledModel(units, sums[True], sums[False]) if sums[False][0, 0] else None


def _rated(texts: list[bytes | None], model: PositiveUnlabelledModel | None) -> np.ndarray:
    full = np.array([bool(t and t.strip()) for t in texts])
    chance = model.scores(np.array([features(t) for t in texts])) if model else np.ones(len(texts))
    return np.where(full, chance, 0.0)


def score(docs: DataFrame, model: PositiveUnlabelledModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` of every document. Empty and null texts score 0; without a model every
    other text scores 1, since nothing speaks against it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, text):
                yield pa.RecordBatch.from_arrays([rows.column(key), pa.array(_rated(texts, shared.value))], [key, "score"])

    return docs.select(key, text).mapInArrow(rate, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """The documents that score ``least`` or more, unchanged. Each row is judged by itself."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, key, text))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, text):
                yield rows.filter(pa.array(_rated(texts, shared.value) >= least))

    return docs.mapInArrow(keep, docs.schema)
