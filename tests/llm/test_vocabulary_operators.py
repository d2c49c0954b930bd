"""Token measures, whitening and spelling variants against plain versions, on texts and
vectors made up for the tests."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import exact_topk, queries, spelling, token_rules, whitening

RANKS = Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
SPACES = " \t\n\x0b\x0c\r"


def _texts():
    rng = random.Random(5)
    common = ["house", "river", "with", "the", "and", "Überfluß", "señal", "is", "of", "green", "letters"]
    ordinary = [" ".join(rng.choice(common) + str(rng.randrange(40)) for _ in range(rng.randrange(40, 300))) for _ in range(60)]
    noise = ["".join(rng.choice("#*$%&|<>x ") for _ in range(900)) for _ in range(3)]
    odd = [None, "", " \n\t ", "a a a a", "one\ntwo\n\none\n two\ntwo\n", " x　y z", "é" * 70_000, "same words here " * 40]
    return [*ordinary, *noise, *odd]


def _plain_counts(text):
    words = re.findall(f"[^{SPACES}]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words double")


def test_counts_equal_a_plain_version_and_noise_is_rejected(spark):
    texts = _texts()
    got = {r["doc_id"]: r for r in token_rules.judge(_documents(spark, texts), RANKS.read_bytes()).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, plain = got[i], _plain_counts(text)
        assert tuple(row[c] for c in token_rules.COUNTS) == plain
        assert row["base_failed"] == (plain[0] < 50 or 100 * plain[4] > 50 * plain[0])
        assert not (row["base_failed"] and row["kept"])
    noise = [r for r in got.values() if r["n_symbols"] > 100]
    assert len(noise) == 3 and not any(r["kept"] for r in noise)
    assert sum(r["kept"] for r in got.values()) >= 45


def test_token_measures_of_single_texts():
    vocabulary = token_rules.Vocabulary(RANKS.read_bytes())
    assert vocabulary.measure(b"") == (0, 0.0, 0.0, 0.0)
    n, chars_per_token, fragments, entropy = vocabulary.measure("\U00013000\U00013001".encode())
    assert n > 2 and fragments > 0.5 and chars_per_token == 2 / n and entropy > 0
    long = b"word " * 300_000
    assert abs(vocabulary.measure(long)[0] - 300_000) < 5


def test_no_documents_give_no_rows(spark):
    none = _documents(spark, ["x"]).limit(0)
    assert token_rules.judge(none, RANKS.read_bytes()).count() == 0
    assert spelling.group_variants(spelling.count_words(none)).count() == 0


def _vectors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")


def test_whitening_equals_the_covariance_of_all_vectors(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(0, 0.3, (700, 6)) @ rng.normal(0, 1, (6, 6))).astype(np.float32)
    rows[:, 5] = 0.25
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    cells = exact_topk.quantise(_vectors(spark, [*rows.tolist(), *odd, rows[0].tolist()]), "vec_id", "embedding", 64)
    got = whitening.whitened_vectors(cells, 4).toPandas()
    x = np.floor(np.vstack([rows, rows[:1]]).astype(float) * 64).astype(int)
    n = len(x)
    variance, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert len(got) == 4 * n and set(got["n"]) == {n}
    assert got["identity_error"].iloc[0] < 1e-9
    by_component = got.pivot(index="id", columns="component", values="whitened").to_numpy()
    for k in range(4):
        e = variance[-1 - k]
        expected = (x - x.mean(0)) @ axes[:, -1 - k] / e**0.5
        assert min(np.abs(by_component[:, k] - expected).max(), np.abs(by_component[:, k] + expected).max()) < 1e-8
        assert got[got["component"] == k + 1]["explained"].iloc[0] == pytest.approx(e / variance.sum())
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    assert [int(v) for v in got[got["component"] == 1].sort_values("id")["deviation"]] == deviation.tolist()


@pytest.mark.parametrize("bits", [1, 5, 21, 40])
def test_bit_planes_give_exact_sums(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, (131, 3))
    totals, products = whitening.cross_sums(whitening.bit_planes(values, bits))
    exact = values.astype(object)
    assert totals.tolist() == exact.sum(0).tolist()
    assert [products[i, j] for i in range(3) for j in range(i, 3)] == [(exact[:, i] * exact[:, j]).sum() for i in range(3) for j in range(i, 3)]


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        cells = exact_topk.quantise(_vectors(spark, rows), "vec_id", "embedding", 64)
        assert whitening.whitened_vectors(cells, 4).count() == 0


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(words):
    near = {a: [b for b in words if _one_letter_apart(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("split", [4096, 20])
def test_forms_equal_a_comparison_of_all_words(spark, monkeypatch, split):
    monkeypatch.setattr(spelling, "SPLIT_WORDS", split)
    rng = random.Random(split)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 9))): 5 ** rng.randrange(1, 8) for _ in range(400)}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == _expected(words)


def test_words_are_counted_over_all_texts(spark):
    long = "x" * 100
    texts = [f"Straßen, STRAßEN! {long}b", f"1straßen2 naïveté×÷ {long}a {long}b Ωstraßen", None, "", "naïveté naïvetéĀnaïveté×÷ short"]
    counted = spelling.count_words(_documents(spark, texts), least_count=2)
    assert {tuple(r) for r in counted.collect()} == {("straßen", 4), ("naïveté", 2), ("naïveté×÷", 2), (f"{long}b", 2)}


def test_queries_return_their_columns_for_every_row(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    judged = queries.token_quality(spark, small)
    assert judged.count() == documents.count() and judged.where("kept and base_failed").isEmpty()
    white = queries.whitened_embeddings(spark, small)
    assert white.agg(F.max("component")).first()[0] == queries.WHITENED_COMPONENTS
    assert white.where("deviation is null or identity_error > 0.0001").isEmpty()
