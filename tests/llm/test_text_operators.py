"""Corpus operators against plain versions, on small documents made up for the test."""

import random
from re import _parser as re_parser

import brute_force
import pytest
from pyspark.sql import functions as F

from tributary.llm import decontamination, jaccard_join, license_rules, queries, substring_dedup

SCHEMA = "doc_id long, text string, lang string, spans string, slot string"


def _words(rng, n, variety=400):
    return [f"w{rng.randrange(variety)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repetition, odd characters, null and empty texts."""
    rng = random.Random(3)
    passage, base = _words(rng, 70), _words(rng, 120)
    out = [None, "", " \t\n ", "one", "Two words", "x " * 300, "x " * 260 + "y", " é ß z İ", "a\x0bb\x0cc\x1cd"]
    for i in range(60):
        edited = list(base)
        for _ in range(i % 9):
            edited[rng.randrange(len(edited))] = f"e{rng.randrange(40)}"
        out.append(" ".join(edited))
    for i in range(12):
        out.append(" ".join(_words(rng, rng.randrange(40)) + passage[i % 5 : 60 + i % 7] + _words(rng, rng.randrange(200))))
    out += ["Same TEXT here, twice over", "same text here, twice OVER", " ".join(_words(rng, 30_000, 10**6)), out[20], out[20]]
    rng.shuffle(out)
    return list(enumerate(out, 5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beside the text have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "kept", "kept") for i, t in texts], SCHEMA).repartition(5).cache()


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("length", [50, 10])
def test_repeated_passages(docs, texts, length):
    assert _by_id(substring_dedup.repeat_digests(docs, length=length)) == brute_force.repeats(texts, length)


def test_removing_repeats_keeps_the_rest_to_the_letter(docs, texts):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for doc, (total, removed, _) in brute_force.repeats(texts, 50).items():
        if removed == 0:
            assert got[doc].text == dict(texts)[doc] and got[doc].spans == "kept"
        elif removed == total:
            assert doc not in got
        else:
            assert len(got[doc].text.split()) == total - removed


@pytest.mark.parametrize("percent", [75, 60])
def test_similar_groups(docs, texts, percent):
    assert _by_id(jaccard_join.similar_groups(docs, percent=percent)) == brute_force.similar(texts, 5, percent)


def test_benchmark_words_are_found_and_cut(spark, docs, texts):
    lines = [t.split() for _, t in texts if t and len(t.split()) > 100]
    items = [(1, " ".join(lines[0][20:45])), (2, "Two, WORDS!"), (3, None), (4, ""), (10, " ".join(lines[3][:12])), (10, "é ß")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark)
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found.collect()}
    assert got == brute_force.contaminated(texts, items, 10)
    cleaned = decontamination.remove_contamination(docs, benchmark)
    assert cleaned.columns == docs.columns
    left = brute_force.contaminated([(r.doc_id, r.text) for r in cleaned.collect()], items, 10)
    assert all(hit == 0 for _, hit, _ in left.values())
    assert {d for d, (_, hit, _) in got.items() if hit == 0} <= set(left)


def test_large_benchmarks_take_several_automata(docs, spark, monkeypatch):
    items = [(i, f"w{i} w{i + 1}") for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = _by_id(decontamination.find_contamination(docs, benchmark))
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 60)
    assert _by_id(decontamination.find_contamination(docs, benchmark)) == whole


def test_cuts_do_not_depend_on_the_number_of_automata(spark, monkeypatch):
    words = [f"v{i}" for i in range(400)]
    # Items overlap, so passages of different automata do too.
    items = [(i, " ".join(words[i * 9 : i * 9 + 14])) for i in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [" ".join(["own"] * n + words[at : at + 60] + ["end"] * 5) for n in (3, 9, 15, 80) for at in range(0, 300, 30)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[31], "a"), (None, texts[5], "b"), (7, texts[32], "c"), (8, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)

    def results():
        cleaned = decontamination.remove_contamination(docs, benchmark)
        return [sorted(map(repr, found.collect())) for found in (cleaned, decontamination.find_contamination(docs, benchmark))]

    whole = results()
    assert 4 < len(whole[0]) < len(rows) == len(whole[1])
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 300)
    assert results() == whole


def test_licenses(spark):
    texts = [
        (1, "Licensed under the Apache License, Version 2.0."),
        (2, "Released under the MIT License. mit license MIT-license"),
        (3, "permit license; summit licenses"),
        (4, None),
        (5, "GNU General Public License v3 or the CC BY-NC-SA 4.0 license"),
        (6, "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ]
    found = license_rules.detect(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    base = {r.doc_id: (r.n_words, [(b.start, b.label) for b in r.base]) for r in found}
    want = brute_force.phrases(texts, license_rules.BASE_PHRASES)
    assert {d: (n, len(b)) for d, (n, b) in base.items()} == {d: v[:2] for d, v in want.items()}
    labels = {r.doc_id: {d.label for d in r.detections} for r in found}
    assert labels[1] == {"apache"} and labels[3] == set() and labels[6] == {"mit"}
    assert labels[5] == {"gpl", "cc-by-nc-sa"}
    # The name inside the grant sentence is suppressed.
    assert [(d.start, d.end) for d in next(r for r in found if r.doc_id == 1).detections] == [(0, 8)]


def test_license_grants_without_the_word_license(spark):
    texts = [(1, "This tool is released under the GPL."), (2, "Distributed under Apache 2.0"), (3, "an apache under a tree")]
    found = license_rules.detect(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in found} == {1: {"gpl"}, 2: {"apache"}, 3: set()}


def test_ordinary_sentences_name_no_license(spark):
    texts = [
        "published under the artistic direction of the house", "released under Ruby on Rails", "available under Python",
        "distributed under the public eye", "provided under proprietary names",
    ]
    found = license_rules.detect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.detections] == []
    kept = [(0, "released under the Artistic License 2.0"), (1, "distributed under Ruby license"), (2, "available under Boost 1.0")]
    found = license_rules.detect(spark.createDataFrame(kept, "doc_id long, text string")).collect()
    assert {r.doc_id: {d.label for d in r.detections} for r in found} == {0: {"artistic"}, 1: {"ruby"}, 2: {"boost"}}


def test_license_scan_equals_a_plain_search_in_all_columns(spark, tmp_path):
    ends = ["", " ", ".", "\u2028", "\u0085", "\n", "\r\n", "s", "\u00e9"]
    texts = [f"The MIT license, an Apache-License and{gap}general public  license{end}" for end in ends for gap in (" ", "\u2028", "\n")]
    texts += [f"mit license{end}" for end in ends] + [None, "", "license", "mit mit license license"]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in queries.license_scan(spark, str(tmp_path)).collect()}
    assert got == brute_force.phrases(rows, license_rules.BASE_PHRASES)


def _readings(pattern):
    """All texts that a pattern of words, options and character sets can match; repeats count once."""
    texts = [""]
    for kind, value in pattern:
        if kind is re_parser.LITERAL:
            parts = [chr(value)]
        elif kind is re_parser.IN:
            parts = [chr(v if k is re_parser.LITERAL else v[0]) for k, v in value]
        elif kind is re_parser.BRANCH:
            parts = [t for branch in value[1] for t in _readings(branch)]
        elif kind is re_parser.SUBPATTERN:
            parts = _readings(value[-1])
        else:
            assert kind is re_parser.MAX_REPEAT
            parts = [""] * (value[0] == 0) + _readings(value[2])
        texts = [t + p for t in texts for p in parts]
    return texts


def test_every_license_rule_finds_its_own_sentences(spark):
    samples = []
    for rule in license_rules.signature_rules():
        readings = _readings(re_parser.parse(rule.pattern))
        assert all(f" {rule.keyword} " in f" {t} " and rule.cue in f" {t} " for t in readings), rule
        samples.append((rule.label, max(readings, key=len)))
    samples += [("ofl", "SIL Open Font License"), ("odbl", "Open Database License"), ("eupl", "European Union Public Licence")]
    samples += [("lgpl", "GNU Library General Public License"), ("boost", "SPDX-License-Identifier: BSL-1.0")]
    samples += [("psf", "SPDX-License-Identifier: PSF-2.0"), ("ms-pl", "SPDX-License-Identifier: MS-PL")]
    found = license_rules.detect(spark.createDataFrame(samples, "doc_id string, text string").repartition(4))
    assert found.where(~F.exists("detections", lambda d: d["label"] == F.col("doc_id"))).collect() == []


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.repeat_digests(none),
        jaccard_join.similar_groups(none),
        decontamination.find_contamination(none, benchmark),
        license_rules.detect(none),
    ):
        assert result.count() == 0
    assert decontamination.remove_contamination(docs, benchmark).count() == docs.count()
