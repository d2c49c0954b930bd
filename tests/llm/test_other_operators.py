"""Search, mixing, audit, page text and the learned models, on small made-up rows."""

import math
import random
from collections import Counter, defaultdict

import brute_force
import pytest
from pyspark.sql import functions as F

from tributary.llm import exact_topk, merkle_audit, pseudo_likelihood, pu_quality, source_mixing, style_tree


def test_exact_top_k_with_ties_and_odd_vectors(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randrange(-3, 4) for _ in range(6)] for i in range(300)}
    odd = [(900, None), (901, [1.0, None, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    rows = [(i, [x / 256 for x in v]) for i, v in vectors.items()] + odd
    table = exact_topk.quantise(spark.createDataFrame(rows, "vec_id long, v array<double>").repartition(7), "vec_id", "v")
    got = defaultdict(list)
    for r in exact_topk.top_k(table, table.where("id % 20 = 0"), 5, shards=40, fan_in=4).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert got == brute_force.nearest(vectors, range(0, 300, 20), 5)


def test_mixture_stays_within_a_block_of_its_weights(spark):
    rows = [(i, "abc"[min(2, i % 7 // 3)] if i % 50 else None, "kept") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, _number string")
    weights = {"a": 5.0, "b": 3.0, "c": 1.0, "": 0.4}
    mixed = source_mixing.mix(docs, weights, block_rows=4).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(6000)) and {r["_number"] for r in mixed} == {"kept"}
    slots = {r.slot: r.source or "" for r in mixed}
    last = min(max(s for s, x in slots.items() if x == name) for name in weights)
    seen = Counter()
    for slot in range(last):
        seen[slots[slot]] += 1
        for name, weight in weights.items():
            assert abs(seen[name] - (slot + 1) * weight / sum(weights.values())) < 1


def test_long_mixtures_of_many_sources_keep_to_their_weights():
    weights = {f"s{i}": 1.0 + i % 3 / 7 for i in range(1500)} | {"large": 80.3}
    slots = source_mixing.schedule(weights, {s: 900 if s == "large" else 15 for s in weights})
    assert len({slot for placed in slots.values() for slot in placed}) == 900 + 1500 * 15
    for source, placed in slots.items():
        share = weights[source] / sum(weights.values())
        # A source is furthest from its target just before and just after one of its blocks.
        assert all(abs(n - slot * share) < 1 and abs(n + 1 - (slot + 1) * share) < 1 for n, slot in enumerate(placed))


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [(f"f{i % 3}", i * 700_000, f"record {i}") for i in range(400)]
    theirs = [(f, o, None if o == 2_100_000 else r) for f, o, r in rows if o != 7_000_000] + [("f9", 5, "new")]
    tables = [spark.createDataFrame(x, "file string, offset long, record string") for x in (rows, theirs)]
    got = {tuple(r) for r in merkle_audit.audit(*tables, fan_out=4).collect()}
    assert got == {("f1", 7_000_000, "missing"), ("f0", 2_100_000, "changed"), ("f9", 5, "added")}
    assert merkle_audit.audit(tables[0], tables[0]).count() == 0


def test_audit_covers_records_without_a_place(spark):
    ours = [("f", None, "a"), (None, 5, "b"), (None, None, "c"), ("g", None, "same"), ("f", 5, "same")]
    theirs = [("f", None, "x"), (None, None, "c"), ("h", None, "new"), ("g", None, "same"), ("f", 5, "same")]
    tables = [spark.createDataFrame(x, "file string, offset long, record string") for x in (ours, theirs)]
    got = {tuple(r) for r in merkle_audit.audit(*tables).collect()}
    assert got == {("f", None, "changed"), (None, 5, "missing"), ("h", None, "added")}


def test_page_text(spark):
    notice = "<div class=x9><p>We moved to a new address.</p></div>"
    page = "<html><head><title>t</title></head><body><nav><a>Home</a></nav>%s<div class='post'><h1>Title %d</h1><p>Body&nbsp;%d <b>b</b>old<p>a &amp; b</div><div id='comments'><p>First!</p></div><footer>(c)</footer></body>"
    rows = [(i, "http://A.example/x", page % (notice, i, i)) for i in range(20)]
    rows += [(50, None, None), (51, "x", ""), (52, "http://b.example", "<article><p>In</p><aside>no</aside></article><p>out"), (53, "y", "plain < text")]
    got = {r.page_id: r.text for r in style_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Title 7 Body 7 bold a & b"
    assert [got[i] for i in (50, 51, 52, 53)] == ["", "", "In", "plain < text"]


@pytest.mark.parametrize("element", ["div class=post", "article"])
def test_layouts_tell_a_template_from_articles(spark, element):
    """A line whose wording changes on every page is the template's if its layout never does."""
    page = "<html><body><div class=k>Offer %d of the day</div><%s><h1>Title %d</h1>%s</%s></body>"

    def parts(i):
        return [f"<{tag}>Part {k} of {i}</{tag}>" for k in range(5) for tag in ["pre" if i & 1 << k else "p"]]

    rows = [(i, "http://c.example", page % (i, element, i, "".join(parts(i)), element.split()[0])) for i in range(32)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    places = style_tree.template_places(style_tree.style_tree(pages)).collect()
    assert [tuple(r) for r in places] == [("c.example", "/html/body/div.k")]
    got = {r.page_id: r.text for r in style_tree.main_text(pages).collect()}
    assert got == {i: " ".join([f"Title {i}", *(f"Part {k} of {i}" for k in range(5))]) for i in range(32)}


def _sentence(rng):
    """Made-up prose in which every word tells the next one."""
    at, words = rng.randrange(30), []
    for _ in range(60):
        words.append(f"t{at}")
        at = (at * 7 + 3 + rng.randrange(2)) % 30
    return words


def test_pseudo_likelihood_prefers_ordered_text(spark):
    rng = random.Random(9)
    plain = [_sentence(rng) for _ in range(3000)]
    shuffled = [rng.sample(w, len(w)) for w in plain[:200]]
    texts = [" ".join(w) for w in plain + shuffled] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    scores = {r.doc_id: r for r in pseudo_likelihood.score(docs, *pseudo_likelihood.train(docs)).collect()}
    better = sum(scores[i].per_word > scores[3000 + i].per_word for i in range(200))
    assert better > 190
    assert scores[3200].log_likelihood == 0 and scores[3201].per_word is None


def test_every_distinct_word_is_counted_and_has_its_own_chance(spark):
    """More words than tasks may know; without training, chances are the words' frequencies."""
    rng = random.Random(2)
    texts = [" ".join(f"w{min(rng.randrange(1, 90_000), rng.randrange(1, 90_000))}" for _ in range(400)) for _ in range(600)]
    docs = spark.createDataFrame([(i % 590, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    counts, vocabulary, network = pseudo_likelihood.train(docs, rounds=0, known_words=5000)
    seen = Counter(w for t in texts for w in t.split())
    assert len(seen) > 1 << 16 and Counter(r.n for r in counts.collect()) == Counter(seen.values())
    assert 0 < len(vocabulary.words) <= 5000
    got = sorted((r.doc_id, r.log_likelihood) for r in pseudo_likelihood.score(docs, counts, vocabulary, network).collect())
    total = sum(seen.values())
    expected = sorted((i % 590, sum(math.log(seen[w] / total) for w in t.split())) for i, t in enumerate(texts))
    assert all(a[0] == b[0] and abs(a[1] - b[1]) < 0.5 for a, b in zip(got, expected, strict=True))


def test_quality_is_learned_without_negative_examples(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    scores = pu_quality.score(docs, pu_quality.fit(docs, labels)).join(labels.where(pu_quality.held_out(F.col("doc_id"))), "doc_id").collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in scores)
    assert right >= 0.9 * len(scores)
    assert all(0 <= r.score <= 1 for r in scores)


def test_few_labels_do_not_cost_good_documents(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("trim(text) != ''")
    kept = pu_quality.keep_good(docs, labels)
    assert good.join(kept, "doc_id", "left_anti").count() <= good.count() // 50


def test_share_of_good_text_is_estimated_from_all_rows(spark):
    """Made-up prose and junk, more rows than any sample held; no junk is labelled."""
    rng = random.Random(3)
    words = ["river", "stone", "walked", "under", "the", "a", "morning", "quiet,", "house", "and", "light."]
    texts = [" ".join(rng.choices(words, k=40)) if i % 10 < 7 else "".join(rng.choices("#$%&0189", k=90)) for i in range(15_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    labels = docs.where("doc_id % 10 < 7 and doc_id % 20 < 4").select("doc_id", F.lit(1).alias("quality"))
    model = pu_quality.fit(docs, labels.union(labels.limit(20)))
    # 20% of the rows are labelled good, and 50% are good without a label.
    assert abs(model.prior - 5 / 8) < 0.02
    kept = pu_quality.keep_good(docs.withColumn("_x", F.lit("own")), labels)
    assert kept.columns == ["doc_id", "text", "_x"]
    assert {r.doc_id for r in kept.collect()} == {i for i in range(15_000) if i % 10 < 7}


def test_without_labels_every_text_is_good(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None), (3, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.score for r in pu_quality.score(docs, pu_quality.fit(docs, labels)).collect()} == {1: 1.0, 2: 0.0, 3: 0.0}
