"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all benchmark items accepts every run of words that stands in
some item. Documents are streamed through it word by word; the state always knows
the longest run that ends at the current word and stands in an item. Wherever that
run reaches ``window`` words (or is a whole item shorter than that), its words are
marked. Marked spans are cut out of the text, and a document that consists mostly
of marked words is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import NORMALISED_WORD, cut_words, normalised_words, text_blocks

#: Words of one automaton. Larger benchmarks are split into several, each with a pass of its own.
AUTOMATON_WORDS = 2_000_000


class SuffixAutomaton:
    """All runs of consecutive words of a set of items.

    ``window``: words a match needs; items with fewer words match as a whole.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
            if words:
                ends.append((item, words))
        self._label(ends)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            fits = self.length[target] == self.length[at] + 1
            self.link[new] = target if fits else self._split(at, word, target)
        return new

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Give the runs of ``target`` that are reached from ``at`` a state of their own."""
        copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _label(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """Items of each run of ``window`` words, and the short items that are runs themselves."""
        #: By state: the items that hold its run of ``window`` words.
        self.holders: dict[int, set[str | None]] = {}
        #: By state: (words, item) of whole short items that end every run of the state.
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = self.next[state][word]
                if self.length[state] >= self.window:
                    self.holders.setdefault(self.window_state(state), set()).add(item)
            if len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), item))
        if self.short:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                above = self.short.get(self.link[state])
                if above:
                    self.short[state] = above + self.short.get(state, [])

    def window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Maximal marked spans ``(start, end)`` of a document, and the items found."""
        following, link, length, window = self.next, self.link, self.length, self.window
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        state = run = 0
        for end, word in enumerate(words, 1):
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                run = length[state]
                target = following[state].get(word)
            if target is None:
                continue
            state = target
            run += 1
            if run >= window:
                self._mark(spans, end - window, end)
                found |= self.holders[self.window_state(state)]
            if self.short and state in self.short:
                for size, item in self.short[state]:
                    if size <= run:
                        self._mark(spans, end - size, end)
                        found.add(item)
        return spans, found

    @staticmethod
    def _mark(spans: list[tuple[int, int]], start: int, end: int) -> None:
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append((start, end))


def _automata(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[SuffixAutomaton]:
    """One automaton for each ``AUTOMATON_WORDS`` words of benchmark text at most.

    The text is measured first; each part that comes to the driver is bounded.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(size // (2 * AUTOMATON_WORDS)) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield SuffixAutomaton([(r.item, normalised_words((r.text or "").encode())) for r in rows], window)


def _marked(docs: DataFrame, shared: Broadcast[SuffixAutomaton], text: str) -> DataFrame:
    """All columns but the text, with ``n_words``, ``spans`` and ``items`` by one automaton."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    carried = [c for c in docs.columns if c != text]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, text):
                words = [normalised_words(t) for t in texts]
                found = [shared.value.matches(w) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [
                        *[rows.column(c) for c in carried],
                        pa.array(map(len, words), pa.int64()),
                        pa.array([[{"start": a, "end": b} for a, b in spans] for spans, _ in found], spans_type),
                        pa.array([sorted(i for i in items if i is not None) for _, items in found], pa.list_(pa.string())),
                    ],
                    [*carried, "n_words", "spans", "items"],
                )

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    return docs.mapInArrow(scan, f"{kept}n_words long, spans array<struct<start:int,end:int>>, items array<string>")


def _marked_by_all(rows: DataFrame, automata: list[Broadcast[SuffixAutomaton]], text: str) -> DataFrame:
    """As ``_marked``, with the marks of all automata on the same text.

    ``rows`` are stored rows with a number of their own in ``_row``. Each automaton has
    tasks of its own, so that no task holds two.
    """
    every = reduce(DataFrame.unionByName, [_marked(rows, shared, text) for shared in automata])
    merged = every.groupBy("_row").agg(
        *[F.first(c).alias(c) for c in rows.columns if c not in ("_row", text)],
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.withColumn("spans", _merged_spans(F.col("spans")))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = 10
) -> DataFrame:
    """Marked spans of every document.

    Returns ``doc_id, n_words, spans array<struct<start, end>>`` (word positions,
    disjoint, in order) and ``items array<string>`` (sorted, distinct), a row for each
    row of ``docs``. A null or empty text has no words and no spans. An item without an
    id marks words but isn't listed; an item without words matches nothing.
    """
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in _automata(benchmark, item_id, text, window)]
    if len(automata) == 1:
        return _marked(docs.select(doc_id, text), automata[0], text)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_row"), doc_id, text), "benchmark-scan")
    return _marked_by_all(rows, automata, text).drop("_row")


def _merged_spans(spans: Column) -> Column:
    """Join touching or overlapping spans of a sorted array."""

    def last(done: Column) -> Column:
        return F.element_at(done, -1)

    return F.aggregate(
        spans,
        F.slice(spans, 1, 1),
        lambda done, s: F.when(s["start"] > last(done)["end"], F.concat(done, F.array(s))).otherwise(
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end"))),
            )
        ),
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = 10, max_coverage: float = 0.8
) -> DataFrame:
    """The documents without benchmark passages; all columns stay as they are.

    Marked spans are cut out of the text. A document with more than
    ``max_coverage`` of its words marked is dropped, since what would remain of it
    are fragments. Documents without a match, null and empty texts are kept unchanged.
    """
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in _automata(benchmark, item_id, text, window)]

    def cleaned(rows: pa.RecordBatch, texts: list[bytes | None], marked: Iterable[tuple[list[tuple[int, int]], int]]) -> pa.RecordBatch:
        """Rows with their texts cut; ``marked`` has the spans and the number of words of each."""
        out, keep = [], []
        for t, (spans, n_words) in zip(texts, marked, strict=True):
            keep.append(sum(end - start for start, end in spans) <= max_coverage * n_words)
            string = None if t is None else t.decode()
            out.append(cut_words(string, spans, NORMALISED_WORD) if spans and keep[-1] else string)
        at = rows.schema.get_field_index(text)
        return rows.set_column(at, rows.schema.field(at), pa.array(out, rows.schema.field(at).type)).filter(pa.array(keep))

    if len(automata) == 1:

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in text_blocks(batch, text):
                    words = [normalised_words(t) for t in texts]
                    yield cleaned(rows, texts, [(automata[0].value.matches(w)[0], len(w)) for w in words])

        return docs.mapInArrow(clean, docs.schema)

    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, text):
                spans = [[(s["start"], s["end"]) for s in found or []] for found in rows.column("_spans").to_pylist()]
                counts = [n or 0 for n in rows.column("_n_words").to_pylist()]
                yield cleaned(rows.select(columns), texts, zip(spans, counts, strict=True))

    # Marks of all automata are merged before the first cut, so places and coverage are those of the whole text.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "benchmark-cut")
    found = _marked_by_all(rows.select("_row", text), automata, text).where(F.size("spans") > 0)
    marks = found.select("_row", F.col("spans").alias("_spans"), F.col("n_words").alias("_n_words"))
    return rows.join(marks, "_row", "left").select(*columns, "_spans", "_n_words").mapInArrow(cut, docs.schema)
