"""Plain single-process versions of the corpus operators, to hold their results against."""

import hashlib
import re
from collections import defaultdict

PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
NORMALISED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def repeats(docs, length):
    """doc -> (words, removed, SHA-256 of what is kept)."""
    words = {d: PLAIN.findall(t or "") for d, t in docs}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - length + 1):
            first.setdefault(tuple(words[d][i : i + length]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < d:
                gone.update(range(i, i + length))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def similar(docs, size, percent):
    """doc -> (shingles, smallest id of its component)."""
    sets = {}
    for d, t in docs:
        w = PLAIN.findall(lower(t))
        sets[d] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    holders, parent = defaultdict(list), {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            parent[d] = parent[parent[d]]
            d = parent[d]
        return d

    for d in sorted(sets):
        common = defaultdict(int)
        for s in sets[d]:
            for other in holders[s]:
                common[other] += 1
            holders[s].append(d)
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[other]) - n):
                a, b = sorted((root(d), root(other)))
                parent[b] = a
    return {d: (len(s), root(d)) for d, s in sets.items()}


def contaminated(docs, items, size):
    """doc -> (words, marked words, sorted ids of the items found)."""
    windows = defaultdict(set)
    for item, t in items:
        w = NORMALISED.findall(lower(t))
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i : i + size])].add(str(item))
    lengths, out = {len(w) for w in windows}, {}
    for d, t in docs:
        w, hit, found = NORMALISED.findall(lower(t)), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out[d] = (len(w), len(hit), sorted(found))
    return out


def phrases(docs, table):
    """doc -> (words, places, first, last, labels)."""
    out = {}
    for d, t in docs:
        w = NORMALISED.findall(lower(t))
        at = [(i, label) for phrase, label in table.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in at]
        out[d] = (len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))
    return out


def nearest(vectors, queries, k):
    """query -> [(id, score)], best first, ties to the smaller id."""
    out = {}
    for q in queries:
        scored = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out
