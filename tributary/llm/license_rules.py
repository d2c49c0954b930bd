"""License detection with ordered signature rules, in DataFrame expressions only.

A rule is a pattern over normalised words with a label, a keyword and a priority. A
document is tested only against rules whose keyword and cue it holds. Detections overlap (the
name of a license stands inside its grant sentence), so one that lies inside another of
the same or a higher priority is suppressed. Everything happens within the document's
own row: there is no shuffle, no join and no code outside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are always counted and labelled, whatever other rules say.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str  # a word that every match holds
    cue: str  # a piece of text that every match holds, with a blank before each word
    pattern: str  # over lower-case words with one blank between them
    priority: int  # 1: grant or licence text, 2: full name or identifier, 3: mention
    confidence: float


#: Licenses as (label, keyword, pattern of the name, pattern of the identifier); both patterns hold the keyword.
FAMILIES = [
    ("mit", "mit", "(?:the )?(?:expat |x11 )?mit(?: expat)?", "mit"),
    ("apache", "apache", "(?:the )?apache(?: software)?", "apache(?: 2(?: 0)?)?"),
    ("gpl", "gpl", "(?:the )?(?:gnu )?gpl", "gpl(?: v?[123](?: 0)?)?(?: only| or later)?"),
    ("gpl", "public", "(?:the )?(?:gnu )?general public", "gnu general public"),
    ("lgpl", "lgpl", "(?:the )?(?:gnu )?lgpl", "lgpl(?: v?[23](?: [01])?)?(?: only| or later)?"),
    ("lgpl", "lesser", "(?:the )?(?:gnu )?lesser general public", "gnu lesser general public"),
    ("lgpl", "library", "(?:the )?(?:gnu )?library general public", "gnu library general public"),
    ("agpl", "agpl", "(?:the )?(?:gnu )?agpl", "agpl(?: v?3(?: 0)?)?(?: only| or later)?"),
    ("agpl", "affero", "(?:the )?(?:gnu )?affero general public", "gnu affero general public"),
    ("bsd", "bsd", "(?:the )?(?:new |modified |simplified |revised |original )?(?:[0234] clause )?bsd", "bsd [0234] clause"),
    ("mpl", "mozilla", "(?:the )?mozilla public", "mozilla public"),
    ("mpl", "mpl", "(?:the )?mpl", "mpl [12] [01]"),
    ("epl", "eclipse", "(?:the )?eclipse public", "eclipse public"),
    ("epl", "epl", "(?:the )?epl", "epl [12] 0"),
    ("cddl", "cddl", "(?:the )?cddl", "cddl 1 [01]"),
    ("isc", "isc", "(?:the )?isc", "isc"),
    ("zlib", "zlib", "(?:the )?zlib(?: libpng)?", "zlib"),
    ("artistic", "artistic", "(?:the )?(?:perl )?artistic", "artistic [12] 0"),
    ("boost", "boost", "(?:the )?boost(?: software)?", "boost software"),
    ("boost", "bsl", "(?:the )?bsl 1 0", "bsl 1 0"),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "(?:the )?wtfpl", "wtfpl"),
    ("eupl", "eupl", "(?:the )?eupl", "eupl 1 [012]"),
    ("eupl", "european", "(?:the )?european union public", "european union public"),
    ("psf", "python", "(?:the )?python(?: software foundation)?", "python 2 0"),
    ("psf", "psf", "(?:the )?psf", "psf 2 0"),
    ("php", "php", "(?:the )?php", "php 3 0[01]?"),
    ("ruby", "ruby", "(?:the )?ruby", "ruby"),
    ("openssl", "openssl", "(?:the )?openssl", "openssl"),
    ("ofl", "ofl", "(?:the )?(?:sil )?ofl", "ofl 1 [01]"),
    ("ofl", "font", "(?:the )?(?:sil )?open font", "open font"),
    ("odbl", "odbl", "(?:the )?odbl", "odbl 1 0"),
    ("odbl", "database", "(?:the )?open database", "open database"),
    ("ms-pl", "microsoft", "(?:the )?microsoft (?:public|reciprocal)", "microsoft (?:public|reciprocal)"),
    ("ms-pl", "ms", "(?:the )?ms (?:pl|rl)", "ms (?:pl|rl)"),
    ("cc-by", "cc", "(?:the )?cc by", "cc by(?: [1234] 0)?"),
    ("cc-by-sa", "cc", "(?:the )?cc by sa", "cc by sa(?: [1234] 0)?"),
    ("cc-by-nd", "cc", "(?:the )?cc by nd", "cc by nd(?: [1234] 0)?"),
    ("cc-by-nc", "cc", "(?:the )?cc by nc", "cc by nc(?: [1234] 0)?"),
    ("cc-by-nc-sa", "cc", "(?:the )?cc by nc sa", "cc by nc sa(?: [1234] 0)?"),
    ("cc-by-nc-nd", "cc", "(?:the )?cc by nc nd", "cc by nc nd(?: [1234] 0)?"),
    ("cc0", "cc0", "(?:the )?(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "cc0(?: 1 0)?"),
    ("cc-by", "commons", "(?:the |a )?creative commons attribution", "creative commons attribution"),
    ("cc-by-sa", "commons", "(?:the |a )?creative commons attribution share ?alike", "creative commons attribution share ?alike"),
    ("cc-by-nc", "commons", "(?:the |a )?creative commons attribution non ?commercial", "creative commons attribution non ?commercial"),
    ("proprietary", "proprietary", "(?:a |our )?proprietary", "proprietary and confidential"),
]
_NUMBER = "(?: v(?:ersion)? ?[0-9]+(?: [0-9]+)?| [0-9]+ [0-9]+)"
_VERSION = f"{_NUMBER}?"
#: Keywords of licenses whose names are ordinary words; without a version or the word license
#: after them, "under the artistic direction" would count.
ORDINARY = {"artistic", "boost", "php", "proprietary", "public", "python", "ruby"}
#: How a license is stated: (cue, pattern around the name {n} or identifier {i}, priority, confidence);
#: {after} is what may follow the name, or has to.
FORMS = [
    (" under ", "(?:re)?(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?{n}{after}", 1, 0.95),
    (" licen", "(?:subject to|governed by|covered by|under) (?:the terms of )?{n} licen[cs]e%s" % _VERSION, 1, 0.9),
    (" licen", "spdx licen[cs]e identifier (?:{i})", 1, 1.0),
    (" licen", "licen[cs]e (?:is )?(?:{i})", 2, 0.7),
    (" licen", "{n}%s licen[cs]e%s" % (_VERSION, _VERSION), 2, 0.8),
    (" licen", "(?:{i}) licen[cs]ed", 2, 0.8),
]
#: Sentences of licence texts that name no license.
TEXTS = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy", 1, 1.0),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 1, 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", 1, 1.0),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented", 1, 0.9),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", 1, 0.9),
    ("proprietary", "reserved", "all rights reserved", 3, 0.4),
]


def signature_rules() -> list[Rule]:
    """Every form of stating each license, and the licence texts."""
    freely, strictly = f"(?: licen[cs]e)?{_VERSION}", f"(?: licen[cs]e{_VERSION}|{_NUMBER})"
    stated = [
        Rule(label, keyword, cue, form.format(n=name, i=identifier, after=strictly if keyword in ORDINARY else freely), priority, confidence)
        for label, keyword, name, identifier in FAMILIES
        for cue, form, priority, confidence in FORMS
    ]
    return stated + [Rule(label, keyword, f" {keyword}", *text) for label, keyword, *text in TEXTS]


def normalised(text: Column) -> Column:
    """Lower-case A-Z words, each behind one blank; empty for a text without words."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.trim(F.regexp_replace(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " "))
    return F.when(F.length(words) > 0, F.concat(F.lit(" "), words)).otherwise("")


def _places(words: Column, pattern: Column | str) -> Column:
    """``struct<start, end>`` in words (end exclusive) of each match of a pattern.

    Matches are wrapped in marks and the text is cut at its blanks; the places of the
    marks then give the word numbers, in time linear in the text.
    """
    marked = F.regexp_replace(words, F.concat(F.lit(" ("), F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(r")(?= |\z)")), F.lit(" \u0001$1\u0002"))
    pieces = F.split(F.substring(marked, 2, 2**31 - 1), " ")
    starts = F.filter(F.transform(pieces, lambda w, i: F.when(F.startswith(w, F.lit("\u0001")), i)), lambda i: i.isNotNull())
    ends = F.filter(F.transform(pieces, lambda w, i: F.when(F.endswith(w, F.lit("\u0002")), i + 1)), lambda i: i.isNotNull())
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda p: F.struct(p["start"], p["end"], F.lit(label).alias("label")))


def detect(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """License detections of every document.

    Returns ``key, n_words``, ``base array<struct<start, end, label>>`` (all places of
    the base phrases) and ``detections array<struct<start, end, label, priority,
    confidence>>`` (after suppression, by start). A null text counts as empty; documents
    without any keyword have two empty arrays.
    """
    rules = signature_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules})
    table = F.array(
        *[
            F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.cue).alias("cue"), F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority"), F.lit(r.confidence).alias("confidence"))
            for r in rules
        ]
    )
    none = "array<struct<start:int,end:int,label:string,priority:int,confidence:double>>"
    words = F.col("_words")
    held = F.array_distinct(F.regexp_extract_all(words, F.lit(f" ({'|'.join(keywords)})(?= |\\z)"), F.lit(1)))
    found = F.flatten(
        F.transform(
            F.filter(table, lambda r: F.array_contains(F.col("_held"), r["keyword"]) & F.contains(words, r["cue"])),
            lambda r: F.transform(
                _places(words, r["pattern"]),
                lambda p: F.struct(p["start"], p["end"], r["label"].alias("label"), r["priority"].alias("priority"), r["confidence"].alias("confidence")),
            ),
        )
    )
    base = F.concat(*[_labelled(_places(words, phrase), label) for phrase, label in BASE_PHRASES.items()])
    cued = reduce(or_, (F.contains(words, F.lit(cue)) for cue in sorted({r.cue for r in rules})))
    return (
        docs.select(key, normalised(F.coalesce(F.col(text), F.lit(""))).alias("_words"))
        .withColumn("_held", F.when(cued, held).otherwise(F.array().cast("array<string>")))
        .select(
            key,
            (F.length(words) - F.length(F.replace(words, F.lit(" ")))).cast("long").alias("n_words"),
            F.when(F.contains(words, F.lit(" license")), base).otherwise(F.array().cast("array<struct<start:int,end:int,label:string>>")).alias("base"),
            F.when(F.size("_held") > 0, found).otherwise(F.array().cast(none)).alias("_found"),
        )
        .select(key, "n_words", "base", _unsuppressed(F.col("_found")).alias("detections"))
    )


def _unsuppressed(found: Column) -> Column:
    """Detections that lie inside no other of the same or a higher priority.

    In order of start (longest first), a detection is inside an earlier one exactly
    when some earlier end reaches its own end. The furthest end so far is carried along
    for each priority level.
    """
    ordered = F.array_sort(
        F.array_distinct(
            F.transform(found, lambda d: F.struct(d["start"], (-d["end"]).alias("back"), d["priority"], (-d["confidence"]).alias("doubt"), d["label"]))
        )
    )
    start = F.struct(F.array().cast("array<struct<start:int,end:int,label:string,priority:int,confidence:double>>").alias("kept"), F.array(*[F.lit(0)] * 3).alias("reach"))

    def step(state: Column, d: Column) -> Column:
        end = -d["back"]
        inside = F.element_at(state["reach"], d["priority"]) >= end
        kept = F.struct(d["start"].alias("start"), end.alias("end"), d["label"].alias("label"), d["priority"].alias("priority"), (-d["doubt"]).alias("confidence"))
        reach = F.transform(state["reach"], lambda r, level: F.when(level + 1 >= d["priority"], F.greatest(r, end)).otherwise(r))
        return F.struct(
            F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(kept))).alias("kept"),
            reach.alias("reach"),
        )

    return F.aggregate(ordered, start, step, lambda state: state["kept"])
