"""Main text of web pages by a site style tree.

The pages of a host are built from the same template. Merging their element trees, articles
included, gives for each place in the template how its pages lay out what stands below it and
what text they hold there. Articles differ in layout: their headings, paragraphs and pictures
follow each other differently from page to page. Menus, adverts and footers keep one layout,
however varied their wording. A place's importance is the entropy of its layouts, and to a
small part that of its texts. Places that are much less important than the host's text on the
whole are the template's and are removed, with everything below them.

What is left is checked against what the page says outright: branches such as ``nav``,
``footer`` or an advert or comment class go, and so does text outside a marked article
(``article``, ``main``, ...). Where few pages share a place the tree can't judge it, and this
check alone decides. A page keeps its marked text if the tree would leave it none.

The merged tree is a table with one row for each host, place and content, counted by Spark;
no host's pages are gathered anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import text_blocks

#: Pages that must share a place before its content can be called a template's.
LEAST_PAGES = 10
#: Share of the text's entropy in a place's importance; the rest is that of its layouts.
TEXT_WEIGHT = 0.05
#: Importance that a place needs, as a share of the average over the host's varied text.
LEAST_IMPORTANCE = 0.5
#: Template places that are sent to every task; with more, pages are joined by host.
SENT_PLACES = 100_000

_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_NOISE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "object", "audio", "video", "canvas", "fieldset"}
_NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar", "toolbar", "form", "alertdialog"}
#: Words of class and id names that mark a branch as no part of the article.
_NOISE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|advertising|adsense|banners?|sponsor(?:ed|s)?|promo(?:s|tion|tions)?|nav|navbar|navigation|menus?|breadcrumbs?|header|masthead|topbar|footer|foot|sidebars?|aside|rail|widgets?"
    r"|comments?|commentlist|disqus|repl(?:y|ies)|respond|cookies?|consent|gdpr|notices?|alerts?|popups?|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|pagination|pager|copyright|legal|disclaimer|skip|toolbar)(?![a-z])"
)
_ARTICLE_NAMES = re.compile(r"(?:^|[^a-z])(?:article|article-?body|post-?body|post-?content|entry-?content|main-?content|story-?body)(?![a-z])")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.S,
)
_TELLING = re.compile(r"class|id|role|style|hidden|itemprop", re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_CLOSES_PARAGRAPH = set("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


def _place(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """An element's name in the template; whether it is noise; whether it is an article."""
    if not _TELLING.search(attributes):
        return tag, tag in _NOISE_TAGS, tag in ("article", "main")
    known = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
    names = f"{known.get('class', '')} {known.get('id', '')}".strip()
    spaced = re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower()
    article = tag in ("article", "main") or known.get("role") in ("main", "article") or known.get("itemprop") == "articleBody" or bool(_ARTICLE_NAMES.search(spaced))
    hidden = "hidden" in known or known.get("aria-hidden") == "true" or "display:none" in known.get("style", "").replace(" ", "")
    noise = tag in _NOISE_TAGS or known.get("role") in _NOISE_ROLES or hidden or (bool(_NOISE_NAMES.search(spaced)) and tag not in ("html", "body", "main"))
    return f"{tag}.{re.sub(r'[0-9]+', '0', spaced).replace('/', '-')}" if names else tag, noise, article


def blocks(html: str, layouts: dict[str, list[str]] | None = None) -> list[tuple[str, str, bool, bool]]:
    """The page's text blocks: ``(place, text, in an article, in a noise branch)``.

    ``layouts`` collects the elements that stand at each place, in page order.

    Tags may be unclosed or misplaced: a new block closes an open paragraph, an end tag
    closes what stands open inside its element, and one without a start is passed over.
    """
    out: list[tuple[str, str, bool, bool]] = []
    #: (tag, place, noise, article) of the open block elements
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    text: list[str] = []

    def flush() -> None:
        _, place, noise, article = stack[-1]
        if text:
            block = _SPACE.sub(" ", unescape("".join(text))).strip(" ")
            if block:
                out.append((place, block, article, noise))
        text.clear()

    at = 0
    while True:
        token = _TOKEN.search(html, at)
        text.append(html[at : token.start() if token else len(html)])
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if not closing and tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            text.append(" ")
            continue
        name, noise, article = (tag, False, False) if closing else _place(tag, token[3])
        if tag in _INLINE and not noise and (not closing or all(tag != e[0] for e in stack)):
            continue
        flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        ends = _SIBLINGS.get(tag, set()) | ({"p"} if tag in _CLOSES_PARAGRAPH else set())
        if stack[-1][0] in ends:
            stack.pop()
        if tag not in _VOID:
            _, above, noisy, inside = stack[-1]
            if layouts is not None:
                layouts.setdefault(above, []).append(name)
                layouts.setdefault(f"{above}/{name}", [])
            stack.append((tag, f"{above}/{name}", noisy or noise, inside or article))
    flush()
    return out


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def _by_markup(found: list[tuple[str, str, bool, bool]]) -> list[tuple[str, str]]:
    """``(place, text)`` of the blocks that the page's own marks leave: no noise, and only articles if it has any."""
    plain = [(place, text, article) for place, text, article, noise in found if not noise]
    marked = any(article for *_, article in plain)
    return [(place, text) for place, text, article in plain if article or not marked]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def style_tree(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, place, pages, layout, content, chars`` of all places that pages of a host share.

    ``layout`` and ``content`` are the entropies of the elements below a place and of its own
    text over the host's pages, as shares of the highest possible; ``content`` is null where no
    text stands. ``chars`` counts the text there that the pages don't mark as noise.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found, kinds, values, chars = [], [], [], [], []
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                layouts: dict[str, list[str]] = {"": []}
                texts: dict[str, list[str]] = {}
                here = blocks(page, layouts)
                for place, text, *_ in here:
                    texts.setdefault(place, []).append(text)
                counted: dict[str, int] = {}
                for place, text in _by_markup(here):
                    counted[place] = counted.get(place, 0) + len(text)
                for kind, parts in (("layout", layouts), ("content", texts)):
                    for place, part in parts.items():
                        hosts.append(host)
                        found.append(place)
                        kinds.append(kind)
                        values.append(_digest("\n".join(part)))
                        chars.append(counted.get(place, 0) if kind == "content" else 0)
            columns = [*(pa.array(c, pa.string()) for c in (hosts, found, kinds)), *(pa.array(c, pa.int64()) for c in (values, chars))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "place", "kind", "value", "chars"])

    nodes = pages.select(_host(url).alias("host"), F.col(html).alias("html")).where("html is not null").mapInArrow(
        places, "host string, place string, kind string, value long, chars long"
    )
    values = nodes.groupBy("host", "place", "kind", "value").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    total = values.groupBy("host", "place", "kind").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("spread"), F.sum("chars").alias("chars")
    )
    entropy = (F.log("pages") - F.col("spread") / F.col("pages")) / F.log("pages")
    judged = total.where(F.col("pages") >= LEAST_PAGES).withColumn("entropy", entropy)
    return judged.groupBy("host", "place").agg(
        F.max("pages").alias("pages"),
        *[F.max(F.when(F.col("kind") == kind, F.col("entropy"))).alias(kind) for kind in ("layout", "content")],
        F.sum("chars").alias("chars"),
    )


def template_places(tree: DataFrame) -> DataFrame:
    """``host, place`` of the places with text that belong to the template, not to articles.

    A place is as varied in layout as the most varied element around it, up to the page's body.
    """
    parts = F.split("place", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inner = F.filter(around, lambda p: (p == F.col("place")) | ~p.rlike(r"^$|/(html|body)(\.[^/]*)?$"))
    texts = tree.where("content is not null").select("host", "place", "content", "chars", F.explode(inner).alias("_around"))
    layouts = tree.select("host", F.col("place").alias("_around"), F.col("layout").alias("_layout"))
    varied = texts.join(layouts, ["host", "_around"], "left").groupBy("host", "place").agg(
        (F.coalesce(F.max("_layout"), F.lit(0.0)) + TEXT_WEIGHT * F.first("content")).alias("importance"),
        F.first(F.col("chars") * F.col("content")).alias("_weight"),
    )
    # A host has few places, since each is shared by many of its pages.
    host = Window.partitionBy("host")
    average = F.try_divide(F.sum(F.col("importance") * F.col("_weight")).over(host), F.sum("_weight").over(host))
    return varied.withColumn("_average", average).where(F.col("importance") < LEAST_IMPORTANCE * F.col("_average")).select("host", "place")


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text, n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one blank, and
    blocks are joined by one blank in page order. If a page marks an article, only text
    inside it counts. Null and empty pages give an empty text.
    """
    dull = stored(template_places(stored(style_tree(pages, url, html), "style-tree")), "template-places")
    by_host = dull.groupBy("host").agg(F.collect_list("place").alias("_dull"))
    # Pages stay where they are unless the templates of all hosts are too many to send around.
    if dull.limit(SENT_PLACES + 1).count() <= SENT_PLACES:
        by_host = F.broadcast(by_host)
    rows = pages.select(F.col(key), F.col(url), F.col(html).alias("_html"), _host(url).alias("host")).join(by_host, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, documents in text_blocks(batch, "_html"):
                texts = []
                for page, places in zip(documents, part.column("_dull").to_pylist(), strict=True):
                    found = blocks(page.decode()) if page else []
                    informative = [block for block in found if not _under(block[0], places or ())]
                    kept = _by_markup(informative) or _by_markup(found)
                    texts.append(" ".join(text for _, text in kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), part.column(url), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [key, url, "text", "n_chars"]
                )

    kinds = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (key, url)]
    return rows.mapInArrow(extract, f"{', '.join(kinds)}, text string, n_chars long")


def _under(place: str, dull: list[str]) -> bool:
    """Whether a place is one of the given branches or lies below one."""
    return any(place == branch or place.startswith(f"{branch}/") for branch in dull)
