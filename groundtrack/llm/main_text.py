"""Main text of web pages by equivalence-class template deduction.

Pages of one host come from one template. A token here is an opening tag with
its path from the root. Tokens that occur equally often in every one of the
host's pages share an occurrence vector and form an equivalence class; classes
whose tokens occur once per page and nest by their paths make up the template.
The parts of the template that hold the page's own text are its slots. Where one
of them is the article, it is read from every page of the host; otherwise all
slots are read, which leaves out the text that the template itself repeats.

Occurrence vectors are compared by a sum of hashes, so one row per token and
task moves, however many pages a host has.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundtrack.llm.common import over_columns, read_table, stored

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that never hold main text.
_ASIDE_TAGS = frozenset("head nav header footer aside form button select menu dialog iframe object".split())
#: Whole names in class, id or role that mark everything around an article.
_ASIDE_NAMES = re.compile(r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|nav\w*|"
                          r"newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsor\w*|subscribe)(?:$|\s)", re.I)
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
                    "time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                   "th": ("td", "th"), "option": ("option",)}
MAIN = ("article", "main")


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str | None]]:
    """(path, block text) in page order without the parts around the article; None for a text marks an opened element.

    A path lists the open block elements with their classes, outermost first.
    An element that looks like a part around the article stays when the page's
    own article, or all of its text, is inside.
    """
    found, around = _read(html or "", frozenset())
    return _read(html or "", around)[0] if around else found


def _read(html: str, kept: frozenset[int]) -> tuple[list[tuple[tuple[str, ...], str | None]], frozenset[int]]:
    """The blocks, and the places of left-out elements around the page's article; those at ``kept`` are not left out."""
    # Open elements: tag, name in paths, whether left out, place in the page.
    stack: list[tuple[str, str, bool, int]] = []
    found: list[tuple[tuple[str, ...], str | None]] = []
    held: list[str] = []
    place = longest = 0
    open_article = open_text = False
    around: dict[str, set[int]] = {"article": set(), "main": set(), "text": set()}

    def flush():
        nonlocal open_text
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            open_text = True
            found.append((tuple(x[1] for x in stack), text))

    def read(end: int):
        nonlocal longest
        if not (stack and stack[-1][2]):
            held.append(html[place: end])
        elif end - place > longest and not open_text and (size := len(html[place: end].strip())) > longest:
            if not any(x[0] in _ASIDE_TAGS and x[0] != "form" for x in stack):
                longest, around["text"] = size, {x[3] for x in stack}

    for token in _TOKEN.finditer(html):
        if token.start() > place:
            read(token.start())
        place = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                held.append(" ")
            elif not token[2] and tag not in _VOID and token.start() not in kept and _ASIDE_NAMES.search(
                    " ".join(filter(None, sum(_NAMES.findall(token[4]), ())))):
                flush()
                stack.append((tag, tag, True, token.start()))
            elif token[2] and stack and stack[-1][0] == tag:
                stack.pop()
            continue
        flush()
        if token[2]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        while stack and stack[-1][0] in _CLOSED_BY_NEXT.get(tag, ()):
            stack.pop()
        names = " ".join(filter(None, sum(_NAMES.findall(token[4]), ())))
        if tag not in _VOID:
            aside = bool(stack and stack[-1][2]) or token.start() not in kept and (
                tag in _ASIDE_TAGS or tag not in ("html", "body", *MAIN) and bool(_ASIDE_NAMES.search(names)))
            if tag in MAIN:
                if aside:
                    around[tag].update(x[3] for x in stack)
                open_article |= tag == "article" and not aside
            stack.append((tag, f"{tag}.{names}" if names else tag, aside, token.start()))
            found.append((tuple(x[1] for x in stack), None))
    if place < len(html):
        read(len(html))
    flush()
    # Beside an article that is read anyway, further ones are comments or teasers.
    inside = around["main"] | (set() if open_article else around["article"])
    return found, frozenset(inside or (set() if open_text or open_article else around["text"]))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, slot, fixed): where the host's template holds the page's own text.

    ``slot`` is the template's ``article`` or ``main`` element, null without
    one. ``fixed`` lists the paths whose text is the same on different pages.
    """

    def tokens(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for host, page, html in zip(frame["host"], frame["page"], frame["html"]):
            counts: dict[str, list[int]] = {}
            own: dict[str, int] = {}
            content = 0
            for path, text in blocks(html):
                if text is None:
                    counts.setdefault("/".join(path), [0, 0])[0] += 1
                else:
                    for depth in range(1, len(path) + 1):
                        counts.setdefault("/".join(path[:depth]), [0, 0])[1] += len(text)
                    data, name = text.encode("utf-8", "replace") + b"\n", "/".join(path)
                    own[name], content = crc32(data, own.get(name, 0)), crc32(data, content)
            rows += [(host, page, path, count, size, own.get(path, -1), content) for path, (count, size) in counts.items()]
        return pd.DataFrame(rows, columns=["host", "page", "path", "count", "size", "own", "content"])

    found = pages.select("host", F.monotonically_increasing_id().alias("page"), "html").mapInPandas(
        lambda frames: over_columns(frames, tokens),
        "host string, page long, path string, count int, size long, own long, content long")
    # Equal sums of page hashes mean equal occurrence vectors: once in each of the same pages.
    own = F.when(F.col("own") >= 0, F.col("own"))
    classes = stored(found.groupBy("host", "path").agg(
        F.max("count").alias("most"), F.count("*").alias("support"), F.sum("size").alias("size"),
        F.sum(F.xxhash64("page", "count") % (1 << 40)).alias("vector"), F.count(own).alias("texts"),
        ((F.min(own) == F.max(own)) & (F.min("content") < F.max("content"))).alias("same")), "page-classes")
    # The class with most support that holds text is the host's outer template; nested ones lie inside it.
    name = F.regexp_extract("path", r"([^/.]*)(?:\.[^/]*)?$", 1)
    totals = classes.where("most = 1").groupBy("host").agg(F.max("support").alias("pages"))
    rated = classes.join(totals, "host").where("size > 0 and support * 2 > pages").withColumn("main", name.isin(*MAIN) & (F.col("most") == 1))
    return rated.groupBy("host").agg(
        F.max_by(F.when(F.col("main"), F.col("path")), F.struct("main", -F.length("path"), "support", "vector", "path")).alias("slot"),
        F.collect_list(F.when(F.col("same") & (F.col("texts") * 2 > F.col("pages")), F.col("path"))).alias("fixed"))


def main_text(html: str | None, slot: str | None, fixed: Collection[str] = ()) -> str:
    """Blocks of the slot, or of the page's own article, or all but the fixed ones where it has neither.

    A page with fixed blocks only is returned whole.
    """
    found = [(path, text) for path, text in blocks(html) if text]
    inside = [text for path, text in found if slot and ("/".join(path) + "/").startswith(slot + "/")]
    inside = inside or [text for path, text in found if any(x.partition(".")[0] in MAIN for x in path)]
    inside = inside or [text for path, text in found if "/".join(path) not in fixed]
    return "\n\n".join(inside or [text for _, text in found])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row; null, empty and textless pages give an empty text.

    Pages without a usable url share one template.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.coalesce(
        F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit(""))).alias("host"))
    templates = stored(deduce_templates(hosted), "page-templates")

    def extract(frame: pd.DataFrame) -> pd.DataFrame:
        texts = [main_text(html, slot, () if fixed is None else set(fixed))
                 for html, slot, fixed in zip(frame["html"], frame["slot"], frame["fixed"])]
        return pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(x) for x in texts]})

    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "slot", "fixed").mapInPandas(
        lambda frames: over_columns(frames, extract), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
