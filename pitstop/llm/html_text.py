"""Main text of web pages, by deducing the template of their site.

Pages of one host come from one template. A token of the template occurs in
every page as often as the template says, so tokens of the same part have the
same occurrence vector: how often they occur in page 1, page 2, and so on.
Tokens are grouped by that vector. Here a token is an element, named by the
template elements it is nested in, or a whole block of text at its place. As
names hold all that is around an element, the groups nest into one template. A
block whose vector is that of its element, or of the page as a whole, is part of
the template: a fixed notice, not an article. What the template leaves open are
its slots, and the slots of the article make the main text.

Vectors are as long as a host has distinct pages: copies of an article say no more
about the template than the article itself. Vectors are never gathered: each page
adds one hash per token to a sum, and equal sums stand for equal vectors. So a host
with a third of all pages costs one row per token and task. Pages are parsed
once; what follows reads their blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstop.session import fresh_folder, ship_with_tasks

ship_with_tasks(__name__)

# In fewer pages than this a block needs two signs to count as part of the template.
MANY_PAGES = 10

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
NOT_TEXT = set("head title script style noscript template svg math iframe object canvas select option button textarea nav footer aside menu dialog".split())
NOT_TEXT_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
NOT_TEXT_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
CONTENT = {"article", "main"}
NOT_TEXT_IN_FORMS = {"label", "legend"}
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Elements that may lack an end tag: which open ones a start tag ends, and the elements it does not look beyond.
_ROW = {"caption", "colgroup", "td", "th", "tr"}
ENDED_BY = {
    "body": ({"head"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"caption", "colgroup", "td", "th"}, {"table", "tr"})),
    "tr": (_ROW, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROW | {"thead", "tbody", "tfoot"}, {"table"})),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
AROUND_PARAGRAPHS = {"button", "caption", "object", "table", "td", "template", "th"}


class _Open(NamedTuple):
    """An element that is open: its place in the template, and what holds for the text in it."""

    tag: str
    place: int
    dropped: bool
    in_content: bool
    form: int  # the innermost form around it


BODY = _Open("", 0, False, False, -1)


class _Page(HTMLParser):
    """Blocks of text of one page, each with its place: a hash of the elements it is nested in.

    Time and memory are linear in the page, however deeply its elements are nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.n_open: Counter[str] = Counter()  # open elements by tag
        self.elements: Counter[int] = Counter({BODY.place: 1})
        self.blocks: list[tuple[int, bool, str]] = []  # place, whether in an article, text
        self.parts: list[str] = []
        self.forms: list[int] = []  # of each block
        self.form_around: list[int] = []  # of each form; -1 for none
        self.has_article = False
        self.article_forms: set[int] = set()  # those around an article

    def _inner(self) -> _Open:
        return self.open[-1] if self.open else BODY

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            inner = self._inner()
            self.blocks.append((inner.place, inner.in_content, text))
            self.forms.append(inner.form)

    def _end_from(self, first: int) -> None:
        self.n_open.subtract(e.tag for e in self.open[first:])
        del self.open[first:]

    def _end_open(self, tags: set[str], bounds: set[str]) -> None:
        """End the outermost open element of ``tags`` within ``bounds``, and all in it."""
        first, left = None, sum(self.n_open[t] for t in tags)
        for i in range(len(self.open) - 1, -1, -1):
            if not left or self.open[i].tag in bounds:
                break
            if self.open[i].tag in tags:
                first, left = i, left - 1
        if first is not None:
            if any(e.tag in BLOCKS for e in self.open[first:]):
                self._end_block()
            self._end_from(first)

    def leave_out_forms(self) -> None:
        """Drop the text of forms, but not of one that holds the article or, where none is marked, most of the text."""
        if not self.form_around:
            return
        kept = self.article_forms
        if not self.has_article:
            size = [0] * len(self.form_around)
            for (_, _, text), form in zip(self.blocks, self.forms, strict=True):
                if form >= 0:
                    size[form] += len(text)
            for form in range(len(size) - 1, -1, -1):
                if self.form_around[form] >= 0:
                    size[self.form_around[form]] += size[form]
            total = sum(len(text) for _, _, text in self.blocks)
            kept = {form for form, n in enumerate(size) if 2 * n > total}
        stays = {-1}
        for form, around in enumerate(self.form_around):
            if form in kept and around in stays:
                stays.add(form)
        self.blocks = [b for b, form in zip(self.blocks, self.forms, strict=True) if form in stays]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br" or tag in ("td", "th"):
            self.parts.append(" ")
        if self._inner().tag == "head" and tag not in IN_HEAD:
            self._end_from(-1)  # the body starts
        if tag in VOID:
            return
        if tag in ENDED_BY:
            self._end_open(*ENDED_BY[tag])
        if tag in BLOCKS and self.open and (self.open[-1].tag == "p" or self.open[-1].tag not in BLOCKS):
            self._end_open({"p"}, AROUND_PARAGRAPHS)  # a block ends an open paragraph
        given = {k: v or "" for k, v in attrs}
        names = set(re.split(r"[^a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower()))
        inner = self._inner()
        form = inner.form
        dropped = (
            inner.dropped
            or tag in NOT_TEXT
            or (form >= 0 and tag in NOT_TEXT_IN_FORMS)
            or (tag == "header" and not inner.in_content)
            or (tag not in CONTENT and tag not in ("html", "body") and bool(names & NOT_TEXT_NAMES))
            or given.get("role", "").lower() in NOT_TEXT_ROLES
            or "hidden" in given
        )
        if tag == "form":
            self.form_around.append(form)
            form = len(self.form_around) - 1
        elif tag in CONTENT and not dropped:
            self.has_article = True
            around = form
            while around >= 0 and around not in self.article_forms:
                self.article_forms.add(around)
                around = self.form_around[around]
        if tag in BLOCKS or dropped:
            # Signed, as Spark's long is.
            place = xxhash.xxh64_intdigest(f"{inner.place}/{tag}.{given.get('class', '')}".encode(errors="replace")) - (1 << 63)
            self.elements[place] += 1
            self.n_open[tag] += 1
            self.open.append(_Open(tag, place, dropped, inner.in_content or tag in CONTENT, form))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if self.n_open[tag]:
            self._end_from(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if self._inner().tag == "head" and data.strip():
            self._end_from(-1)  # text starts the body
        if not self._inner().dropped:
            self.parts.append(data)


def _parsed(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    page.leave_out_forms()
    return page


def _chosen(blocks: Column, template: Column) -> Column:
    """Text of the article's blocks, or of all if there is no article, without those of the template."""
    own = F.filter(blocks, lambda b: ~F.array_contains(template, b["block"]))
    article = F.filter(own, lambda b: b["in_article"])
    return F.array_join(F.transform(F.when(F.size(article) > 0, article).otherwise(own), lambda b: b["text"]), "\n\n")


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Elements of each page with their counts, and its blocks; a block's count is at its first occurrence, else 0."""
    for frame in frames:
        elements, blocks = [], []
        for html in frame["html"]:
            page = _parsed(html)
            elements.append([{"place": place, "n": n} for place, n in page.elements.items()])
            left = Counter((place, text) for place, _, text in page.blocks)
            blocks.append([{"place": p, "in_article": a, "text": t, "n": left.pop((p, t), 0)} for p, a, t in page.blocks])
        yield frame[["page_id", "url", "host"]].assign(elements=elements, blocks=blocks)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and host of ``pages`` with the elements and blocks of their html; ``block`` is the hash of a text at its place."""
    parsed = pages.select("page_id", "url", "host", "html").mapInPandas(
        _parse,
        "page_id long, url string, host string, elements array<struct<place long, n int>>, "
        "blocks array<struct<place long, in_article boolean, text string, n int>>",
    )
    return parsed.select(
        "page_id",
        "url",
        "host",
        "elements",
        F.transform(
            "blocks",
            lambda b: F.struct(b["place"].alias("place"), F.xxhash64(b["place"], b["text"]).alias("block"), b["in_article"].alias("in_article"), b["text"].alias("text"), b["n"].alias("n")),
        ).alias("blocks"),
    )


def site_templates(parsed: DataFrame, many_pages: int = MANY_PAGES) -> DataFrame:
    """(host, template) with the hashes of the text blocks that belong to the template of each host.

    Two pages with different texts are enough to deduce a template. With fewer than ``many_pages`` that hold
    a block, it must occur as often as its element and as the page itself, so once in every page and alone
    at its place; with more, one of the two will do. In an article only blocks as frequent as their element count, and only
    in many pages: few articles may well share a heading or a quotation.
    """
    tokens = F.concat(
        F.transform("elements", lambda e: F.struct(e["place"].alias("place"), F.lit(None).cast("long").alias("block"), F.lit(False).alias("in_article"), e["n"].alias("n"))),
        F.transform(
            F.filter("blocks", lambda b: b["n"] > 0),
            lambda b: F.struct(b["place"].alias("place"), b["block"].alias("block"), b["in_article"].alias("in_article"), b["n"].alias("n")),
        ),
    )
    # Pages with the same text at the same places are copies. Their empty elements may differ; the least list stands for all.
    distinct = parsed.select("host", F.xxhash64(F.col("blocks.block")).alias("content"), tokens.alias("tokens")).groupBy("host", "content").agg(F.min("tokens").alias("tokens"))
    part = F.xxhash64("content", "token.n")
    vectors = (
        distinct.select("host", "content", F.explode("tokens").alias("token"))
        # Halves of a hash, so that their sums stay within a long.
        .select("host", "token.place", "token.block", "token.in_article", part.bitwiseAND(0xFFFFFFFF).alias("low"), F.shiftright(part, 32).alias("high"))
        .groupBy("host", "place", "block", "in_article")
        .agg(F.sum("low").alias("low"), F.sum("high").alias("high"), F.count(F.lit(1)).alias("n_pages"))
        .where("n_pages > 1")
    )
    elements = vectors.where("block IS NULL").select("host", "place", "low", "high")
    blocks = vectors.where("block IS NOT NULL")
    as_element = blocks.join(elements, ["host", "place", "low", "high"], "left_semi")
    whole_page = elements.where(F.col("place") == BODY.place).drop("place")
    as_page = blocks.where("NOT in_article").join(whole_page, ["host", "low", "high"], "left_semi")
    columns = ["host", "block", "n_pages"]
    fixed = (
        as_element.select(columns).unionByName(as_page.select(columns))
        .groupBy("host", "block").agg(F.count(F.lit(1)).alias("signs"), F.max("n_pages").alias("n_pages"))
        .where((F.col("signs") == 2) | (F.col("n_pages") >= many_pages))
    )
    # A template has no more blocks than a page of its host.
    return fixed.groupBy("host").agg(F.collect_set("block").alias("template"))


def extract_text(pages: DataFrame, many_pages: int = MANY_PAGES) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    Takes ``page_id``, ``url`` and ``html`` of ``pages``; other columns are not read. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out. White
    space inside a block becomes one space; blocks are joined in page order by an empty line. A null
    or empty page, and one without text, gives the empty string. Pages without a url count as one host.
    Repeated rows are treated alike; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    parsed_pages(pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    # Written, the templates have a known size, by which Spark decides whether to broadcast them.
    site_templates(parsed, many_pages).write.parquet(f"{folder}/templates")
    templates = spark.read.parquet(f"{folder}/templates").withColumnRenamed("host", "_host")
    text = _chosen(F.col("blocks"), F.coalesce("template", F.array().cast("array<long>")))
    return (
        parsed.join(templates, F.col("host") == F.col("_host"), "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
