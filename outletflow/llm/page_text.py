"""The main text of web pages, without what their site repeats.

A page is parsed into elements. Parts that name themselves as something else
than the article (navigation, forms, adverts, comments ...) are left out.
Sites also have templates that nothing names: every remaining element, with
all it holds, is hashed, Spark counts for each host on how many pages a hash
occurs, and elements found on most pages of their host are left out too. Copies
of an article count once, so that repeated pages don't make it a template.

A host's list of template hashes is short whatever its number of pages: with n
elements a page, at most n / TEMPLATE_SHARE hashes can pass.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from outletflow.llm.host_reputation import url_host
from outletflow.llm.recurring import recurring_items
from outletflow.llm.staging import stage

#: An element is template if over half of its host's distinct articles have it, and 20 at least.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 20

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
#: Elements that never belong to an article.
_OTHER = {"nav", "footer", "aside", "form", "button", "select", "svg", "canvas", "object", "audio", "video",
          "dialog", "menu", "head", *_RAW}
#: Names that say the same of any element, as its role, id or one of its classes.
_OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notification alert popup modal newsletter subscribe subscription comment comments replies respond disqus "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended "
    "widget complementary contentinfo search".split())
_OTHER_NAMES = {"side-bar", "site-header", "page-header"}
#: Words that such a name may have besides. Any other word makes it a name of something else, like has-sidebar.
_PLACE_WORDS = set(
    "area articles bar block bottom box button buttons container form global inner items left link links list main mobile "
    "outer page panel posts primary right secondary section site slot stories top wrap wrapper".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A start tag of these ends an open paragraph.
_ENDS_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form",
           "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
           "table", "ul"}
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table", "article", "main", "body", "section", "div"}


@dataclass
class Element:
    tag: str
    other: bool = False
    named: bool = False  # other by its names only
    parts: list = field(default_factory=list)  # texts and elements in order
    digest: int = 0

    def close(self) -> None:
        held = [x if isinstance(x, str) else f"<{x.digest:x}>" for x in self.parts]
        self.digest = xxh3_64_intdigest("\0".join([self.tag, *held]).encode("utf-8", "surrogatepass")) >> 1


@lru_cache(65536)
def _names_other(name: str) -> bool:
    words = re.split("[-_]+", name.strip("-_"))
    return name in _OTHER_NAMES or (
        any(x in _OTHER_WORDS for x in words)
        and all(x in _OTHER_WORDS or x in _PLACE_WORDS or x.isdigit() for x in words))


def _is_named_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element's names say that it isn't part of an article. Ids of
    headings, and of sections in an article, are made from their titles."""
    read = {"class", "role"} if tag in _HEADINGS or in_article and tag == "section" else {"class", "role", "id"}
    return any(_names_other(name) for key, a, b, c in _ATTRIBUTE.findall(attributes) if key.lower() in read
               for name in (a or b or c).lower().split())


def parse(page: str | None) -> Element:
    """The tree of a whole page. Tags may be left open, as browsers allow; what
    isn't a tag is text."""
    page = page or ""
    root = Element("html")
    stack, at = [root], 0
    still_open: Counter[str] = Counter()  # by tag, so that no deep page is searched for what it lacks
    # A tag without an end is text. Nothing behind the last end is tried as one.
    last = page.rfind(">") + 1

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            still_open[element.tag] -= 1
            element.close()

    while match := _TOKEN.search(page, at, last):
        if match.start() > at:
            stack[-1].parts.append(page[at:match.start()])
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            at = len(page)
        tag = (match[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if match[1]:
            if still_open[tag] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            continue
        if tag in _ENDS_P or tag in _ITEMS:
            ends = _ITEMS.get(tag, set()) | {"p"}
            for k in range(len(stack) - 1, 0, -1) if any(still_open[end] > 0 for end in ends) else ():
                if stack[k].tag in ends:
                    close(k)
                elif stack[k].tag in _HOLDERS:
                    break
        # Names of inline elements say how text looks: a comment in code, say.
        named = tag not in _OTHER and tag not in _INLINE and bool(match[3]) and _is_named_other(
            tag, match[3], still_open["article"] > 0)
        element = Element(tag, named or tag in _OTHER, named)
        stack[-1].parts.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            stack.append(element)
            still_open[tag] += 1
    stack[-1].parts.append(page[at:].split("<!--")[0])
    close(0)
    return root


def _articles(element: Element, tags: tuple[str, ...]) -> list[Element]:
    """The outermost elements of the given kinds that aren't part of others."""
    found, waiting = [], [element]
    while waiting:
        x = waiting.pop()
        if x.tag in tags:
            found.append(x)
        else:
            waiting += [y for y in reversed(x.parts) if isinstance(y, Element) and not y.other]
    return found


def _uncover(root: Element, tag: str) -> None:
    """Takes the only element of a kind, and all that hold it, for part of the
    page's text, whatever the names of its holders say."""
    found, waiting = [], [(root, ())]
    while waiting:
        x, holders = waiting.pop()
        if x.tag == tag and not x.other:
            found.append(holders)
        elif x.named or not x.other:
            inside = (*holders, x) if x.named else holders
            waiting += [(y, inside) for y in x.parts if isinstance(y, Element)]
    if len(found) == 1:
        for x in found[0]:
            x.other = False


def article_elements(page: str | None) -> list[Element]:
    """Where the main text is: the articles, else the main element, else all
    but the page's header."""
    root = parse(page)
    _uncover(root, "main")
    if found := _articles(root, ("article",)):
        return found
    # A single article in something named otherwise may be a teaser, so what stands around it is kept too.
    _uncover(root, "article")
    if found := _articles(root, ("main",)):
        return found
    for x in _articles(root, ("header",)):
        x.other = True
    return [root]


def element_hashes(page: str | None) -> list[int]:
    """Distinct hashes of the elements inside the main text."""
    found, waiting = set(), article_elements(page)
    waiting = [y for x in waiting for y in x.parts]
    while waiting:
        x = waiting.pop()
        if isinstance(x, Element) and not x.other and x.tag not in _INLINE:
            found.add(x.digest)
            waiting += x.parts
    return list(found)


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The blocks of the main text in page order, with an empty line between
    them, without elements whose hash is in ``template``. Character references are decoded, and white
    space in a block becomes one space."""
    blocks: list[list[str]] = [[]]
    waiting: list = list(reversed(article_elements(page)))
    while waiting:
        x = waiting.pop()
        if x is None:
            blocks.append([])
        elif isinstance(x, str):
            blocks[-1].append(x)
        elif x.tag == "br":
            blocks[-1].append(" ")
        elif x.other or x.digest in template:
            if x.tag not in _RAW and x.tag not in _INLINE:  # a script doesn't end its paragraph
                blocks.append([])
        elif x.tag in _INLINE:
            waiting += reversed(x.parts)
        else:
            blocks.append([])
            waiting += [None, *reversed(x.parts)]
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n\n".join(line for line in lines if line)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _hashes(pages: pd.Series) -> pd.Series:
    return pages.map(element_hashes, na_action=None)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _held(pages: pd.Series, hashes: pd.Series) -> pd.Series:
    return pd.Series([sorted(set(element_hashes(page)).intersection(some)) for page, some in zip(pages, hashes)],
                     dtype=object)


@F.pandas_udf(T.StringType())
def _text(pages: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([main_text(page, frozenset(() if template is None else template))
                      for page, template in zip(pages, templates)], dtype=object)


def host_templates(pages: DataFrame, url: str = "url", page: str = "html", share: float = TEMPLATE_SHARE,
                   least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``host`` and ``template``: hashes of elements in over ``share`` of the
    host's distinct articles. Hosts without any are left out."""
    rows = pages.select(url_host(F.col(f"`{url}`")).alias("host"), _hashes(F.col(f"`{page}`")).alias("found"))
    # Each page also adds one null, which counts the pages of its host.
    counted = rows.select("host", F.explode(F.concat(
        F.array(F.lit(None).cast("long")), F.coalesce("found", F.array().cast("array<bigint>")))).alias("hash"))
    counted = stage(counted.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("pages"))
                    .where(F.col("pages") >= least_pages), "page-elements")
    totals = counted.where("hash is null").select(F.col("host").alias("site"), F.col("pages").alias("total"))
    common = stage(
        counted.where("hash is not null").join(totals, F.col("host") == F.col("site"))
        .where(F.col("pages") > share * F.col("total"))
        .groupBy("site").agg(F.collect_list("hash").alias("hashes")), "page-common")
    html_of = pages.select(url_host(F.col(f"`{url}`")).alias("site"), F.col(f"`{page}`").alias("html"))
    holding = html_of.join(common, "site").select(
        "site", _text("html", F.lit(None).cast("array<bigint>")).alias("text"), _held("html", "hashes").alias("found"))
    return recurring_items(holding.where(F.size("found") > 0), totals, share, least_pages).select(
        F.col("site").alias("host"), F.col("items").alias("template"))


def extract_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``text``; empty for null or
    empty pages and those without any. Pages with a null or odd url share the
    empty host."""
    templates = stage(host_templates(pages, url, page), "page-templates")
    templates = templates.select(F.col("host").alias("_page_host"), F.col("template").alias("_page_template"))
    joined = pages.join(templates, url_host(F.col(f"`{url}`")) == F.col("_page_host"), "left")
    return joined.withColumn(text, _text(F.col(f"`{page}`"), F.col("_page_template"))).drop(
        "_page_host", "_page_template")
