"""Main text of web pages, without what a site repeats on its pages.

Every element with text is hashed by its name and words, in the article as well as around it. Per host, Spark counts on how
many different pages each hash occurs, and at which places. Elements that recur at the same place are part of the site's
template and are deleted; what pages quote here and there stays, and so do sentences that are as common on other sites.
Elements whose name or class says that they are not part of the article are deleted too. Where a page marks its article, only
that is read.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.graph import saved
from cairn.llm.text import slices

LEAST_PAGES = 5
# A part that is so many times more common on a host than on the others belongs to that host.
TIMES_MORE = 10
# So many hosts may be addresses of one site.
MIRRORS = 3

#: Elements whose content is raw text up to their end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that never have content.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that are not part of an article.
_ASIDE = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "nav", "menu", "aside", "footer",
          "form", "button", "select", "textarea", "input", "dialog", "title", "xmp"}
#: Elements that flow within a line of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Classes, ids and roles that name parts other than the article. Only whole names count: "no-sidebar" describes a page without one.
_NAMED = set("""
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer
    header masthead topbar cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup login share sharing social
    related recommended comment comments replies disqus respond pagination pager widget toolbar skip contentinfo complementary search
    site-header site-footer page-footer site-nav site-navigation main-nav main-menu main-navigation nav-menu nav-links top-nav ad-banner ad-container
    ad-slot cookie-banner cookie-notice cookie-consent comments-area comment-list comment-respond share-buttons social-share social-links social-media
    related-posts related-articles related-links recommended-posts newsletter-signup search-form skip-link widget-area
    """.split())
#: Asides that some pages wrap around everything, such as one form for the whole page.
_WRAPPING = {"nav", "menu", "aside", "footer", "header", "form", "dialog"}
# A quote opens a value only after "=", so a stray one doesn't swallow what follows.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_TITLE = re.compile(r"(?is)<title[^>]*>(.*?)</title")


@dataclass
class Element:
    name: str
    aside: bool = False
    children: list = field(default_factory=list)


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or name == "header" and not in_article:
        return True
    if name in {"html", "body", "article", "main"}:
        return False
    found: dict[str, str] = {}
    for key, *value in _ATTRIBUTE.findall(attributes):
        found.setdefault(key.lower(), "".join(value).strip().lower())
    if "hidden" in found or found.get("aria-hidden") == "true":
        return True
    names = {x.replace("_", "-") for key in ("class", "id", "role") for x in found.get(key, "").split()}
    return bool(names & _NAMED - ({"header"} if in_article else set()))


def _length(element: Element) -> int:
    """Characters of text in an element, asides included."""
    total, waiting = 0, [element]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            total += len(node.strip())
        elif node.name not in _ASIDE - _WRAPPING:
            waiting.extend(node.children)
    return total


def _spare_article(root: Element) -> None:
    """Read the elements around the article, even if their names or attributes say that they are asides.

    The article is the main element or an article with a top heading, else any article; on pages that mark none, what holds
    the first top heading and most of the text.
    """
    found: dict[str, list] = {"main": [], "titled": [], "article": [], "h1": []}
    waiting: list = [(root, None, None)]
    while waiting:
        element, asides, article = waiting.pop()
        if element.name in _ASIDE - _WRAPPING:
            continue
        if element.aside:
            asides = element, asides
        if element.name == "article":
            article = element, asides
        if element.name in {"main", "article", "h1"}:
            found[element.name].append((element, asides))
        if element.name == "h1" and article:
            found["titled"].append(article)
        waiting.extend((x, asides, article) for x in reversed(element.children) if isinstance(x, Element))
    marked = [found["main"], found["titled"]] if found["main"] or found["titled"] else [found["article"]]
    for group in marked:
        if group and all(asides for _, asides in group):
            _, asides = max(group, key=lambda x: _length(x[0]))
            while asides:
                asides[0].aside, asides = False, asides[1]
    if not any(marked) and found["h1"]:
        asides = found["h1"][0][1]
        while asides:
            if 2 * _length(asides[0]) > _length(root):
                asides[0].aside = False
            asides = asides[1]


def parse(page: str | None) -> Element:
    """The page's elements as a tree; unclosed and stray tags are mended as browsers do in the common cases."""
    page = page or ""
    root = Element("html")
    stack, at = [root], 0
    while found := _TOKEN.search(page, at):
        if found.start() > at:
            stack[-1].children.append(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name not in _INLINE and name not in _VOID or name in {"hr"}:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name not in _INLINE), 0)
            if stack[depth].name == "p" or name == "li" == stack[depth].name:
                del stack[depth:]
        element = Element(name, _is_aside(name, found[3], any(x.name in {"article", "main"} for x in stack)))
        stack[-1].children.append(element)
        if name in _RAW:
            end = re.compile(rf"(?i)</{name}\s*>").search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not found[3].endswith("/"):
            stack.append(element)
    if at < len(page) and "<" not in page[at:at + 1]:
        stack[-1].children.append(page[at:])
    _spare_article(root)
    return root


def article_parts(root: Element) -> list[Element]:
    """The elements marked as the page's main part, in page order, or the whole page."""
    for name in ("article", "main"):
        found, waiting = [], [root]
        while waiting:
            element = waiting.pop()
            if element.name == name:
                found.append(element)
            else:
                waiting.extend(x for x in reversed(element.children) if isinstance(x, Element) and not x.aside)
        if found:
            return found
    return [root]


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _words(pieces: list[str]) -> str:
    return " ".join(html.unescape("".join(pieces)).split())


def subtree_hashes(root: Element) -> dict[int, tuple[int, int, int]]:
    """By id, the hash of every element that may belong to a template, and its place counted from the first and from the last sibling.

    The hash is that of the element's name and words. A place is even when counted from the first sibling, else odd, and covers
    the names of the elements around. Elements within a line of text are left to the block around them.
    """
    hashes, pieces = {}, []
    waiting: list = [(root, 0, 0, 0, None)]
    while waiting:
        node, path, first, last, start = waiting.pop()
        if isinstance(node, str):
            pieces.append(node)
            continue
        if start is None:
            if node.name not in _INLINE:
                pieces.append(" ")
            waiting.append((node, path, first, last, len(pieces)))
            within = zlib.crc32(node.name.encode("utf-8", "replace"), path)
            line = any(isinstance(x, str) and x.strip() for x in node.children)
            children = [x for x in node.children if isinstance(x, str) or not x.aside]
            number, count = 0, sum(isinstance(x, Element) for x in children)
            entries = []
            for child in children:
                if isinstance(child, str):
                    entries.append((child, 0, 0, 0, None))
                else:
                    # Parts of a line have no place of their own.
                    entries.append((child, within, -1 if line and child.name in _INLINE else number, count - 1 - number, None))
                    number += 1
            waiting.extend(reversed(entries))
            continue
        words = _words(pieces[start:]) if first >= 0 and node.name not in {"html", "body", "main"} else ""
        if node.name not in _INLINE:
            pieces.append(" ")
        if words:
            hashes[id(node)] = (_digest(f"{node.name} {words}"), *(zlib.crc32(b"%d" % at, path) >> 2 << 1 | odd for odd, at in enumerate((first, last))))
    return hashes


def identity(page: str, root: Element) -> int:
    """A hash of the page's title, headings and longest block, which copies of an article share whatever is around them."""
    headings, waiting = _TITLE.findall(page)[:1], [root]
    while waiting:
        element = waiting.pop()
        if element.name in {"h1", "h2"}:
            headings.append(" ".join(block_texts([element], {}, set())))
        waiting.extend(x for x in reversed(element.children) if isinstance(x, Element) and not x.aside)
    return _digest("\n".join([*headings, max(block_texts([root], {}, set()), key=len, default="")]))


def block_texts(parts: list[Element], hashes: dict[int, tuple[int, int, int]], template: set[int]) -> list[str]:
    """Texts of the blocks in page order, white space collapsed, without asides and template elements."""
    blocks, line = [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(text)

    waiting: list = [*reversed(parts)]
    while waiting:
        node = waiting.pop()
        if node is None:
            close()
        elif isinstance(node, str):
            line.append(node)
        elif node.aside or template and hashes.get(id(node), (None,))[0] in template:
            continue
        elif node.name in _INLINE:
            waiting.extend(reversed(node.children))
        elif node.name in _VOID:
            line.append(" ")
        else:
            close()
            waiting.append(None)
            waiting.extend(reversed(node.children))
    close()
    return blocks


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        articles, elements, places = [], [], []
        for page in batch.column("html").to_pylist():
            root = parse(page)
            found = sorted({(element, place) for element, *both in subtree_hashes(root).values() for place in both})
            articles.append(identity(page, root))
            elements.append([x for x, _ in found])
            places.append([x for _, x in found])
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("content"), pa.array(articles, pa.int64()),
                                          pa.array(elements, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                                         ["host", "content", "article", "elements", "places"])


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
            root = parse(page)
            texts.append(" ".join(block_texts(article_parts(root), subtree_hashes(root) if template else {}, set(template or ()))))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text, n_chars.

    An element belongs to a host's template when it recurs at one place on ``least_pages`` or more of its pages, however many
    the host has, and at least half of the pages that have it have it there. If more than three hosts have it, it must also
    stand on half of this host's pages or be ten times as common here as on the others. Copies of a page, and pages with the same title,
    headings and longest block, count once. Pages without url have no host and lose no template elements. Null and empty pages have the
    empty text. Repeated rows are returned each; other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    keyed = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("content"))
    found = saved(keyed.where("html is not null and host != ''").select("host", "content", "html")
                  .mapInArrow(_hash_pages, "host string, content bigint, article bigint, elements array<bigint>, places array<bigint>")
                  .dropDuplicates(["host", "content"]), "elements")
    once = found.groupBy("host", "article").agg(F.min_by(F.struct("elements", "places"), "content").alias("page"))
    places = saved(once.select("host", F.explode(F.arrays_zip("page.elements", "page.places")).alias("at"))
                   .groupBy("host", F.col("at.elements").alias("element"), F.col("at.places").alias("place")).agg(F.count("*").alias("n")), "places")
    on_pages = F.sum(F.when(F.col("place") % 2 == 0, F.col("n")))
    recurring = (places.groupBy("host", "element").agg(F.max("n").alias("most"), on_pages.alias("pages"))
                 .where((F.col("most") >= least_pages) & (2 * F.col("most") >= F.col("pages"))))
    everywhere = (places.join(recurring.select("element").distinct(), "element", "left_semi")
                  .groupBy("element", "host").agg(on_pages.alias("pages"))
                  .groupBy("element").agg(F.count("*").alias("hosts"), F.sum("pages").alias("all_pages")))
    hosts = saved(found.groupBy("host").agg(F.count_distinct("article").alias("of")), "pages-by-host")
    total = hosts.agg(F.sum("of")).first()[0] or 0
    usual_here = 2 * F.col("pages") >= F.col("of")
    rare_elsewhere = F.col("pages") * (total - F.col("of")) >= TIMES_MORE * (F.col("all_pages") - F.col("pages")) * F.col("of")
    often = (recurring.join(hosts, "host").join(everywhere, "element")
             .where(usual_here | rare_elsewhere | (F.col("hosts") <= MIRRORS)).select("host", "element"))
    template = saved(found.select("host", "content", F.explode(F.array_distinct("elements")).alias("element")).join(often, ["host", "element"])
                     .groupBy("host", "content").agg(F.collect_set("element").alias("template")), "template")
    return (keyed.join(template, ["host", "content"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(_read_pages, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("bigint")))
