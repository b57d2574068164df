"""Main text of web pages by wrappers inferred for each host.

A wrapper is a union-free regular expression over tags and texts. It starts as
a host's first page and is aligned with each further page: a text that differs
becomes a text slot, a tag that only some pages have becomes optional, and a
tag that follows itself becomes a repeated group. Wrappers align with each
other in the same way, so every task folds its own pages and the results are
merged by host. The finished wrapper tells a page's own text from the host's
furniture.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import Memo

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_HINT = re.compile(r"[a-z]+")
_HAVING = re.compile(r"(?:no|has|have|with|without)[-_]")

#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = set("script style textarea title noscript iframe xmp".split())
#: Elements that are part of the text around them.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
FURNITURE = set("head nav footer aside form script style noscript template iframe svg canvas button select textarea dialog menu object audio video title".split())
#: Elements that hold a whole page or its main part, whatever their names say.
WHOLE = {"html", "body", "main"}
#: Words in class, id and role that mark other parts than the article.
OTHER_PARTS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted promotion "
    "related recommended replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "contentinfo complementary search".split())
#: Words that mark the article.
ARTICLE_PARTS = set("article articlebody main content post entry story".split())
#: Blocks that end an open paragraph, and elements that end an open one of their kind.
SELF_CLOSING = {"li": {"ul", "ol"}, "p": set(), "td": {"table"}, "tr": {"table"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
TEXT = "#"
#: Pages that must agree on a text outside an article before it counts as the host's own.
LEAST_PAGES = 3
#: Elements nested deeper than this are read as the texts they hold.
DEEPEST = 100


class Group:
    """An element of a page or wrapper: its label, what it holds, and how often it occurs."""

    __slots__ = ("label", "parts", "text", "pages", "optional", "repeated")

    def __init__(self, label: str, text: str | None = None):
        self.label, self.text = label, text
        self.parts: list[Group] = []
        self.pages, self.optional, self.repeated = 1, False, False


def _label(tag: str, attributes: str) -> str:
    """The tag with what its names say about its part of the page; other names differ too much to align.

    Names such as ``no-sidebar`` tell what a part has or lacks, not what it is.
    An article is another part only by a whole name, and the page itself never is.
    """
    if _HIDDEN.search(attributes):
        return f"{tag}!"
    names = [n for m in _NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split() if not _HAVING.match(n)]
    found = {w for n in names for w in _HINT.findall(n)}
    hints = set() if tag in WHOLE else set(names) & OTHER_PARTS if tag == "article" else found & OTHER_PARTS
    return tag + ("-" if hints else "+" if found & ARTICLE_PARTS else "")


_labels = Memo(lambda key: _label(*key), 20_000)


def parse(html: str) -> Group:
    """A page's token stream as nested groups; text parts keep their white space and references."""
    root = Group("page")
    open_groups, text, at = [root], [], 0

    def end_text():
        if any(not t.isspace() for t in text):
            open_groups[-1].parts.append(Group(TEXT, "".join(text)))
        text.clear()

    while m := _TOKEN.search(html, at):
        if m.start() > at:
            text.append(html[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in INLINE and not (m[3] and _labels[tag, m[3]][-1] in "-!"):
            if tag == "br":
                text.append(" ")
            if not m[1] or not any(g.label.rstrip("+-!") == tag for g in open_groups[1:]):
                continue
        end_text()
        if m[1]:
            k = next((k for k in range(len(open_groups) - 1, 0, -1) if open_groups[k].label.rstrip("+-!") == tag), 0)
            if k:
                del open_groups[k:]
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = html.find(">", end.end()) + 1 or len(html) if end else len(html)
            open_groups[-1].parts.append(Group(tag))
            continue
        if tag not in INLINE:
            while open_groups[-1].label.rstrip("+-!") == "p":
                open_groups.pop()
        if tag in SELF_CLOSING:
            for k in range(len(open_groups) - 1, 0, -1):
                name = open_groups[k].label.rstrip("+-!")
                if name in SELF_CLOSING[tag]:
                    break
                if name == tag:
                    del open_groups[k:]
                    break
        group = Group(_labels[tag, m[3]])
        open_groups[-1].parts.append(group)
        if tag not in VOID and not m[3].endswith("/"):
            open_groups.append(group)
    if at < len(html):
        text.append(html[at:])
    end_text()
    return _shallow(root)


def _shallow(root: Group) -> Group:
    """``root`` with each group at the deepest level holding its texts directly."""
    level = [root]
    for _ in range(DEEPEST):
        level = [p for g in level for p in g.parts]
    for group in level:
        texts, left = [], group.parts[::-1]
        while left:
            part = left.pop()
            if part.label == TEXT:
                texts.append(part)
            elif not _furniture(part.label):
                left += part.parts[::-1]
        group.parts = texts
    return root


def folded(group: Group) -> Group:
    """A page as a first wrapper: parts that occur again become one repeated group."""
    out = Group(group.label, group.text)
    for part in group.parts:
        own = folded(part)
        same = next((p for p in out.parts if p.label == own.label), None)
        if same is None:
            out.parts.append(own)
        else:
            align(same, own)
            same.pages, same.repeated = 1, True
    return out


def align(wrapper: Group, other: Group) -> Group:
    """Generalise ``wrapper`` so that it also matches ``other``, a folded page or a wrapper."""
    if wrapper.text != other.text:
        wrapper.text = None
    at = 0
    matched = set()
    for part in other.parts:
        k = next((k for k, p in enumerate(wrapper.parts) if p.label == part.label), None)
        if k is None:
            part.optional = True
            wrapper.parts.insert(at, part)
            k = at
        else:
            align(wrapper.parts[k], part)
        matched.add(id(wrapper.parts[k]))
        at = max(at, k + 1)
    for part in wrapper.parts:
        part.optional |= id(part) not in matched
    wrapper.pages += other.pages
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    return wrapper


def to_list(g: Group) -> list:
    return [g.label, g.text, g.pages, g.optional, g.repeated, [to_list(p) for p in g.parts]]


def from_list(x: list) -> Group:
    g = Group(x[0], x[1])
    g.pages, g.optional, g.repeated, g.parts = x[2], x[3], x[4], [from_list(p) for p in x[5]]
    return g


def _short(g: Group, most: int = 200) -> Group:
    """Long texts only differ or not, so a wrapper keeps a digest of them."""
    if g.text is not None:
        text = " ".join(g.text.split())
        g.text = text if len(text) <= most else blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()
    for p in g.parts:
        _short(p, most)
    return g


def _furniture(label: str) -> bool:
    return label[-1] in "-!" or label.rstrip("+") in FURNITURE


def article_label(group: Group, anywhere: bool = False) -> str | None:
    """The label of the element that holds the article: ``article``, then ``main``, then by its names.

    With ``anywhere`` it may lie within parts whose names mark them as others.
    """
    found: set[str] = set()

    def walk(g: Group) -> None:
        for p in g.parts:
            if p.label != TEXT and (not _furniture(p.label) or anywhere and p.label[-1] == "-"):
                found.add(p.label)
                walk(p)

    walk(group)
    named = sorted(x for x in found if x.endswith("+"))
    return next((x for x in ("article", "article+", "main", "main+", *named) if x in found), None)


def main_text(html: str, wrapper: Group) -> str:
    """Blocks of the page's article text, joined by blank lines."""
    page = parse(html)
    article = article_label(page)
    anywhere = article is None
    article = article or article_label(page, anywhere=True)

    def walk(group: Group, known: Group | None, inside: bool, blocks: list[str]) -> list[str]:
        for part in group.parts:
            own = next((p for p in known.parts if p.label == part.label), None) if known else None
            if part.label == TEXT:
                # Outside an article, a text that all the host's pages share is not the page's own.
                shared = article is None and own is not None and own.text is not None and own.pages >= LEAST_PAGES
                if inside and not shared and (text := " ".join(unescape(part.text).split())):
                    blocks.append(text)
            elif anywhere and not inside and part.label[-1] == "-" or not _furniture(part.label) and not (part.label == "header" and not (inside and article)):
                walk(part, own, inside or part.label == article, blocks)
        return blocks

    # Where a host's pages are all alike, nothing tells its own texts from a page's, so all stay.
    return "\n\n".join(walk(page, wrapper, article is None, []) or walk(page, None, article is None, []))


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, Group] = {}
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = _short(folded(parse(html)))
            found[host] = align(found[host], page) if host in found else page
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array([json.dumps(to_list(w)) for w in found.values()], pa.string())], names=["host", "wrapper"])


def _merged(key, rows):
    import pandas as pd

    first, *rest = (from_list(json.loads(w)) for w in rows["wrapper"])
    for other in rest:
        align(first, other)
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(to_list(first))]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` for ``pages`` with ``host, html``: folded in each task, then merged in two steps."""
    parts = pages.where("html is not null").mapInArrow(_wrappers, "host string, wrapper string")
    some = parts.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    return some.groupBy("host", "salt").applyInPandas(_merged, "host string, wrapper string").groupBy("host").applyInPandas(
        _merged, "host string, wrapper string")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers = Memo(lambda w: from_list(json.loads(w)) if w else Group("page"), 2_000)
    for batch in batches:
        texts = [main_text(h, wrappers[w]) if h else "" for h, w in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist())]
        wrappers.trim()
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, text, n_chars``, the article's text without the page's other parts.

    Blocks are in page order, joined by a blank line; white space inside a block
    is one space and character references are decoded. A null or empty page, and
    one without article text, gives an empty text. Pages without a URL share one
    wrapper. Repeated rows are extracted each; other columns are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    wrappers = host_wrappers(pages.select("host", "html"))
    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
