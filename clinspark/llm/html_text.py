"""Extract the main text of web pages with wrappers that are inferred per host.

A page is a stream of tags and text slots. Pages of one host are aligned with each other: where streams agree they
merge, a part that only some have becomes optional, and a part that recurs becomes a repeated group. The result is
the host's wrapper, a regular expression without alternatives. Merging is associative, so tasks merge their own pages
first and only wrappers move. The wrapper also sums the text of each slot over all pages, which shows
where the host keeps its main text. A slot that holds the same text on every page is part of the template, not of the article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.llm.scratch import saved

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
           "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# Blocks that hold a piece of text; a main part is never sought inside one.
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "table", "tr", "td", "th", "tbody", "figure", "figcaption"}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "header", *_RAW}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Names of parts that aren't text of the page. The second list also names parts of articles, such as "entry-header" or "social-history".
_CLEAR = r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|nav|navbar|navigation|newsletter|popup|promo|replies|share|sidebar|signup|sponsor\w*|subscribe"
_UNCLEAR = r"banner|header|menu|notice|related|social|widget"
_ASIDE_NAMES = re.compile(rf"(?:^|[\s_-])(?:{_CLEAR}|{_UNCLEAR})(?=$|[\s_-])", re.I)
_ASIDE_IN_ARTICLE = re.compile(rf"(?:^|[\s_-])(?:{_CLEAR})(?=$|[\s_-])|(?:^|\s)(?:{_UNCLEAR})(?=$|\s)", re.I)
# Tags nested deeper than this count as text of the last one that isn't, unless they are set aside.
_DEEPEST = 150
# Fewer pages don't tell a template from its contents.
_LEAST_PAGES = 3
SPACE = re.compile(r"\s+")


class Node:
    """A tag, a text slot, or a group of them in a wrapper.

    ``size`` is the text in it that isn't set aside, ``text`` the key of a slot's text while all pages agree on it, and
    ``pages`` the number of pages of a whole wrapper.
    """

    __slots__ = ("label", "tag", "aside", "parts", "mark", "size", "text", "pages")

    def __init__(self, label: str, tag: str, aside: bool = False, parts: list | None = None, mark: str = "", size: int = 0, text: str = "", pages: int = 0):
        self.label, self.tag, self.aside, self.parts, self.mark, self.size = label, tag, aside, parts if parts is not None else [], mark, size
        self.text, self.pages = text, pages


def _set_aside(tag: str, names: str, in_article: bool) -> bool:
    # A header inside an article holds its heading.
    if tag in _ASIDE and not (tag == "header" and in_article):
        return True
    if not names or tag in _HEADINGS or tag in ("html", "body", "article", "main") or tag == "p" and in_article:
        return False
    return bool((_ASIDE_IN_ARTICLE if in_article else _ASIDE_NAMES).search(names))


def _key(path: str, text: str) -> str:
    return blake2b(f"{path}\n{SPACE.sub(' ', text).strip()}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def _parts(node: Node) -> Iterator[Node | list[str]]:
    """Tags, and the pieces of text between two of them."""
    for is_text, group in groupby(node.parts, lambda p: isinstance(p, str)):
        if is_text:
            yield list(group)
        else:
            yield from group


def parse(html: str) -> Node:
    """The tree of a page: nodes and strings. Open tags are closed where their parent ends."""
    root = Node("", "")
    stack, at = [root], 0
    # Open tags that were left out for their depth: all, and those around a part that is set aside.
    deep = around = 0
    for m in _TAG.finditer(html):
        if m.start() < at:
            continue
        if m.start() > at:
            stack[-1].parts.append(html[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        too_deep = len(stack) > _DEEPEST and tag not in _INLINE and tag not in _VOID and tag not in _RAW
        if m[1]:
            if too_deep and deep:
                deep -= 1
            elif any(n.tag == tag for n in stack[1:]) and tag not in _INLINE:
                while stack.pop().tag != tag:
                    pass
                deep, around = around if len(stack) > _DEEPEST else 0, 0
            continue
        if tag in _INLINE:
            continue
        if not too_deep and (tag in _TEXT or tag in ("article", "section", "div", "main", "header", "footer", "nav", "aside", "form")):
            while stack[-1].tag == "p" or stack[-1].tag in _CLOSES.get(tag, ()):
                stack.pop()
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(m[3]))
        aside = stack[-1].aside or _set_aside(tag, names, any(n.tag in ("article", "main") for n in stack))
        if too_deep:
            if stack[-1].aside or not aside:
                deep += 1
                continue
            deep, around = 0, deep
        node = Node(f"{tag}.{names}" if names and tag not in _TEXT else tag, tag, aside)
        stack[-1].parts.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _VOID and not m[3].endswith("/"):
            stack.append(node)
    if at < len(html):
        stack[-1].parts.append(html[at:])
    return root


def wrapper(node: Node, path: str = "") -> Node:
    """The wrapper of one page: text becomes slots, and equal neighbours become repeated groups."""
    parts, size = [], 0
    for p in _parts(node):
        if isinstance(p, list):
            text = "".join(p)
            if not text.strip():
                continue
            p = Node("#", "#") if node.aside else Node("#", "#", size=len(text), text=_key(path, text))
        else:
            p = wrapper(p, f"{path}/{p.label}")
        size += p.size
        parts.append(p)
    return Node(node.label, node.tag, node.aside, _folded(parts), "", size, pages=int(not path))


def _folded(parts: list[Node]) -> list[Node]:
    """Merge runs of parts that recur at once: a a a, or a b a b."""
    for period in (1, 2, 3):
        i = 0
        while i + 2 * period <= len(parts):
            a, b = parts[i:i + period], parts[i + period:i + 2 * period]
            if [x.label for x in a] == [x.label for x in b]:
                both = [merged(x, y) for x, y in zip(a, b)]
                for x in both:
                    x.mark = "+" if "?" not in x.mark else "*"
                parts[i:i + 2 * period] = both
            else:
                i += 1
    return parts


def merged(a: Node, b: Node) -> Node:
    """Align two wrappers of one label; what only one of them has becomes optional."""
    parts: list[Node] = []
    for kind, i, j, k, n in SequenceMatcher(None, [x.label for x in a.parts], [x.label for x in b.parts], False).get_opcodes():
        if kind == "equal":
            parts += [merged(x, y) for x, y in zip(a.parts[i:j], b.parts[k:n])]
        else:
            for x in a.parts[i:j] + b.parts[k:n]:
                parts.append(Node(x.label, x.tag, x.aside, x.parts, {"": "?", "+": "*"}.get(x.mark, x.mark), x.size, x.text))
    mark = "".join(sorted({a.mark, b.mark}))
    mark = mark if mark in ("", "+", "?") else "*"
    return Node(a.label, a.tag, a.aside or b.aside, _folded(parts), mark, a.size + b.size, a.text if a.text == b.text else "", a.pages + b.pages)


def _packed(n: Node) -> list:
    return [n.label, n.tag, int(n.aside), n.mark, n.size, [_packed(p) for p in n.parts], n.text, n.pages]


def _unpacked(x: list) -> Node:
    return Node(x[0], x[1], bool(x[2]), [_unpacked(p) for p in x[5]], x[3], x[4], x[6], x[7])


def template_texts(root: Node) -> list[str]:
    """Keys of the texts that all pages of a wrapper have in the same slot, headings left out.

    There are none for a few pages, or where most text is the same, as such pages are copies of each other.
    """
    found: dict[str, int] = {}

    def visit(node: Node) -> None:
        for p in node.parts:
            if p.mark in ("", "+") and not p.aside and p.tag not in _HEADINGS:
                if p.text:
                    found[p.text] = p.size
                visit(p)

    if root.pages >= _LEAST_PAGES:
        visit(root)
    return sorted(found) if 2 * sum(found.values()) < root.size else []


def main_path(node: Node) -> list[str]:
    """Labels from the root to the article, or to the smallest part with all text outside menus and the like.

    A part is entered only if nothing beside it holds such text, so none is lost on the way.
    """
    path = []
    while node.size and node.tag not in ("article", "main"):
        inner = [p for p in node.parts if isinstance(p, Node) and not p.aside and p.tag not in _TEXT and p.tag != "#"]
        best = max(inner, key=lambda p: p.size, default=None)
        if best is None or best.size < node.size or best.mark in ("+", "*"):
            break
        path.append(best.label)
        node = best
    return path


def text_of(html: str, path: list[str] | None, template: Collection[str] = ()) -> str:
    """The text at the path without that of the template; a page without the path is judged by its own wrapper."""
    root = parse(html)

    def at(node: Node, labels: list[str]) -> list[Node]:
        return [node] if not labels else [x for p in node.parts if isinstance(p, Node) and p.label == labels[0] for x in at(p, labels[1:])]

    def texts(node: Node, where: str) -> Iterator[str]:
        """Text between blocks' borders; inline tags leave no border."""
        for p in _parts(node):
            if isinstance(p, list):
                if not template or _key(where, "".join(p)) not in template:
                    yield from map(unescape, p)
            elif not p.aside:
                yield " "
                yield from texts(p, f"{where}/{p.label}")
                yield " "

    def joined(labels: list[str]) -> str:
        where = "".join(f"/{x}" for x in labels)
        return SPACE.sub(" ", "".join(x for n in at(root, labels) for x in (" ", *texts(n, where)))).strip()

    return path is not None and joined(path) or joined(main_path(wrapper(root)))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pages, or wrappers, of each host that a task sees."""
    hosts: dict[str, Node] = {}
    for batch in batches:
        raw = "html" in batch.schema.names
        for host, x in zip(batch["host"].to_pylist(), batch["html" if raw else "wrapper"].to_pylist()):
            new = wrapper(parse(x)) if raw else _unpacked(json.loads(x))
            hosts[host] = merged(hosts[host], new) if host in hosts else new
    yield pa.RecordBatch.from_arrays([pa.array(list(hosts), pa.string()), pa.array([json.dumps(_packed(n)) for n in hosts.values()], pa.string())], ["host", "wrapper"])


def _main(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_unpacked(json.loads(w)) for w in batch["wrapper"].to_pylist()]
        columns = [pa.array([judge(w) for w in found], pa.list_(pa.string())) for judge in (main_path, template_texts)]
        yield pa.RecordBatch.from_arrays([batch["host"], *columns], ["host", "main", "template"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_of(h or "", p, frozenset(t or ())) for h, p, t in zip(*(batch[c].to_pylist() for c in ("html", "main", "template")))]
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from pages (host, html): the wrapper in JSON, merged within tasks, then in 32 parts of a host, then per host."""
    columns = "host string, wrapper string"
    own = pages.select("host", "html").mapInArrow(_merge, columns)
    some = own.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(32))).repartition("host", "part").select("host", "wrapper").mapInArrow(_merge, columns)
    return some.repartition("host").mapInArrow(_merge, columns)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page (page_id, url, text): its article without menus, notices, forms, comments and markup.

    Text that all pages of a host have in the same place is left out too, unless it is a heading or the pages are mostly alike.
    White space inside a block becomes one space, and so does the border between blocks. Null and empty pages have an empty
    text; pages without a URL share a wrapper; repeated rows get a row each; an empty table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[^/?#]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"))
    kinds = dict(rows.dtypes)
    main = saved(wrappers(rows).mapInArrow(_main, "host string, main array<string>, template array<string>"), "main-paths")
    return rows.join(main, "host", "left").select("page_id", "url", "html", "main", "template").mapInArrow(
        _extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def main_texts_query(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return main_texts(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
