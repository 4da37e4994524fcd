"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Their DOM trees are aligned by simple tree
matching: nodes pair up in order, parents before children, so that as many as possible
match.  The wrapper has what matches, and says of each place whether its text is the same on all
aligned pages, and how much text and how many links it has over all of them.  Each task aligns the pages of a
host that it has, and what it found is aligned again with what others found, so no task gathers a host's pages.

Text that is the same on all pages belongs to the template.  Of what varies, content is the place that
has most of the text outside links; menus, adverts and notices lie beside it, whatever they are called.  A page's own
place is found by aligning the page with the wrapper.

What a page says of itself counts as well: elements whose tag or name tells that they are no article
(``FURNITURE_TAGS``, ``FURNITURE_NAMES``) are left out of it.  They are all there is to go by for a host with fewer
than ``LEAST_PAGES`` different pages, or a page without a host.  If a page marks its main element, or an article with most of
the text that varies, content is what lies in such elements.  Reader comments are never content, however long they are.

Blocks of the text follow each other in page order, one per line, with character references
decoded and white space turned into single spaces.  Null, empty and content-less pages give an
empty text.
"""

from __future__ import annotations

import functools
import html
import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.llm.batches import blocks, stored, strings

LEAST_PAGES = 4
# The main place has this share of the text around it, and less than this share of its text is in links.
MAIN_SHARE = 0.6
LINK_SHARE = 0.5
# Wrappers up to this size in all are sent to every task; beyond it, pages are dealt out to them.
BROADCAST_BYTES = 32 << 20
SALTS = 32
# Alignment goes as deep as pages are nested.  Python functions that call each other take no room on the machine's stack.
DEEPEST = 1_000_000

# Elements that never hold an article's text.
FURNITURE_TAGS = {
    "aside", "button", "canvas", "datalist", "dialog", "fieldset", "footer", "form", "head", "iframe", "input", "menu", "nav",
    "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title",
}
# Classes, roles and ids that name such parts of a page.  Only whole names count: "with-sidebar" or "share-price" say something else.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "banner-ad", "comment-form", "comment-list", "comments-area", "comments-section", "cookie-banner",
    "cookie-bar", "cookie-consent", "cookie-notice", "disqus-thread", "left-sidebar", "main-menu", "main-nav", "main-navigation", "nav-bar", "nav-menu",
    "newsletter-signup", "page-footer", "related-articles", "related-links", "related-posts", "right-sidebar", "search-box", "search-form", "share-bar", "share-buttons",
    "cookie-notice-container", "pagination", "post-comments", "sidebar-primary", "site-header", "share-links", "sidebar-left", "sidebar-right", "site-footer", "site-nav", "site-navigation", "social-links", "social-share", "widget-area",
}
COMMENT_NAMES = {
    "comment", "comments", "disqus", "replies", "respond", "comment-form", "comment-list", "comments-area", "comments-section", "disqus-thread", "post-comments",
}
# Elements that never have visible text.
UNSEEN_TAGS = {"canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
# Elements that are content whatever they are named.
CONTENT_TAGS = {"html", "body", "main", "article"}
# Elements that may also hold a whole page, unlike other furniture.
WRAPPER_TAGS = {"fieldset", "form", "header"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold text, whose ids are anchors in it.
TEXT_TAGS = HEADINGS | {"blockquote", "dd", "dt", "figcaption", "li", "p", "pre", "td", "th"}
# Elements without an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that flow within a block; all others start a new one.
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements whose start ends an open one of the same kind.
_CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
_RAW_TAGS = {"script", "style", "textarea", "title"}
_LIMITS = {"table", "ul", "ol", "dl", "article", "section", "div", "body", "main"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^<]+|<""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)


def attributes_of(tag_text: str) -> dict[str, str]:
    """Values by lower-case name; of an attribute that is repeated, the first one counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(tag_text):
        found.setdefault(name.lower(), "".join(values))
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    # Browsers show "until-found" text to whoever searches for it.
    hidden = attributes.get("hidden", "until-found").strip().lower() != "until-found"
    return hidden or attributes.get("aria-hidden", "").strip().lower() == "true" or bool(_NOT_SHOWN.search(attributes.get("style", "")))


def _is_furniture(names: str) -> bool:
    return not FURNITURE_NAMES.isdisjoint(names.lower().replace("_", "-").split())


class Node:
    """An element with its child elements; block elements also have their own text, piece by piece in ``items``.

    ``marks`` is "main" or "article" for an element that says so, ``within`` the last such mark on the way down
    to it, and ``covers`` links the furniture around it.
    """

    __slots__ = ("covers", "furniture", "items", "label", "marks", "named_by_id", "tag", "within")

    def __init__(self, tag: str, attributes: str = "", parent: Node | None = None):
        found = attributes_of(attributes) if len(attributes) > 1 else {}
        names = " ".join(found[key] for key in ("class", "id", "role") if key in found).lower()
        self.tag, self.label, self.items = tag, f"{tag} {names}".strip(), []
        self.marks = "main" if tag == "main" or "main" in found.get("role", "").lower().split() else "article" if tag == "article" else ""
        around = parent.within if parent else ""
        self.within = self.marks or around
        self.covers = None if parent is None else (parent, parent.covers) if parent.furniture else parent.covers
        self.furniture, self.named_by_id = tag in FURNITURE_TAGS or (tag == "header" and not around), False
        if found and not self.furniture and not self.marks and tag not in CONTENT_TAGS:
            self.furniture = _is_furniture(f"{found.get('class', '')} {found.get('role', '')}") or _hidden(found)
            if not self.furniture and tag not in TEXT_TAGS:  # a heading's id repeats its words
                self.furniture = self.named_by_id = _is_furniture(found.get("id", ""))


def in_comments(node: Node) -> bool:
    """Whether furniture around the node, or the node itself, says that it holds reader comments."""
    names, covers = [node.label], node.covers
    while covers:
        names.append(covers[0].label)
        covers = covers[1]
    return any(not COMMENT_NAMES.isdisjoint(label.replace("_", "-").split()[1:]) for label in names)


def _text_size(node: Node) -> int:
    work, size = [node], 0
    while work:
        for item in work.pop().items:
            if isinstance(item, str):
                size += len(item)
            elif not item.furniture:
                work.append(item)
    return size


def _uncover(marked: list[Node]) -> None:
    """What holds the main element, or the longest article, is no furniture whatever it is named, unless it holds comments."""
    mains = [node for node in marked if node.marks == "main"]
    articles = [node for node in marked if node.marks == "article" and not in_comments(node)]
    for node in [*mains, *([max(articles, key=_text_size)] if any(node.covers for node in articles) else [])]:
        covers, around = node.covers, []
        while covers:
            around.append(covers[0])
            covers = covers[1]
        if node.marks == "main" or all(cover.tag in WRAPPER_TAGS or cover.tag not in FURNITURE_TAGS for cover in around):
            for cover in around:
                cover.furniture = False


def parse(page: str) -> Node:
    """The page's tree; end tags may lack, and tags that don't fit are skipped."""
    root = Node("html")
    stack, at, end = [root], 0, len(page)
    marked: list[Node] = []
    while at < end:
        match = _TOKEN.match(page, at)
        at = match.end()
        tag = match[2]
        if tag is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                stack[-1].items.append(text)
            continue
        tag = tag.lower()
        if match[1]:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if place and not (tag in INLINE_TAGS and any(node.tag in _LIMITS for node in stack[place:])):
                del stack[place:]
            continue
        if tag not in INLINE_TAGS:  # a new block ends an open paragraph, and what was left open in it
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "p" or stack[i].tag in _LIMITS), 0)
            if place and stack[place].tag == "p":
                del stack[place:]
        if ends := _CLOSED_BY.get(tag):
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in ends or stack[i].tag in _LIMITS), 0)
            if place and stack[place].tag in ends:
                del stack[place:]
        node = Node(tag, match[3], stack[-1])
        stack[-1].items.append(node)
        if node.marks and stack[-1].within != "article":  # articles in an article are parts of it
            marked.append(node)
        if tag in HEADINGS and node.within:  # so does the id of a section that has a heading
            section = next((other for other in reversed(stack) if other.tag == "section"), None)
            if section and section.named_by_id:
                section.furniture = section.named_by_id = False
        if tag in _RAW_TAGS:
            stop = re.compile(f"</{tag}", re.I).search(page, at)
            at = stop.start() if stop else end
        if tag not in VOID_TAGS and not match[3].endswith("/"):
            stack.append(node)
    if any(node.covers for node in marked):
        _uncover(marked)
    return root


# Numbers of the marked elements that blocks lie in; articles outside a main element count from 1.
OUTSIDE, MAIN = 0, -1


def text_blocks(node: Node, path: str = "", inside: int = OUTSIDE) -> Iterator[tuple[int, int, str]]:
    """Each block of text that isn't furniture: a hash of its place in the tree and its text, the marked element that has it, the text."""
    pieces: list[str] = []

    articles = 0

    def done(path: str, inside: int) -> Iterator[tuple[int, int, str]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1, inside, text

    # An explicit stack, since pages may nest elements without limit.
    work: list[tuple] = [(iter(node.items), path, inside, False)]
    while work:
        items, path, inside, inline = work[-1]
        for item in items:
            if isinstance(item, str):
                pieces.append(item)
            elif item.tag == "br":
                pieces.append(" ")
            elif not item.furniture:
                own = item.tag in INLINE_TAGS
                if not own:
                    yield from done(path, inside)
                within = inside
                if item.marks == "main":
                    within = MAIN
                elif item.marks and not inside:
                    within = articles = articles + 1
                work.append((iter(item.items), path if own else f"{path}/{item.tag}", within, own))
                break
        else:
            if not inline:
                yield from done(path, inside)
            work.pop()


@dataclass(slots=True)
class Place:
    """An element of a page, or of a wrapper: its own text (0: varies), how much text and text in links it has, and what lies in it."""

    tag: str
    names: str
    text: int = 0
    size: int = 0
    linked: int = 0
    within: list[Place] = field(default_factory=list)
    node: Node | None = None

    def total(self) -> tuple[int, int]:
        """Text and text in links of the whole element."""
        work, size, linked = [self], 0, 0
        while work:
            place = work.pop()
            size, linked = size + place.size, linked + place.linked
            work += place.within
        return size, linked

    def is_slot(self) -> bool:
        return not self.text and not self.within


def places(root: Node) -> Place:
    """The page's block elements, furniture included, with checksums of their texts."""
    top = Place(root.tag, "", node=root)
    work = [(root, "", top)]
    while work:
        element, path, own = work.pop()
        pieces, inline = [], [(item, False) for item in reversed(element.items)]
        while inline:
            item, link = inline.pop()
            if isinstance(item, str):
                pieces.append(item)
                size = len(item.strip())
                own.size += size
                own.linked += size if link else 0
            elif item.tag == "br":
                pieces.append(" ")
            elif item.tag in INLINE_TAGS:
                inline.extend((part, link or item.tag == "a") for part in reversed(item.items))
            elif item.tag not in UNSEEN_TAGS:
                child = Place(item.tag, item.label[len(item.tag) + 1 :], node=item)
                own.within.append(child)
                work.append((item, f"{path}/{item.tag}", child))
        text = " ".join(html.unescape("".join(pieces)).split())
        own.text = xxhash.xxh64_intdigest(f"{path}\n{text}") >> 1 if text else 0
    return top


def _comparable(children: list[Place], texts: set[int]) -> list[tuple[Place, Place]]:
    """The children, with texts that the other side lacks as slots, and one slot for several of a kind in a row; each with the child it stands for."""
    result: list[tuple[Place, Place]] = []
    for child in children:
        if child.within or (child.text and child.text in texts):
            result.append((child, child))
            continue
        last = result[-1][0] if result else None
        if last and last.is_slot() and (last.tag, last.names) == (child.tag, child.names):
            last.size, last.linked = last.size + child.size, last.linked + child.linked
        else:
            result.append((Place(child.tag, child.names, 0, child.size, child.linked), child))
    return result


def matches(one: Place, other: Place) -> tuple[int, list[tuple[Place, Place, Place]], list[Place]]:
    """How well two elements' children match in order; the pairs, each with its wrapper; and the children left over."""
    ours, theirs = _comparable(one.within, {child.text for child in other.within}), _comparable(other.within, {child.text for child in one.within})
    found: dict[tuple[int, int], tuple[int, Place]] = {}
    score = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i, (a, _) in enumerate(ours):
        row, above = score[i + 1], score[i]
        for j, (b, _) in enumerate(theirs):
            best = row[j] if row[j] > above[j + 1] else above[j + 1]
            if a.tag == b.tag:
                found[i, j] = pair = align(a, b)
                if above[j] + pair[0] > best:
                    best = above[j] + pair[0]
            row[j + 1] = best
    pairs, left, i, j = [], [], len(ours), len(theirs)
    while i and j:
        if score[i][j] == score[i - 1][j]:
            i -= 1
            left.append(ours[i][0])
        elif score[i][j] == score[i][j - 1]:
            j -= 1
            left.append(theirs[j][0])
        else:
            i, j = i - 1, j - 1
            pairs.append((ours[i][1], theirs[j][1], found[i, j][1]))
    return score[-1][-1], pairs[::-1], left + [place for place, _ in ours[:i] + theirs[:j]]


def align(one: Place, other: Place) -> tuple[int, Place]:
    """Simple tree matching: the number of matching nodes, texts and names, and the wrapper of what matches.

    Text that only one side has counts for the element around it.
    """
    score, pairs, left = matches(one, other) if one.within or other.within else (0, [], [])
    same_text, same_names = one.text == other.text != 0, one.names == other.names != ""
    merged = Place(one.tag, one.names if same_names else "", one.text if same_text else 0, one.size + other.size, one.linked + other.linked)
    for place in left:
        size, linked = place.total()
        merged.size, merged.linked = merged.size + size, merged.linked + linked
    wrappers = [wrapper for _, _, wrapper in pairs]
    merged.within = [place for place, _ in _comparable(wrappers, {wrapper.text for wrapper in wrappers})]
    return 1 + same_text + same_names + score, merged


def constants(wrapper: Place) -> frozenset[int]:
    """Checksums of the texts that are the same on all pages."""
    work, found = [wrapper], set()
    while work:
        place = work.pop()
        work += place.within
        if place.text:
            found.add(place.text)
    return frozenset(found)


def main_place(wrapper: Place) -> list[int]:
    """The way down to the place with most of the text that varies: the child's number at each step.

    It ends where the text is spread over several children, at an element marked as main or article, and before a
    heading would be left behind.
    """

    def varying(place: Place) -> int:
        work, size = [place], 0
        while work:
            part = work.pop()
            size += 0 if part.text else part.size - part.linked
            work += part.within
        return size

    way, here = [], wrapper
    while here.within and here.tag not in ("article", "main") and "main" not in here.names.split():
        sizes = [varying(child) for child in here.within]
        at = max(range(len(sizes)), key=sizes.__getitem__)
        beside = (child.tag for n, child in enumerate(here.within) if n != at and not child.text)
        if sizes[at] < MAIN_SHARE * varying(here) or here.within[at].tag in TEXT_TAGS or not HEADINGS.isdisjoint(beside):
            break
        way.append(at)
        here = here.within[at]
    return way


def keep_main(page: Place, wrapper: Place) -> bool:
    """Cut the page down to its main place as the wrapper has it; False, and the page as it was, if it has no such place."""
    steps, here, there = [], page, wrapper
    for at in main_place(wrapper):
        found = next((ours for ours, theirs, _ in matches(here, there)[1] if theirs is there.within[at]), None)
        if found is None:
            return False
        steps.append((here.node, found.node))
        here, there = found, there.within[at]
    if in_comments(here.node):
        return False
    if not here.node.marks:  # menus beside the text
        for ours, theirs, _ in matches(here, there)[1]:
            size, linked = theirs.total()
            if linked > LINK_SHARE * size and ours.tag not in TEXT_TAGS:
                ours.node.furniture = True
    for around, inner in steps:
        around.items, inner.furniture = [inner], False
    return True


# Wrappers are written as lists of [depth, tag, names, text, size, linked], parents first.
def written(wrapper: Place) -> str:
    work, rows = [(0, wrapper)], []
    while work:
        depth, place = work.pop()
        rows.append([depth, place.tag, place.names, place.text, place.size, place.linked])
        work += [(depth + 1, child) for child in reversed(place.within)]
    return json.dumps(rows, separators=(",", ":"))


def read(text: str) -> Place:
    way: list[Place] = []
    for depth, *values in json.loads(text):
        place = Place(*values)
        del way[depth:]
        if way:
            way[-1].within.append(place)
        way.append(place)
    return way[0]


def _host(url: str) -> F.Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


# ``pages`` has checksums of different pages that went into the wrapper, as many as it takes to have a template.
WRAPPER_SCHEMA = "host string, pages array<long>, wrapper string"


def checksum(page: Place) -> int:
    """The same for copies of a page."""
    return xxhash.xxh64_intdigest(written(page)) >> 1


def _merged(batches: Iterator[pa.RecordBatch], wrappers, least_pages: int) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from all that the batches hold."""
    sys.setrecursionlimit(DEEPEST)
    found: dict[str, tuple[list[int], Place]] = {}
    for batch in batches:
        for host, pages, wrapper in wrappers(batch):
            if host in found:
                before, own = found[host]
                both = before if len(before) >= least_pages else sorted({*before, *pages})[:least_pages]
                found[host] = both, align(own, wrapper)[1]
            else:
                found[host] = pages, wrapper
        if len(found) > 5000:  # the last host may go on in the next batch
            last = {host: found.pop(host)}
            yield _wrapper_batch(found)
            found = last
    if found:
        yield _wrapper_batch(found)


def _wrapper_batch(found: dict[str, tuple[list[int], Place]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "host": pa.array(found, pa.string()),
        "pages": pa.array([pages for pages, _ in found.values()], pa.list_(pa.int64())),
        "wrapper": pa.array([written(wrapper) for _, wrapper in found.values()], pa.string()),
    })


def host_wrappers(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """host and wrapper of each host with at least ``least_pages`` different pages."""

    def of_pages(batch: pa.RecordBatch) -> Iterator[tuple[str, list[int], Place]]:
        for part in blocks([batch], "html"):
            for host, page in zip(part.column("host").to_pylist(), strings(part.column("html")), strict=True):
                tree = places(parse(page))
                yield host, [checksum(tree)], tree

    def of_wrappers(batch: pa.RecordBatch) -> Iterator[tuple[str, list[int], Place]]:
        for host, different, wrapper in zip(*(batch.column(c).to_pylist() for c in ("host", "pages", "wrapper")), strict=True):
            yield host, different, read(wrapper)

    named = pages.select(_host("url").alias("host"), "html").filter("host <> '' and html <> ''")
    partial = named.mapInArrow(lambda batches: _merged(batches, of_pages, least_pages), WRAPPER_SCHEMA)
    merged = partial.repartition("host").sortWithinPartitions("host").mapInArrow(lambda batches: _merged(batches, of_wrappers, least_pages), WRAPPER_SCHEMA)
    return merged.filter(F.size("pages") >= least_pages).select("host", "wrapper")


@functools.lru_cache(maxsize=256)
def _known_wrapper(text: str) -> tuple[Place, frozenset[int]]:
    wrapper = read(text)
    return wrapper, constants(wrapper)


def extract_text(page: str, wrapper: str | None = None) -> str:
    """The page's main text, as its host's wrapper and its own marks tell it."""
    root, template = parse(page), frozenset()
    if wrapper:
        known, template = _known_wrapper(wrapper)
        keep_main(places(root), known)
    found = [(inside, text) for place, inside, text in text_blocks(root) if place not in template]
    sizes: Counter[int] = Counter()
    for inside, text in found:
        sizes[inside] += len(text)
    if sizes[MAIN]:
        found = [(inside, text) for inside, text in found if inside == MAIN]
    elif 2 * max((size for inside, size in sizes.items() if inside != OUTSIDE), default=0) > sizes.total():
        found = [(inside, text) for inside, text in found if inside != OUTSIDE]
    return "\n".join(text for _, text in found)


def with_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """The pages with their host's wrapper.

    Few wrappers are sent to all tasks, so pages stay where they are.  Otherwise both meet by host, with the
    pages of each host dealt out to ``SALTS`` groups that all get its wrapper.
    """
    hosts = pages.withColumn("host", _host("url"))
    size = wrappers.agg(F.sum(F.octet_length("wrapper") + F.octet_length("host"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return hosts.join(F.broadcast(wrappers), "host", "left")
    salted = wrappers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return hosts.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(salted, ["host", "salt"], "left")


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(DEEPEST)
        for batch in blocks(batches, "html"):
            texts = [extract_text(page, wrapper) for page, wrapper in zip(strings(batch.column("html")), batch.column("wrapper").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    wrappers = stored(host_wrappers(pages), "host-wrappers")
    return with_wrappers(pages.select("page_id", "url", "html"), wrappers).select("page_id", "url", "html", "wrapper").mapInArrow(extract, "page_id long, url string, text string")
