"""Main text of web pages by scoring the page's tree.

Paragraphs give points for their length and commas to all elements around
them, fewer with distance, discounted by the share of linked text.  The best
container is kept with those of its siblings that read like part of the
article.  Elements named like page furniture are left out unless they hold
most of the page's prose.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of an article.
DROPPED = frozenset("script style noscript template nav footer aside button select textarea iframe object svg head title menu dialog".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br wbr img".split())
#: Elements that an equal or related start tag ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Containers in which an unclosed element ends at the latest.
BOUNDS = frozenset("ul ol dl table body html article main section div".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo|promoted|related|respond|share|sharing|sidebar|site-header|social|sponsor|sponsored|subscribe|"
    r"widget|contentinfo|complementary|search|alert|dialog)(?=$|[\s_-])", re.I)
#: Those of them that mark what readers add, which can be longer than the article.
REMARKS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond)(?=$|[\s_-])", re.I)
#: What is left of a paragraph's points at each further element around it.
DECAY = 0.75
#: Elements are nested this deep at most, as in browsers; deeper ones become neighbours.
DEEPEST = 512
#: An attribute: its name, and a value in double, single or no quotes.  Possessive repeats read each character once.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)?+"""
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)>?")
NAMED = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>"'][^\s>]*+))?+)?+""")
#: Comments, declarations and end tags without a name.
REMARK = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?", re.S)
#: Elements whose content is no markup; without an end tag they run to the end of the page.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in "script style noscript template textarea title iframe".split()}
#: A drawing ends at its end tag, or before a block of the page that shows it was never closed.
DRAWN = re.compile(r"</svg(?=[\s/>])[^>]*+>?|(?=<(?:p|div|h[1-6]|article|section|main|ul|ol|dl|table|body)[\s/>])", re.I)


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(start, end, closing, name, attributes) of all markup; without a name where it only has to be left out."""
    at, drawings_end = page.find("<"), True
    while at >= 0:
        found = TAG.match(page, at)
        if not found:
            remark = REMARK.match(page, at)
            end = remark.end() if remark else at + 1
            if remark:
                yield at, end, False, "", ""
            at = page.find("<", end)
            continue
        closing, name, attributes = bool(found[1]), found[2].lower(), found[3]
        end = found.end()
        if name in RAW or name == "svg":
            if not closing and name in RAW:
                last = RAW[name].search(page, end)
                end = last.end() if last else len(page)
            elif not closing and drawings_end and not attributes.endswith("/"):
                last = DRAWN.search(page, end)
                drawings_end = last is not None
                end = last.end() if last else end
            name = ""
        yield at, end, closing, name, attributes
        at = page.find("<", end)


def _labels(attributes: str) -> str:
    """The values of class, id and role."""
    return " ".join(m[2] or m[3] or m[4] or "" for m in NAMED.finditer(attributes) if m[1].lower() in ("class", "id", "role"))


class _Node:
    __slots__ = ("tag", "parent", "dropped", "doubtful", "article", "score", "text", "linked", "kept", "depth")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool, doubtful: float = -1.0) -> None:
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        self.score, self.text, self.linked, self.kept = 0.0, 0, 0, False
        self.depth = parent.depth + 1 if parent else 0

    def worth(self) -> float:
        return self.score * (1 - self.linked / max(1, self.text))


def article_text(page: str | None) -> str:
    """The article of one page: a line per block, white space made single spaces."""
    nodes, blocks = _read(page or "")
    _drop_furniture(nodes, blocks)
    shown = [b for b in blocks if not b[0].dropped]
    if not shown:
        return ""
    for node, text, linked in shown:
        node.text += len(text)
        node.linked += linked
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        (node.parent or node).score += points
    for node in reversed(nodes):  # children come after their parents
        if node.parent:
            node.parent.score += DECAY * node.score
            node.parent.text += node.text
            node.parent.linked += node.linked
    best = max((n for n in nodes if not n.dropped), key=_Node.worth)
    up: _Node | None = best
    while up and best.article:
        if up.tag in ("article", "main"):
            best = up
            break
        up = up.parent
    for node in nodes:
        node.kept = node is best or bool(node.parent and node.parent.kept)
        if not node.kept and not best.article and node.parent is best.parent and node.text:
            node.kept = _belongs(node, best)
    return "\n".join(text for node, text, _ in shown if node.kept)


def _drop_furniture(nodes: list[_Node], blocks: list[tuple[_Node, str, int]]) -> None:
    """Drop elements named like furniture, but for those that hold an article or most of the page's prose.

    ``doubtful`` is the share of the prose up to which an element is dropped, below zero for one without such a name.
    """
    prose = dict.fromkeys(nodes, 0)
    for node, text, linked in blocks:
        if not node.dropped:
            prose[node] += len(text) - linked
    holds = set()
    for node in reversed(nodes):
        if node.parent:
            prose[node.parent] += prose[node]
            if node in holds or node.tag in ("article", "main") and prose[node]:
                holds.add(node.parent)
    for node in nodes:
        furniture = node not in holds and prose[node] <= node.doubtful * prose[nodes[0]]
        node.dropped = node.dropped or furniture or bool(node.parent and node.parent.dropped)


def _belongs(sibling: _Node, best: _Node) -> bool:
    """Whether a sibling of the best container reads like part of the article."""
    prose = sibling.tag in ("p", "h1", "h2", "h3", "blockquote", "pre")
    return sibling.linked < 0.25 * sibling.text and (prose or sibling.score >= max(3, best.score / 5))


def _read(page: str) -> tuple[list[_Node], list[tuple[_Node, str, int]]]:
    """All elements, and (element, text, linked characters) for each run of text between block tags."""
    node = _Node("html", None, False)
    nodes, blocks = [node], []
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    in_link, linked = False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((node, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def leave(last: _Node) -> _Node:
        """Close the open elements up to ``last`` and return the one around it."""
        up = node
        while True:
            open_tags[up.tag] -= 1
            if up is last:
                return up.parent
            up = up.parent

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            parts.append(text)
            if in_link:
                linked += len(text.strip())

    at = 0
    for start, end, closing, tag, attributes in _tags(page):
        add(page[at:start])
        at = end
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if closing:
            in_link = False
            if open_tags[tag] > 0:
                up = node
                while up.tag != tag:
                    up = up.parent
                node = leave(up)
            continue
        if tag in EMPTY or tag in ("html", "body"):
            continue
        if node.tag == "p" or node.tag in HEADINGS and tag in HEADINGS:
            node = leave(node)
        up = node
        while tag in ENDS and up.tag not in BOUNDS:
            if up.tag in ENDS[tag]:
                node = leave(up)
            up = up.parent
        if node.depth >= DEEPEST:
            node = leave(node)
        names = _labels(attributes) if attributes else ""
        furniture = tag in DROPPED or tag == "header" and not node.article
        named = tag == "form" or tag not in ("article", "main") and FURNITURE.search(names)
        doubtful = -1.0 if not named else 0.95 if REMARKS.search(names) else 0.5
        node = _Node(tag, node, node.dropped or furniture, doubtful)
        nodes.append(node)
        open_tags[tag] += 1
    add(page[at:])
    flush()
    return nodes, blocks


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row of ``pages``.

    A null or empty page, and one with nothing but page furniture, has an
    empty text.  Broken markup is read as browsers do, as far as open
    elements go.  Repeated rows stay; other columns are ignored.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([article_text(p.as_py()) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(read, "page_id long, url string, text string")
