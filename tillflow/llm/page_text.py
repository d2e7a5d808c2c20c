"""Extract the main text of web pages by the ratios of their tag paths.

All text that hangs under the same path of tags, from the root to the innermost
one, is judged together: an article's paragraphs share a path, and so do the
entries of a menu. A path's ratio is the text and punctuation it carries per
tag, smoothed over its neighbours in page order; links and names such as
"sidebar" lower it. Paths above a share of the page's mean are content. Headings
of content stay too, and so do short paragraphs, lists and tables beside it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^\"'>]++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    # A tag that never ends takes the rest of the page with it.
    r"|</?[a-z!?].*"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
ASIDE = frozenset("aside button dialog footer head menu nav select".split())
#: A form with at least this share of a page's text is a container around the page.
AROUND = 0.5
#: Elements below this depth count as part of those above them.
DEPTH = 100
#: Words in a class, id or role that hint at the same.
NOT_CONTENT = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "cookie cookies disqus footer form header login masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: Parts of joined names, such as "commentlist" and "rightcol", that hint at it too.
_HINTING = re.compile(r"comment(?!ar(?:y|ies)$)|kommentar|comentario|(?:left|right|side)(?:bar|col|column|panel|rail)")
#: Elements that run on inside the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that an element of the same group ends.
_ENDS = {
    **dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                    "ol p pre section table ul".split(), ("p",)),
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
_HOLDERS = frozenset("article aside body div footer header main nav ol section table ul".split())


_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements that are part of the text around them.
_PARTS = frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
).union(_HEADINGS)
#: What a name that hints at other text leaves of a ratio, and the share of the page's mean that makes content.
HINTED = 0.02
THRESHOLD = 0.2


class Element:
    """An open tag; ``hint`` and ``id_hint`` say what its class or role and its id leave of a ratio."""

    __slots__ = ("tag", "label", "aside", "hint", "id_hint", "slug")

    def __init__(self, tag: str, rest: str, aside: bool):
        self.tag, self.aside, self.hint, self.id_hint, self.slug = tag, aside, 1.0, 1.0, ""
        names = [(m[0].lower(), m[1] or m[2] or m[3]) for m in _NAME.findall(rest)] if rest else []
        self.label = " ".join([tag, *(name for _, name in names)])
        if tag in ("html", "body", *_HEADINGS):
            return
        for kind, name in names:
            words = [x for x in re.split(r"[^a-z]+", name.lower()) if x]
            listed = sum(x in NOT_CONTENT or bool(_HINTING.search(x)) for x in words)
            if listed and kind == "id":
                self.id_hint = HINTED ** (listed / len(words)) ** 2
                # An id of several words is likely to be made from a title.
                self.slug = slug_of(name) if listed < len(words) else ""
            elif listed:
                self.hint = HINTED


class Block(NamedTuple):
    within: tuple[Element, ...]
    path: tuple[str, ...]
    text: str
    linked: int
    aside: bool


def slug_of(text: str) -> str:
    return "-".join(re.findall(r"\w+", text.lower().replace("_", " ")))


def blocks_of(html: str) -> list[Block]:
    """The blocks of text in page order, with white space collapsed and references decoded."""
    stack: list[Element] = []
    blocks: list[Block] = []
    held: list[str] = []
    at: tuple[Element, ...] = ()
    path: tuple[str, ...] = ()
    moved = True
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        if text:
            blocks.append(Block(at, path, text, min(linked, len(text)), bool(at) and at[-1].aside))
        held.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if text := token["text"]:
            if not held and moved:
                at = tuple(x for x in stack if x.tag not in INLINE)
                path, moved = tuple(x.label for x in at), False
            held.append(text)
            if any(x.tag == "a" for x in stack):
                linked += len(text)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            held.append(" ")
        depth = len(stack)
        if token["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in _HOLDERS and tag not in _HOLDERS:
                    break
            moved |= len(stack) < depth
            continue
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in _ENDS.get(tag, ()):
                del stack[i:]
                break
            if stack[i].tag in _HOLDERS:
                break
        moved |= len(stack) < depth
        if tag not in VOID and len(stack) < DEPTH:
            moved = True
            aside = tag in ASIDE or tag == "header" and not any(x.tag in ("article", "main") for x in stack)
            stack.append(Element(tag, token["rest"] or "", aside or bool(stack) and stack[-1].aside))
    close()
    return blocks


def level_of(block: Block) -> int:
    """1 to 6 for a heading, else 0."""
    return next((int(x.tag[1]) for x in reversed(block.within) if x.tag in _HEADINGS), 0)


def outside_forms(blocks: list[Block]) -> list[Block]:
    """The blocks without those in forms, unless the form holds most of the page."""
    inside: dict[Element, int] = {}
    for block in blocks:
        for element in block.within:
            if element.tag == "form":
                inside[element] = inside.get(element, 0) + len(block.text)
    least = AROUND * sum(len(block.text) for block in blocks)
    dropped = {element for element, size in inside.items() if size < least}
    return [block for block in blocks if dropped.isdisjoint(block.within)] if dropped else blocks


def extract(html: str | None) -> str:
    """Main text: the blocks of the article, in page order, two line ends apart; empty if there is none."""
    blocks = outside_forms([b for b in blocks_of(html or "") if not b.aside])
    levels = [level_of(b) for b in blocks]
    for block, level in zip(blocks, levels):
        if level:
            for element in block.within:
                if element.slug and element.slug == slug_of(block.text):
                    element.id_hint = 1.0
    by_path: dict[tuple[str, ...], list[float]] = {}
    for block in blocks:
        seen = by_path.setdefault(block.path, [0.0, 0.0, 0.0])
        seen[0] += len(block.text) - 0.9 * block.linked
        seen[1] += sum(map(block.text.count, ".,;:!?。、，"))
        seen[2] += 1
    ratio = {path: length / n * math.log2(2 + marks / n) for path, (length, marks, n) in by_path.items()}
    in_order = [ratio[b.path] for b in blocks]
    hints = [min((x.hint * x.id_hint for x in b.within), default=1.0) for b in blocks]
    fused: dict[tuple[str, ...], float] = dict.fromkeys(by_path, 0.0)
    for i, block in enumerate(blocks):
        near = in_order[max(0, i - 1) : i + 2]
        fused[block.path] += hints[i] * math.sqrt(in_order[i] * sum(near) / len(near)) / by_path[block.path][2]
    sizes = [len(b.text) * hint for b, hint in zip(blocks, hints)]
    least = THRESHOLD * sum(fused[b.path] * size for b, size in zip(blocks, sizes)) / (sum(sizes) or 1)
    content = [not level and fused[b.path] >= least for b, level in zip(blocks, levels)]
    if not any(content):
        content = [fused[b.path] >= least for b in blocks]

    def holder(block: Block) -> Element | None:
        return next((x for x in reversed(block.within) if x.tag not in _PARTS), None)

    def article(block: Block) -> Element | None:
        return next((x for x in reversed(block.within) if x.tag == "article"), None)

    holders = {holder(b) for b, c in zip(blocks, content) if c}
    articles = {article(b) for b, c in zip(blocks, content) if c} - {None}
    kept = content.copy()
    for i, block in enumerate(blocks):
        if not kept[i] and not levels[i] and hints[i] > HINTED:
            inside = article(block) in articles
            _, marks, _ = by_path[block.path]
            beside = holder(block) in holders and (inside or 2 * block.linked <= len(block.text))
            kept[i] = beside or inside and marks > 0
    for i, level in enumerate(levels):
        if level and not kept[i]:
            end = next((j for j in range(i + 1, len(blocks)) if 0 < levels[j] <= level), len(blocks))
            below = [j for j in range(i + 1, end) if not levels[j]]
            around = set(blocks[i].within)
            if level > 1 and below:
                # A heading belongs to the innermost element that it shares with text below it.
                shared = [len(around.intersection(blocks[j].within)) for j in below]
                below = [j for j, n in zip(below, shared) if n == max(shared)]
            kept[i] = any(kept[j] for j in below)
    return "\n\n".join(b.text for b, k in zip(blocks, kept) if k)


def main_text(html: Column | str) -> Column:
    """Main text of a column of pages; null and pages without text give an empty string."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(extract)

    return text(html)
