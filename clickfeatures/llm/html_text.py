"""Main text of web pages by two passes over their blocks.

Menus, forms, adverts and the like are left out by their markup. The first pass
judges each other block by itself, by its share of link text, its length and
its density of stop words; short blocks stay open. In the second pass an open
block takes the label of the nearest decided neighbour in its region. The edge
of an article counts as good text; beside an article, the edge of any other
region counts as boilerplate. Pages in languages whose stop words aren't known
are judged by length and links alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A block is decided by its stop words from this many characters on.
DECIDED_CHARS = 70
#: From the first share of stop words on a block is running text, below the second it is none.
STOP_DENSITY, LOW_DENSITY = 0.2, 0.05
LINK_DENSITY = 0.5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
    this to was we were which with you
    aber als am an auch auf aus bei das dass dem den der des die ein eine er es für im ist mit nicht sich sie sind um und
    von war wie zu zum zur
    au aux avec ce dans de des du elle en est et il ils la le les mais ne nous ou par pas pour que qui se sur un une vous
    al como con del el ella en es esta la las lo los más no o para pero por que se sin su sus un una y
    """.split()
)

_BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul
    """.split()
)
#: Elements that never close, or often stay open, and so can't bound a region.
_LOOSE = frozenset("dd dt hr li p tbody td tfoot th thead tr body html".split())
_OUTSIDE = frozenset("aside dialog footer form head menu nav".split())
_ARTICLE = frozenset("article main".split())
#: Words in class, id or role that mark menus, adverts, notices and reader comments.
_MARKED = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion
    disqus footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget
    """.split()
)

#: Words that tell of a page with, or without, such a part, not of the part itself.
_TELLING = frozenset("closed disabled enabled has have hide hides is layout no non not open show shows with without".split())
#: Marked regions that an article inside them doesn't turn into text.
_REPLIES = frozenset("comment comments discussion disqus replies reply respond".split())

# A tag has at most 500 attributes and strings of 10,000 characters here; beyond that it ends at the next ">".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]{0,10000}+"|'[^']{0,10000}+'){0,500}+)>"""
    r"|</?[a-z][^>]*+>|<[!?/][^>]*+>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _marks(attributes: str) -> set[str]:
    """Words in an element's names that mark it as a part beside the text."""
    found: set[str] = set()
    if "=" in attributes:
        for values in _NAMES.findall(attributes):
            for name in "".join(values).split():
                words = {word.lower() for word in _NAME_WORDS.findall(name)}
                if not words & _TELLING:
                    found |= words & _MARKED
    return found


def blocks(html: str) -> list[tuple[str, float, int, str]]:
    """Blocks of a page in order: text, share of link text, number of the region, and its kind.

    The kind is "outside" in menus, forms, adverts and the like, "article" in
    an article, else "page". An article inside a part that only its names mark
    is one all the same, unless these tell of readers' comments.
    """
    found: list[tuple[str, float, int, str]] = []
    regions: list[tuple[str, str, int]] = [("", "page", 0)]
    texts: list[str] = []
    numbers = linked = in_link = at = 0
    opened: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(texts).split()):
            _, kind, number = regions[-1]
            found.append((text, linked / len(text), number, kind))
        texts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            texts.append(text)
            linked += len(text.strip()) if in_link else 0

    # After the last ">" no tag can end, so none is looked for.
    for mark in _MARKUP.finditer(html, 0, html.rfind(">") + 1):
        add(html[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "a":
            in_link = not mark[2]
        elif tag == "br":
            texts.append(" ")
        elif tag in _BLOCKS:
            end_block()
            in_link = 0
            if tag in _LOOSE:
                continue
            if mark[2]:
                while opened[tag]:
                    last = regions.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            _, kind, number = regions[-1]
            new, marks = kind, _marks(mark[4])
            if tag in _ARTICLE and kind in ("page", "marked") and not marks & _REPLIES:
                new = "article"
            elif kind in ("page", "article", "marked"):
                if tag in _OUTSIDE or tag == "header" and kind != "article" or marks & _REPLIES:
                    new = "outside"
                elif marks and tag not in _ARTICLE:
                    new = "marked" if kind == "page" else "outside"
            if new != kind:
                numbers += 1
                kind, number = new, numbers
            opened[tag] += 1
            regions.append((tag, kind, number))
    add(html[at:])
    end_block()
    return found


def first_labels(page: list[tuple[str, float, int, str]]) -> list[bool | None]:
    """For each block good, bad or, where a block alone doesn't tell, None."""
    labels: list[bool | None] = []
    unknown = []
    for i, (text, links, _, kind) in enumerate(page):
        label = None
        if kind not in ("page", "article"):
            label = False
        elif links > LINK_DENSITY:
            # In an article a paragraph may be one link.
            label = None if kind == "article" else False
        elif len(text) >= DECIDED_CHARS:
            words = text.lower().split()
            density = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
            if density >= STOP_DENSITY:
                label = True
            elif density < LOW_DENSITY:
                unknown.append(i)
        labels.append(label)
    # Where stop words find running text, other long blocks are lists and the like, unless an article holds them.
    known = True in labels
    for i in unknown:
        if not known or page[i][3] == "page":
            labels[i] = not known
    return labels


def main_text(html: str) -> str:
    """The page's article: its blocks in order, joined by an empty line; empty if there is none."""
    page = blocks(html)
    if not any(kind in ("page", "article") for *_, kind in page):
        # Names that mark everything mark nothing.
        page = [(*block, "page" if kind == "marked" else kind) for *block, kind in page]
    labels = first_labels(page)
    n, apart = len(page), len(page) + 2
    has_article = any(kind == "article" for *_, kind in page)

    def distances(order: range) -> list[tuple[int, bool]]:
        """For each block, how far the nearest decided block of its region is in one direction, and its label."""
        out, away, label, region = [(0, False)] * n, 0, False, None
        for i in order:
            _, _, number, kind = page[i]
            if number != region:
                # Without an article the edge of a region tells nothing, so it is far away.
                away, label, region = 0 if has_article else apart, not has_article or kind == "article", number
            away += 1
            if labels[i] is not None:
                away, label = 0, labels[i]
            out[i] = away, label
        return out

    before, after = distances(range(n)), list(distances(range(n - 1, -1, -1)))
    good = (
        # At equal distance good text wins.
        min(b, a, key=lambda x: (x[0], not x[1]))[1] if label is None else label
        for label, b, a in zip(labels, before, after)
    )
    return "\n\n".join(text for (text, *_), kept in zip(page, good) if kept)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_text(
    pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: Sequence[str] = ()
) -> DataFrame:
    """The main text of each whole page: the id column, the columns in `keep`, and text; a row per input row.

    Null and empty pages, and pages without an article or running text, have
    an empty text.
    """
    return pages.select(id_col, *keep, _main_text(F.coalesce(html_col, F.lit(""))).alias("text"))
