"""Extract the main text of web pages by two passes over their text blocks.

The first pass decides each block by where it stands (menus, forms, adverts and
the like are marked as such by tag, class or role) and else by length, link
density and stop-word density.  The second pass gives short blocks, which these
figures can't decide, the label of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.batches import in_small_batches

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it not of on or she that the their
    they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach nicht sich sie
    sind und von war wie wird zu zum
    au aux avec ce cette dans de du elle en est et il la le les leur mais ne pas par plus pour que qui se son
    sont sur un une
    al como con del el ella esta este las lo los más no o para pero por se sin su sus una y ya
    """.split()
)

BLOCK_TAGS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre section summary table tbody
    td tfoot th thead tr ul
    """.split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown, or is never part of an article.
EXCLUDED_TAGS = frozenset(
    """
    aside button canvas datalist dialog footer form head iframe input menu nav noscript object script select
    style svg template textarea title
    """.split()
)
#: Those of them that may stand within a block, or before the first one.
UNSHOWN_TAGS = frozenset("canvas iframe noscript object script style svg template textarea title".split())
EXCLUDED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: Words in class names and ids that mark what stands around an article.
EXCLUDED_NAMES = frozenset(
    """
    ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice notices overlay pager pagination popup promo promoted promotion recommended related replies reply
    responses share sharing sidebar signup skip social sponsor sponsored subscribe subscription tagcloud toolbar
    widget widgets
    """.split()
)
#: Those of them that mark reader comments, which may hold articles of their own.
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply responses".split())
#: A page has one story, so an element that holds the only one of these isn't around the story but holds it.
STORY_TAGS = ("article", "main", "h1")
#: An end tag that pages leave out: a new element of the first kind ends an open one of the second.
IMPLIED_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
                "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table select menu".split())

SHORT_BLOCK, LONG_BLOCK = 70, 200
MOST_LINKS, FEW_STOP_WORDS, MANY_STOP_WORDS = 0.5, 0.1, 0.3
WORDS_IN_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CUT_OFF_TAG = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?\Z")


@dataclass
class Exclusion:
    """An element that seems to stand around the story, unless it is only ``supposed`` to and holds the story itself."""

    above: Exclusion | None
    supposed: bool
    certain: bool  # it or an element around it
    held: Counter = field(default_factory=Counter)
    excluded: bool = True


@dataclass
class Block:
    """A stretch of text without a block boundary, and where it stands."""

    text: str
    link_share: float
    in_article: bool
    in_main: bool
    in_list: bool
    exclusion: Exclusion | None
    excluded: bool = False


class BlockParser(HTMLParser):
    """Splits a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, Exclusion | None]] = []  # tag, and what excludes its text
        self.open_blocks: list[int] = []  # places in ``open`` of the elements that bound blocks
        self.counts: Counter = Counter()  # open elements by tag
        self.all_counts: Counter = Counter()  # all of STORY_TAGS that may belong to the story
        self.unshown = 0
        self.exclusions: list[Exclusion] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(
                text, min(1.0, self.linked / len(text)), self.counts["article"] > 0, self.counts["main"] > 0,
                any(self.counts[tag] for tag in LISTS), self.exclusion(),
            ))
        self.parts, self.linked = [], 0

    def exclusion(self) -> Exclusion | None:
        return self.open[-1][1] if self.open else None

    def close_to(self, position: int) -> None:
        for tag, _ in self.open[position:]:
            self.counts[tag] -= 1
            self.unshown -= tag in UNSHOWN_TAGS
        del self.open[position:]
        while self.open_blocks and self.open_blocks[-1] >= position:
            self.open_blocks.pop()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self.imply_ends(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        within = self.exclusion()
        if tag in STORY_TAGS and not (within and within.certain):
            self.all_counts[tag] += 1
            if within:
                within.held[tag] += 1
        excluded = self.is_excluded(tag, attributes)
        if excluded:
            supposed = excluded == "supposed"
            within = Exclusion(within, supposed, certain=not supposed or bool(within and within.certain))
            self.exclusions.append(within)
        if tag in BLOCK_TAGS:
            self.open_blocks.append(len(self.open))
        self.open.append((tag, within))
        self.counts[tag] += 1
        self.unshown += tag in UNSHOWN_TAGS

    def imply_ends(self, tag: str) -> None:
        ended = IMPLIED_ENDS.get(tag, ())
        while self.open_blocks and (above := self.open[self.open_blocks[-1]][0]) and (above == "p" or above in ended):
            self.close_to(self.open_blocks[-1])

    def is_excluded(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool | str:
        """Whether an element stands around the story, for certain or as "supposed" by its name."""
        if tag == "form":
            return "supposed"
        if tag in EXCLUDED_TAGS:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header":  # of the page; an article's own header holds its title
            return not (self.counts["article"] or self.counts["main"])
        supposed: bool | str = False
        for name, value in attributes:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if not value:
                continue
            if name == "role" and value.lower() in EXCLUDED_ROLES:
                return True
            if name in ("class", "id"):
                words = {word.lower() for word in WORDS_IN_NAME.findall(value)}
                if words & COMMENT_NAMES:
                    return True
                if words & EXCLUDED_NAMES:
                    supposed = "supposed"
            if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
        return supposed

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if not self.counts[tag]:
            return
        for position in range(len(self.open) - 1, -1, -1):
            if self.open[position][0] == tag:
                self.close_to(position)
                break

    def handle_data(self, data: str) -> None:
        if self.unshown:
            return
        self.parts.append(data)
        if any(tag == "a" for tag, _ in self.open[-4:]):
            self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self.end_block()
        for exclusion in reversed(self.exclusions):  # inner ones first
            if exclusion.above:
                exclusion.above.held += exclusion.held
        for exclusion in self.exclusions:
            holds_story = exclusion.supposed and any(exclusion.held[tag] == self.all_counts[tag] == 1 for tag in STORY_TAGS)
            exclusion.excluded = not holds_story or bool(exclusion.above and exclusion.above.excluded)
        for block in self.blocks:
            block.excluded = bool(block.exclusion and block.exclusion.excluded)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; a tag that the page's end cuts off is left out."""
    parser = BlockParser()
    parser.feed(CUT_OFF_TAG.sub("", html))
    parser.close()
    return parser.blocks


def first_label(block: Block) -> bool | None:
    """Whether ``block`` belongs to the main text; None if that depends on what stands around it."""
    if block.excluded or block.link_share > MOST_LINKS:
        return False
    if len(block.text) < SHORT_BLOCK:
        return None
    words = block.text.lower().split()
    stop_words = sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)
    if stop_words >= MANY_STOP_WORDS or len(block.text) >= LONG_BLOCK and stop_words >= FEW_STOP_WORDS:
        return True
    return None if stop_words >= FEW_STOP_WORDS else False


def story_element(blocks: list[Block], labels: list[bool | None]) -> list[bool] | None:
    """Which blocks lie within <article> or else <main>, if that holds the story.

    It does if it has at least as much of the text found so far as the rest of
    the page, so not if it is a teaser beside the story.
    """
    for inside in ([b.in_article for b in blocks], [b.in_main for b in blocks]):
        found = [0, 0]
        for block, label, within in zip(blocks, labels, inside, strict=True):
            found[within] += len(block.text) if label else 0
        if found[True] >= found[False] and any(w and not b.excluded for b, w in zip(blocks, inside, strict=True)):
            return inside
    return None


def settled(labels: list[bool | None], undecided: bool) -> list[bool]:
    """``labels`` with each None replaced by the nearest label; text wins a tie, and ``undecided`` is for no label at all."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return [undecided] * len(labels)
    result = []
    for i, label in enumerate(labels):
        after = bisect_left(decided, i)
        near = decided[max(0, after - 1) : after + 1]
        result.append(labels[min(near, key=lambda j: (abs(i - j), not labels[j]))] if label is None else label)
    return result


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of a page that form its main text.

    Within the element that holds the story, only links in lists are certain not
    to be text, so other blocks are left to their neighbours.  Short blocks
    follow neighbours on their own side of that element's border.
    """
    labels = [first_label(block) for block in blocks]
    inside = story_element(blocks, labels)
    if inside is None:
        return [block for block, kept in zip(blocks, settled(labels, True)) if kept]
    kept: dict[int, bool] = {}
    for side in (True, False):
        places = [i for i, within in enumerate(inside) if within == side and not blocks[i].excluded]
        open_ = lambda i: side and labels[i] is False and not (blocks[i].in_list and blocks[i].link_share > MOST_LINKS)
        kept |= dict(zip(places, settled([None if open_(i) else labels[i] for i in places], side)))
    return [block for i, block in enumerate(blocks) if kept.get(i)]


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, with an empty line between them."""
    return "\n\n".join(block.text for block in main_blocks(page_blocks(html)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  A NULL
    or empty page, and one without a main text, has an empty text.  Repeated
    rows stay repeated.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return in_small_batches(pages).select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
