"""Main text of web pages by two passes over their text blocks.

The first pass decides what it can: blocks inside menus, footers and the like are
boilerplate, and so are notices and blocks made of links; long blocks with many stop
words are text. Blocks in between stay open. The second pass gives an open block the
label of the nearest decided one on its side of the article's border.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(script|style|noscript|template|svg|textarea|iframe|object)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})> | <[!?/][^<>]*+>""",
    re.DOTALL | re.VERBOSE | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")

#: Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SIDE = frozenset("aside dialog footer form head menu nav".split())
#: Controls within a line; their labels are no text, and the line goes on after them.
CONTROLS = frozenset("button datalist select".split())
#: Words that mark side content if a class, id or role name is one of them, or starts or ends with one.
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer form gdpr legal login menu modal nav navbar navigation newsletter notice notices notification"
    " pager pagination popup promo promotion promoted related replies reply search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that an article's own parts may have as well.
PART_NAMES = frozenset("footer form legal login menu replies reply search signup toolbar widget".split())
#: First words of names that tell what a page has or lacks, as in "has-sidebar"; they say nothing of the element's content.
STATES = frozenset("has have hide is no not show with without".split())
#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its not of on or that the this to was were which will with you"
    " au aux avec ce dans de des du elle en est et il la le les leur mais ne nous on ou par pas plus pour qui que sa se son"
    " sur un une vous aber als am auch auf aus bei das dem den der die ein eine einen er es für hat ich im ist mit nach nicht"
    " noch nur oder sich sie sind so um und von war wie wird zu zum zur al como con del el ella entre era esta este ha las lo"
    " los más muy no para pero por se sin su sus también una y ya".split()
)
#: Words of notices about cookies and subscriptions; a short block that addresses the reader with two of them is one.
NOTICE_WORDS = frozenset(
    "accept agree consent cookie cookies newsletter policy privacy settings subscribe unsubscribe inbox"
    " akzeptieren zustimmen datenschutz einstellungen abonnieren accepter confidentialité paramètres abonnez"
    " aceptar privacidad configuración suscríbete boletín".split()
)
ADDRESSES = frozenset(
    "we our us you your wir unsere unser sie ihre ihren ihr nous notre nos vous votre vos nuestro nuestra usted tu tus su sus".split()
)

#: What marks an element as side content: a name only, or the kind of element.
NAMED, ELEMENT = 1, 2
SHORT, LONG = 70, 140


class Block(NamedTuple):
    """A stretch of text between two block elements."""

    text: str
    linked: int
    side: bool
    article: bool

    def words(self) -> list[str]:
        return _WORD.findall(self.text.lower())

    def is_boilerplate(self) -> bool:
        """Whether the block is side content, a notice, or mostly links, which a short one may be within an article."""
        if self.side or (len(self.text) > SHORT or not self.article) and 2 * self.linked > len(self.text):
            return True
        if len(self.text) >= 3 * LONG:
            return False
        words = self.words()
        return len(NOTICE_WORDS.intersection(words)) > 1 and not ADDRESSES.isdisjoint(words)

    def label(self, known_language: bool) -> bool | None:
        """True for main text, False for boilerplate, None if the block alone does not tell.

        Without a known language there are no stop words to go by, and the length in
        bytes decides, since some scripts say much in few characters.
        """
        if not known_language:
            return True if len(self.text.encode()) >= LONG else None
        if len(self.text) < SHORT:
            return None
        words = self.words()
        stop_words = sum(word in STOP_WORDS for word in words)
        if 10 * stop_words < len(words):
            return None if self.article else False
        return True if len(self.text) >= LONG or 5 * stop_words >= len(words) else None


def _marks_side(name: str, article: bool) -> bool:
    parts = [part for part in re.split(r"[^a-z]+", name) if part]
    names = SIDE_NAMES - PART_NAMES if article else SIDE_NAMES
    return bool(parts) and parts[0] not in STATES and not names.isdisjoint((parts[0], parts[-1]))


def _side_mark(name: str, attributes: str, article: bool) -> int:
    """``ELEMENT``, ``NAMED``, or 0 if the element itself is no side content."""
    if name in SIDE or (name == "header" and not article):
        return ELEMENT
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return 0
    names = " ".join(one or two or three for one, two, three in _NAMES.findall(attributes)).lower()
    return NAMED if any(_marks_side(own, article) for own in names.split()) else 0


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with references decoded and white space run together.

    Side content passes its mark on to all that it holds. Only an article or main
    element in a wrapper with a misleading name is free of it, as long as the page
    has shown no other article; later ones are comments or related pages.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    links = muted = False
    #: The mark of the open paragraph, which ends with the next block element.
    paragraph = 0
    article_shown = False
    #: Open elements: name, what marks them as side content, whether inside the article.
    path: list[tuple[str, int, bool]] = [("", 0, False)]
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal article_shown
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            own = len(" ".join(html.unescape("".join(linked)).split()))
            block = Block(text, own, max(path[-1][1], paragraph) > 0, path[-1][2])
            article_shown |= block.article and not block.side
            blocks.append(block)
        pieces.clear()
        linked.clear()

    def leave() -> str:
        name = path.pop()[0]
        opened[name] -= 1
        return name

    at = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at and not muted:
            pieces.append(page[at : tag.start()])
            if links:
                linked.append(pieces[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        ends = bool(tag[2])
        if not name or name == "option":
            continue
        if name in CONTROLS:
            muted = not ends
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name == "a":
            links = not ends
        if name in INLINE:
            if not ends and name not in EMPTY and tag[4] and (mark := _side_mark(name, tag[4], path[-1][2])):
                close()
                path.append((name, max(mark, path[-1][1]), path[-1][2]))
                opened[name] += 1
            elif ends and path[-1][0] == name:
                close()
                leave()
            continue
        close()
        links = muted = False
        paragraph = _side_mark(name, tag[4], path[-1][2]) if name == "p" and not ends else 0
        if name in EMPTY or name == "p":
            continue
        if not ends:
            _, side, article = path[-1]
            opens = name in ("article", "main")
            if opens and side == NAMED and not article_shown:
                side = 0
            path.append((name, max(side, _side_mark(name, tag[4], article)), article or opens))
            opened[name] += 1
        elif opened[name]:
            while leave() != name:
                pass
    if not muted:
        pieces.append(page[at:])
    close()
    return blocks


def _nearest(labels: list[bool | None]) -> list[bool]:
    """Fill open labels from the nearest decided one; text wins a tie, and nothing decided means text."""
    decided = [place for place, label in enumerate(labels) if label is not None]
    if not decided:
        return [True] * len(labels)
    final = []
    after = 0
    for place in range(len(labels)):
        while after < len(decided) and decided[after] < place:
            after += 1
        near = decided[max(after - 1, 0) : after + 1]
        least = min(abs(place - other) for other in near)
        final.append(any(labels[other] for other in near if abs(place - other) == least))
    return final


def main_text(page: str) -> str:
    """The main text of a page, its blocks parted by an empty line; empty if there is none.

    A page that has an article keeps blocks outside of it only if they are long text themselves.
    """
    blocks = [block for block in text_blocks(page) if not block.is_boilerplate()]
    words = [word for block in blocks for word in block.words()]
    known_language = 20 * sum(word in STOP_WORDS for word in words) >= len(words)
    labels = [block.label(known_language) for block in blocks]
    final = [False] * len(blocks)
    for article in (True, False):
        places = [place for place, block in enumerate(blocks) if block.article == article]
        for place, good in zip(places, _nearest([labels[place] for place in places]), strict=True):
            final[place] = good
    return "\n\n".join(block.text for block, good in zip(blocks, final, strict=True) if good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, the characters of the
    text. Pages without text, empty ones and nulls have an empty text. Repeated
    rows stay. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page or "") for page in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], ["page_id", "url", "text"])

    kinds = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    found = pages.select("page_id", "url", "html").mapInArrow(run, f"{kinds}, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
