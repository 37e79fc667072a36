"""Main text of web pages: blocks of text are split into article and surroundings by a minimum cut."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?A-Za-z][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|style|aria-hidden)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

# Elements whose content is not text of the page.
UNSEEN = frozenset("script style noscript template head title svg math canvas iframe object select textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line; any other begins and ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 "
                           "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

ARTICLE_TAGS = frozenset("article main".split())
AROUND_TAGS = frozenset("nav footer aside form menu dialog button".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())
AROUND_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer form gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices outbrain pagination pager popup promo promoted promotion related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split())
# Words that say no more than what shape an element has or where it belongs, as in "share-buttons" or "post-comments".
FRAME_NAMES = ARTICLE_NAMES | frozenset(
    "area articles bar block body bottom box button buttons container div form global group header inner item items left "
    "links list mobile outer page panel posts primary right row secondary section site slot stories text title top unit wrap "
    "wrapper".split())
# Surroundings that an article can't be part of. Others can be wrappers of all that a page has.
FIRM_NAMES = frozenset(
    "ad ads advert advertisement advertising comment comments outbrain promoted related replies reply respond sponsor "
    "sponsored taboola".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("dd dt li pre td th".split())

# What it costs to give a block the wrong label, by what speaks for the other.
IN_ARTICLE, IN_SURROUNDINGS, LINKS, LONG_TEXT, SHORT_TEXT, SENTENCE, HEADING, ITEM = 6.0, 20.0, 4.0, 3.0, 0.5, 1.5, 0.75, 0.49
# What it costs to label two neighbours differently, and two children of one element.
NEXT_TO, SAME_PARENT = 0.5, 0.75
LONG_CHARS = 200
SENTENCE_END = re.compile(r"""[^\W\d_]["'”’»)\]]*(?:[.!?…।؟۔]["'”’»)\]]*(?:\s|\Z)|[。！？])""")


class Block:
    """A run of text between block elements."""

    def __init__(self, parent: int, article: bool, around: int, tag: str = ""):
        self.parent, self.article, self.around, self.tag = parent, article, around, tag
        self.parts: list[str] = []
        self.linked = 0

    def close(self) -> bool:
        self.text = " ".join(html.unescape("".join(self.parts)).split())
        return bool(self.text)

    def gain(self, marked: bool) -> float:
        """Cost of losing the block from the article less the cost of having it there by mistake.

        The longer a block, the more it speaks for itself. If the page has not marked its article, sentences do so too,
        a heading goes with what follows, and the items of a list or table with what is around them.
        """
        share = min(1.0, self.linked / len(self.text))
        length = LONG_TEXT * min(1.0, len(self.text) / LONG_CHARS) ** 2 - SHORT_TEXT
        if not marked:
            length += (SENTENCE if SENTENCE_END.search(self.text) else HEADING if self.tag in HEADINGS
                       else ITEM if self.tag in ITEMS else 0)
        return IN_ARTICLE * self.article - IN_SURROUNDINGS * bool(self.around) - LINKS * (share > 0.5) + length


def _names_surroundings(name: str) -> bool:
    """Whether a class, role or id as a whole names surroundings: "share-buttons" does, "related-work" doesn't."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & AROUND_NAMES) and words <= AROUND_NAMES | FRAME_NAMES


def _judged(tag: str, attributes: str, article: bool, around: int) -> tuple[bool, int]:
    """Whether an element's text lies in an article, and in the surroundings of one.

    The latter is 0 for no, 1 for what may yet hold the article, as a form or "sidebar-wrap" around all of the page,
    and 2 for the rest.
    """
    names: set[str] = set()
    whole: set[str] = set()
    hidden = False
    if attributes:
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                hidden = True
            elif name == "style":
                hidden |= re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value) is not None
            elif name != "id" or tag not in HEADINGS and not (tag == "section" and article):  # those are link targets
                names.update(re.split(r"[^a-z]+", value))
                whole.update(value.split())
    if tag in ("html", "body", "main"):  # their classes tell what else the page has, as in "has-sidebar"
        names.clear()
        whole.clear()
    # Within an article, and for the article itself, one word of a name is no evidence, as in "tag-social".
    starts = not article and (tag in ARTICLE_TAGS or bool(whole & ARTICLE_NAMES))
    if starts and around == 1:
        around = 0
    telling = [name for name in whole if _names_surroundings(name)]
    if not article and not starts:
        telling += [name for name in whole if "header" in (words := re.split(r"[^a-z]+", name)) and set(words) <= FRAME_NAMES | {""}]
    if hidden or tag in AROUND_TAGS - {"form"} or not article and tag == "header" or any(
            FIRM_NAMES & set(re.split(r"[^a-z]+", name)) for name in telling):
        around = 2
    elif telling or tag == "form":
        around = max(around, 1)
    return article or starts or bool(names & ARTICLE_NAMES) and not telling, around


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of visible text in page order; each knows its parent element."""
    found: list[Block] = []
    # Open elements: tag, number, in an article, in surroundings.
    path: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
    number, links, at = 0, 0, 0
    block = Block(0, False, 0)

    def add(text: str) -> None:
        block.parts.append(text)
        if links:
            block.linked += len(text.strip())

    def new_block() -> Block:
        if block.parts and block.close():
            found.append(block)
        tag, parent = next(e[:2] for e in reversed(path) if e[0] not in INLINE)
        return Block(parent, *path[-1][2:], tag)

    while token := TOKEN.search(page, at):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            # An end tag closes what is open inside its element; without an open element it means nothing.
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][0] == tag), 0)
            if depth:
                links -= sum(e[0] == "a" for e in path[depth:])
                ends_block = any(e[0] not in INLINE or e[3] != path[depth - 1][3] for e in path[depth:])
                del path[depth:]
                if ends_block:
                    block = new_block()
            continue
        if tag in UNSEEN:
            if not token[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                # An unclosed head ends where the body begins.
                end = end or (re.compile("(?=<body)", re.I).search(page, at) if tag in ("head", "title") else None)
                at = end.end() if end else len(page)
            continue
        if tag in ENDS_PARAGRAPH:
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][0] not in INLINE), 0)
            if path[depth][0] == "p":
                links -= sum(e[0] == "a" for e in path[depth:])
                del path[depth:]
        if tag in VOID:
            if tag in INLINE:
                add(" ")
            else:
                block = new_block()
            continue
        number += 1
        article, around = _judged(tag, token[3], path[-1][2], path[-1][3])
        path.append((tag, number, article, around))
        links += tag == "a"
        if tag not in INLINE or around != block.around:  # an advert within a line stands alone
            block = new_block()
    add(page[at:])
    new_block()
    return found


def positive_side(gains: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling of least cost: a minimum cut, found by a maximum flow.

    A node of positive gain costs that much if it is left out, one of negative gain if it is taken in; an
    edge costs its weight if its ends differ. Ties leave nodes out.

    Each node of positive gain sends its flow to the nearest that can take some. What it reaches when none is left
    can send nothing to others either, so no later search goes there.
    """
    left = list(gains)
    room: list[dict[int, float]] = [{} for _ in gains]
    for (i, j), weight in edges.items():
        room[i][j] = room[i].get(j, 0) + weight
        room[j][i] = room[j].get(i, 0) + weight
    taken = [False] * len(gains)
    for source in range(len(gains)):
        while left[source] > 1e-9 and not taken[source]:
            came = {source: source}
            queue, sink = deque(came), None
            while queue and sink is None:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came and not taken[j]:
                        came[j] = i
                        if left[j] < -1e-9:
                            sink = j
                            break
                        queue.append(j)
            if sink is None:
                for i in came:
                    taken[i] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(left[source], -left[sink], *(room[i][j] for i, j in steps))
            left[source] -= flow
            left[sink] += flow
            for i, j in steps:
                room[i][j] -= flow
                room[j][i] += flow
    return taken


def main_text(page: str | None) -> str:
    """The article's blocks, two line feeds between them; empty if there is none."""
    blocks = blocks_of(page) if page else []
    edges: dict[tuple[int, int], float] = {}
    latest: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_TO
        if block.parent in latest:
            pair = latest[block.parent], i
            edges[pair] = edges.get(pair, 0) + SAME_PARENT
        latest[block.parent] = i
    marked = any(b.article and not b.around for b in blocks)
    taken = positive_side([b.gain(marked) for b in blocks], edges)
    return "\n\n".join(b.text for b, yes in zip(blocks, taken) if yes)


def extracted(page: Column) -> Column:
    """The main text of a page's HTML.

    The whole page is read. White space within a block becomes one space. Null, empty or menu-only pages give
    an empty text. Broken markup is read as browsers do in the common cases: unclosed paragraphs end where the
    next block begins, unclosed scripts and comments run to the end.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(page)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the column of HTML by `text`, the main text, and `n_chars`, its length. All rows and other columns stay."""
    text = pages.withColumn("text", extracted(F.col(html_col)))
    return text.drop(*{html_col} - {"text"}).withColumn("n_chars", F.char_length("text").cast("long"))
