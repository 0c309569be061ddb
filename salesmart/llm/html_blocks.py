"""Cut a web page into blocks of text with what the page says about each."""

from __future__ import annotations

import html
import math
import re
from typing import NamedTuple

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"  # a comment
    r"|<(script|style|noscript|template|iframe|svg|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"  # no text to read
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",  # declarations, and tags that are broken or cut off
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Tags within a line of text. All others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span"
    " strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())

#: Tags and parts of class names that stand for menus, notices, adverts and the like.
ASIDE_TAGS = frozenset("nav header footer aside form menu button select dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer form"
    " header login menu nav navbar navigation newsletter notice pager pagination popup promo promoted related reply"
    " replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(["article", "main"])
MAIN_NAMES = frozenset("article articlebody content entry main post story".split())


class Block(NamedTuple):
    text: str
    parent: int
    depth: int
    features: list[float]


#: What ``features`` holds. The first four come from markup, the others from the text.
FEATURES = ("main_tag", "aside_tag", "main_name", "aside_name", "links", "length", "sentence", "heading", "always")
MARKUP = 4


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, white space within them turned into one blank."""
    out: list[Block] = []
    # Open elements as (tag, number, marks); marks are the first four features.
    stack = [("", 0, (0, 0, 0, 0))]
    words: list[str] = []
    linked = in_link = elements = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            tag, number, marks = stack[-1]
            share = min(1.0, linked / len(text))
            length = math.log1p(len(text)) / 5
            features = [*marks, share, length, text[-1] in ".!?…\"”»", tag in ("h1", "h2", "h3"), 1.0]
            parent = stack[-2][1] if len(stack) > 1 else number
            out.append(Block(text, parent, len(stack), features))
        words.clear()
        linked = 0

    for match in _TAG.finditer(page):
        if match.start() > at:
            words.append(page[at : match.start()])
            linked += (match.start() - at) * (in_link > 0)
        at = match.end()
        name = match[3]
        if name is None:
            continue
        tag, closing = name.lower(), match[2]
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag == "br":
                words.append(" ")
            continue
        end_block()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack[-1][0] == "p" or stack[-1][0] == tag and tag in _CLOSES_ITSELF:
                stack.pop()
            elements += 1
            names = set()
            if match[4]:
                for found in _NAMES.findall(match[4]):
                    names.update(re.split(r"[^a-z]+", "".join(found).lower()))
            old = stack[-1][2]
            marks = (
                old[0] or float(tag in MAIN_TAGS),
                old[1] or float(tag in ASIDE_TAGS),
                old[2] or float(not names.isdisjoint(MAIN_NAMES)),
                old[3] or float(not names.isdisjoint(ASIDE_NAMES)),
            )
            stack.append((tag, elements, marks))
    words.append(page[at:])
    end_block()
    return out
