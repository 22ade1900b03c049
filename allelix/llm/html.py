"""HTML to blocks of text, each with the path of tags around it."""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg)\b.*?(?:</\1\s*>|\Z)"
                   r"""|<(/?)([a-z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>=]++|=)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def blocks(html: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, path, share of link text) of every block, in page order.

    The path names the open tags and, after a dot, the words of their classes, ids and roles. Inline
    tags don't end a block. White space is made single, character references are decoded; comments,
    scripts, styles and titles are no text. A quoted attribute value may contain ``>``. What is cut off at the end of a page is closed there.
    """
    found: list[tuple[str, tuple[str, ...], float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, at = 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, tuple(x for tag, names in stack for x in (tag, *names)), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(tag == "a" for tag, _ in stack[-4:]):
            linked += len(text)

    for token in TOKEN.finditer(html):
        if token.start() > at:
            read(html[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in INLINE:
            close()
        if token[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID:
            if tag not in INLINE and stack and stack[-1][0] == "p":
                stack.pop()  # a paragraph ends where the next block begins
            names = " ".join("".join(m) for m in NAMES.findall(token[4])).lower()
            stack.append((tag, tuple("." + x for x in re.findall(r"[a-z]+", names))))
    if at < len(html):
        read(html[at:])
    close()
    return found
