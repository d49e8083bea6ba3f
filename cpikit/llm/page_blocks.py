"""Cut web pages into text blocks, each with the path of elements above it."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

#: Elements whose text is never shown, or is a control and not prose.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea", "button", "canvas", "video", "audio"}
#: Elements that start and end a block.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "menu",
    "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: An element that the start of another one closes, if it is the innermost block.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

PATH_WIDTH, WORD_WIDTH, SHAPE_WIDTH = 256, 32, 6
WIDTH = PATH_WIDTH + WORD_WIDTH + SHAPE_WIDTH
#: The attribute that marks the blocks of training pages with their label.
LABEL = "data-main-text"


class SkippedTags(HTMLParser):
    """Finds the skipped elements of a page that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.seen, self.open = Counter(), {tag: [] for tag in SKIPPED}

    def handle_starttag(self, tag, attrs):
        if tag in SKIPPED:
            self.seen[tag] += 1
            self.open[tag].append(self.seen[tag])

    def handle_endtag(self, tag):
        if self.open.get(tag):
            self.open[tag].pop()


def unclosed_elements(html: str) -> set[tuple[str, int]]:
    """(tag, n) where the n-th skipped element of that tag has no end; pages with as many ends as starts have none."""
    lower = html.lower()
    if all(lower.count("<" + tag) == lower.count("</" + tag) for tag in SKIPPED):
        return set()
    parser = SkippedTags()
    parser.feed(html)
    parser.close()
    return {(tag, number) for tag, numbers in parser.open.items() for number in numbers}


class PageParser(HTMLParser):
    """Collects (text, path, characters in links, label) for every block with text.

    A path is a bit mask of the hashed elements above the block, and the two innermost
    ones, so it takes the same room at any depth.  A skipped element without an end
    hides nothing.
    """

    def __init__(self, unclosed: set[tuple[str, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[int, tuple[str, ...]], int, str | None]] = []
        self.stack: list[tuple[str, tuple[int, tuple[str, ...]], str | None]] = []
        self.parts: list[str] = []
        self.skipping, self.links, self.linked = "", 0, 0
        self.unclosed, self.seen, self.open = unclosed, Counter(), Counter()

    def handle_starttag(self, tag, attrs):
        if tag in SKIPPED:
            self.seen[tag] += 1
        if self.skipping:
            return
        if tag in SKIPPED:
            if tag != "head" and (tag, self.seen[tag]) not in self.unclosed:
                self.skipping = tag
            return
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.flush()
            closed = CLOSES.get(tag, {"p"})
            while self.stack and self.stack[-1][0] in closed:
                self.open[self.stack.pop()[0]] -= 1
            if tag not in VOID:
                named = dict(attrs)
                words = re.findall(r"[a-z]+", f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower())
                label = named.get(LABEL) or (self.stack[-1][2] if self.stack else None)
                names = (tag, *(f".{w}" for w in words))
                mask, last = self.stack[-1][1] if self.stack else (0, ())
                for name in names:
                    mask |= 1 << _slot(name, PATH_WIDTH)
                self.stack.append((tag, (mask, (*last, *names)[-2:]), label))
                self.open[tag] += 1

    def handle_endtag(self, tag):
        if self.skipping:
            if tag == self.skipping:
                self.skipping = ""
            return
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self.flush()
            while self.open[tag]:
                name = self.stack.pop()[0]
                self.open[name] -= 1
                if name == tag:
                    break

    def handle_data(self, data):
        if not self.skipping:
            self.parts.append(data)
            self.linked += len(data) * self.links

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, label = self.stack[-1] if self.stack else ("", (0, ()), None)
            self.blocks.append((text, path, self.linked, label))
        self.parts, self.linked = [], 0


def blocks_of(html: str) -> list[tuple[str, tuple[int, tuple[str, ...]], int, str | None]]:
    """The blocks of a page in order; white space within a block becomes one space."""
    parser = PageParser(unclosed_elements(html))
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(maxsize=50_000)
def _slot(token: str, width: int) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % width


def features(blocks, kept_paths: dict) -> np.ndarray:
    """One row per block: hashed elements of its path, hashed words, and the shape of its text."""
    rows = np.zeros((len(blocks), WIDTH), dtype=np.float32)
    for row, (text, path, linked, _) in zip(rows, blocks):
        slots = kept_paths.get(path)
        if slots is None:
            # The innermost elements count a second time, under names of their own.
            mask, last = path
            for name in last:
                mask |= 1 << _slot(f"last {name}", PATH_WIDTH)
            slots = kept_paths[path] = [slot for slot in range(PATH_WIDTH) if mask >> slot & 1]
        row[slots] = 1
        words = text.lower().split()
        for word, times in Counter(words).items():
            row[PATH_WIDTH + _slot(word.strip(".,:;!?()\"'"), WORD_WIDTH)] += times / len(words)
        row[PATH_WIDTH + WORD_WIDTH :] = (
            min(1, len(text) / 50), min(1, len(text) / 400), min(1, linked / len(text)), text[-1] in ".!?…\"”", min(1, 20 * sum(map(text.count, ".,")) / len(text)), 1,
        )
    return rows
