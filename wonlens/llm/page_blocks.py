"""The text blocks of an HTML page, in page order, each with the tags and class names above it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that hold no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "canvas", "audio", "video", "annotation", "annotation-xml"}
# Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text; every other one starts and ends a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements of formulas, which stand within a line too. An annotation repeats its formula in another notation.
FORMULA = {
    "annotation", "annotation-xml", "maction", "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover",
    "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext",
    "mtr", "munder", "munderover", "semantics",
}
INLINE |= FORMULA
# Elements that an opening tag ends if they are still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that such an end does not reach across.
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body"}


@dataclass(slots=True)
class Block:
    text: str
    path: tuple[str, ...]
    linked: int  # characters within links


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(name for _, names in self.open for name in names)
            self.blocks.append(Block(text, path, self.linked))
        self.parts, self.linked = [], 0

    def pop_to(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
        del self.open[at:]

    def end_open(self, tags: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return self.pop_to(at)
            if self.open[at][0] in SCOPES:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.flush()
            self.end_open(ENDS.get(tag, set()) | {"p"})
        if tag in EMPTY:
            return
        names = [tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += ["." + word for word in re.split(r"[^a-z]+", value.lower()) if word]
        self.open.append((tag, tuple(names)))
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # One that hides text or belongs to a formula has no end tag to come; left open, it would reach over what follows.
        if tag in HIDDEN or tag in FORMULA:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self.flush()
                self.pop_to(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """Blocks with their character references decoded and white space reduced to single spaces; none for an empty page."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks
