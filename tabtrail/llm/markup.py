"""Lenient HTML parser that builds a tree of block elements and text, even from malformed markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
BOILERPLATE_MARKER = "!"
WILDCARD_NAME = ".*"

# Tags beyond this depth still end a text block but are not nested further, as in browsers.
MAX_DEPTH = 64

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav noscript select svg template".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe
    """.split())

# Other block-level elements. All remaining tags are inline, so their text stays in the enclosing block.
CONTAINER_TAGS = frozenset(
    "center div section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = frozenset("""
    address article blockquote caption dd details dl dt fieldset figcaption figure header hgroup li main ol p pre
    summary ul
    """.split()).union(HEADINGS, BOILERPLATE_TAGS, CONTAINER_TAGS)
BREAK_TAGS = frozenset({"br", "hr"})

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))"""
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?(?<![\w=-])hidden(?:\s|=|$)|display:\s*none|aria-hidden=["']?true"""
)
_LETTERS_PATTERN = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Node:
    """An element with its children, or a text block. Nodes with the same label have the same role on a site."""

    tag: str
    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def _build_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag and its first class, id or role name, adding a marker for boilerplate.

    Names with digits vary by page and a heading's id only repeats its text, so neither is used to identify a role.
    """
    attributes = attributes.lower()
    names = " ".join(
        "".join(values)
        for attr, *values in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        if attr != "id" or tag not in HEADINGS
    )
    words = {*_LETTERS_PATTERN.findall(names), *tag.split("-")}
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or not words.isdisjoint(BOILERPLATE_WORDS)
        or ("header" in (tag, *names.split()) and not in_article)
        or _HIDDEN_PATTERN.search(attributes)
    )
    name_suffix = next(
        (f".{name}" for name in names.split() if not any(map(str.isdigit, name))), ""
    )
    return tag + name_suffix + (BOILERPLATE_MARKER if is_boilerplate else "")


def to_wildcard_label(label: str) -> str:
    """Generalize a label to all named elements of its tag, or all custom elements, keeping any boilerplate marker."""
    tag, separator, _ = label.partition(".")
    if not separator and "-" not in tag:
        return label
    return (
        ("custom-tag" if "-" in tag else tag)
        + WILDCARD_NAME
        + (BOILERPLATE_MARKER if label.endswith(BOILERPLATE_MARKER) else "")
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("body", "body")]
        self._parts: list[str] = []
        self._link_chars = 0
        self.in_link = False

    def add_text(self, raw_text: str) -> None:
        self._parts.append(unescape(raw_text))
        self._link_chars += len(self._parts[-1].strip()) if self.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            enclosing_tag = (
                "a" if 2 * self._link_chars > len(text) else self.open[-1].tag
            )
            for node in self.open:
                # Distinguish unnamed containers by the tag that encloses their first text block.
                if node.label in CONTAINER_TAGS:
                    node.label += f":{enclosing_tag}"
            self.open[-1].children.append(
                Node(TEXT, TEXT, text=text, link_chars=min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        while self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.open.pop()
        if len(self.open) < MAX_DEPTH:
            is_plain = (
                not attributes
                and tag not in BOILERPLATE_TAGS
                and tag != "header"
                and "-" not in tag
            )
            label = (
                tag
                if is_plain
                else _build_label(
                    tag,
                    attributes,
                    any(n.tag in ("article", "main") for n in self.open),
                )
            )
            self.open[-1].children.append(node := Node(tag, label))
            self.open.append(node)

    def end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break


def parse(html: str) -> Node:
    """Parse HTML into a tree of blocks, dropping scripts, styles, comments and the title.

    Character references are decoded. Whitespace within a block, including non-breaking spaces, is collapsed to a
    single space.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            builder.in_link = (
                not match["closing"] and "href" in match["attributes"].lower()
            )
        elif tag in BREAK_TAGS:
            builder.end_block()
        elif tag in BLOCK_TAGS or "-" in tag:
            builder.end_block()
            if match["closing"]:
                builder.end(tag)
            elif not match["attributes"].endswith("/"):
                builder.start(tag, match["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.open[0]
