"""Tokenise HTML into balanced block tags and text blocks, nested as a tree of terms.

Inline markup, comments, scripts and styles are stripped, and omitted end tags are inferred, so
that pages sharing a template produce token streams that can be aligned.
"""

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

TEXT = "#text"

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary table td th tr ul
    """.split())
# Elements whose content is not part of the page text.
_SKIPPED_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|video|audio|canvas"
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dd", "dt"), {"dd", "dt"}
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_SKIPPED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_DISPLAY_NONE = re.compile(r"(?<![a-z-])display\s*:\s*none", re.IGNORECASE)
# Prefixes of class names that describe a page's topics rather than the element's role.
_TOPIC_PREFIXES = ("tag-", "category-")
# Inline elements, and the names that mark their text as unrelated to the surrounding sentence.
_SUPPRESSIBLE_TAGS = frozenset("a em font i ins small span".split())
_SUPPRESSION_PATTERN = re.compile(
    r" (?:hidden(?!\S)|#?(?:ad|ads[a-z]*|advert[a-z]*|share|sponsored)(?![a-z]))"
)


@dataclass(slots=True, eq=False)
class Term:
    """A tree node (element, text slot or group) in a page or in a wrapper inferred from many pages.

    ``key`` is an element's tag followed by its ``#id``, classes and role. Counts are summed over
    the ``pages`` containing the term. ``digest`` is the hash of a slot's text, as long as that text
    is identical on all those pages. An element is ``unique`` if it is named and has no sibling with
    the same key on any of those pages.
    """

    key: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    unique: bool = False
    text: str = ""

    @property
    def tag(self) -> str:
        return self.key.partition(" ")[0]


def parse(page: str) -> Term:
    """Parse a page into block elements and text, decoding entities and collapsing whitespace."""
    parser = _PageParser()
    parts = _MARKUP.split(page)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if tag:
            parser.add_tag(tag.lower(), bool(slash), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.open[0][1]


def walk(root: Term, skipped: Container[Term] = ()) -> Iterator[Term]:
    """Yield ``root`` and its descendants at any depth in pre-order, except ``skipped`` subtrees."""
    stack = [root]
    while stack:
        if (term := stack.pop()) not in skipped:
            yield term
            stack += reversed(term.children)


class _PageParser:
    def __init__(self) -> None:
        self.open = [("", Term("html"))]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.muted: list[str] = []

    def add_text(self, raw: str) -> None:
        if self.muted:
            return
        self.pieces.append(
            html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        if self.in_link:
            self.link_chars += len(self.pieces[-1].strip())

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _SUPPRESSIBLE_TAGS:
            self.mute(tag, is_end_tag, attributes)
        if tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self.muted.clear()
            if not is_end_tag:
                self.start(tag, attributes)
            elif self.open_tags[tag]:
                while self.close_innermost() != tag:
                    pass

    def mute(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Suppress text in a hidden or advertising inline element until it or its block ends."""
        if is_end_tag:
            if tag in self.muted[-1:]:
                self.muted.pop()
        elif not attributes.endswith("/"):
            if (
                tag == self.muted[-1]
                if self.muted
                else _SUPPRESSION_PATTERN.search(_key(tag, attributes))
            ):
                self.muted.append(tag)

    def start(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self.open[-1][0]
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close_innermost()
        term = Term(_key(tag, attributes) if attributes else tag)
        self.open[-1][1].children.append(term)
        self.open.append((tag, term))
        self.open_tags[tag] += 1

    def close_innermost(self) -> str:
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        return tag

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            link_chars = min(self.link_chars, len(text))
            block = Term(TEXT, chars=len(text), link_chars=link_chars, text=text)
            self.open[-1][1].children.append(block)
        self.pieces, self.link_chars = [], 0


def _key(tag: str, attributes: str) -> str:
    """Build an element's key, dropping digits from names because they tend to be page-specific."""
    names = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role", "itemprop"):
            words = re.findall(
                "[a-z][a-z_-]*", re.sub("(?<=[a-z])(?=[A-Z])", "-", value).lower()
            )
            prefix = "#" if attribute == "id" else ""
            names |= {
                prefix + word for word in words if not word.startswith(_TOPIC_PREFIXES)
            }
        elif attribute == "hidden" or (
            attribute == "style" and _DISPLAY_NONE.search(value)
        ):
            names.add("hidden")
    return " ".join([tag, *sorted(names)])
