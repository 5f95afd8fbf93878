"""Parse a web page into a tree of block elements that can be merged across a site's pages.

A node id is a hash of the site and the node's path of tags and classes, so the same template
element has the same id on every page. Prose siblings with the same label, such as paragraphs, share
one node, while layout elements are distinguished by position. Text directly inside an element gets
its own node.

The parser tolerates malformed HTML: missing end tags are implied and unmatched ones are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Node roles, inferred from the markup.
LAYOUT, PROSE, HEADING, TITLE, MAIN, ARTICLE, TEXT = range(7)
# How strongly the markup indicates boilerplate (e.g. menus or ads), from weakest to strongest.
UNMARKED, HINTED, NAMED, FURNITURE = range(4)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu search".split())
_LAYOUT_TAGS = frozenset(
    """div section article main center address details summary fieldset hgroup
    table caption thead tbody tfoot tr td th""".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *_HEADINGS], _HEADINGS),
}
# Elements that contain code, metadata, form controls or fallback content.
_IGNORED_TAGS = "script|style|title|textarea|noscript|template|select|button|svg|iframe|object|canvas"
# Words in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Words that don't change the meaning of a boilerplate name. Other words can: 'related-posts' is
# boilerplate, but 'related-work' may be content.
_NEUTRAL_WORDS = frozenset(
    """area articles bar block body bottom box buttons container entry global inner item left link
    links list main page post posts primary right section site slot stories text top unit wrap
    wrapper""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<silent>{_IGNORED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=silent)\s*>|\Z)
            | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
            | [!?][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A page tree node. `styles` holds the child labels of each element mapped to this node."""

    id: int
    parent: int
    role: int
    mark: int = UNMARKED
    styles: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """A text block, with its node index and the number of characters inside links."""

    node: int
    text: str
    link_chars: int


@dataclass(slots=True)
class _Element:
    tag: str
    node: int
    is_hidden: bool = False
    holds_content_mark: bool = False
    children: list[str] = field(default_factory=list)
    layout_children: Counter | None = None


class Page:
    """A parsed page: `nodes` with parents before children, and text `blocks` in document order."""

    def __init__(self, html: str, site: str):
        self.nodes = [Node(xxh64_intdigest(site.encode()) >> 1, -1, LAYOUT)]
        self.blocks: list[Block] = []
        self._numbers: dict[tuple[int, str], int] = {}
        self._open = [_Element("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._is_in_text = False

        self._read(html)
        self._end_block()
        while self._open:
            self._close_innermost()

    def _read(self, html: str) -> None:
        position, in_link, hidden_depth = 0, False, 0
        for match in _MARKUP.finditer(html):
            if match.start() > position and not hidden_depth:
                self._pieces.append(
                    fragment := _unescape_html(html[position : match.start()])
                )
                self._link_chars += len(fragment) * in_link
                self._is_in_text = self._is_in_text or not fragment.isspace()
            position = match.end()
            _, end_slash, tag, attributes = match.groups()
            if tag is None:
                continue
            if (
                (tag := tag.lower()) in _BLOCK_TAGS
                or "-" in tag
                and self._is_block(tag, end_slash)
            ):
                hidden_depth = 0
                if not end_slash:
                    self._start(tag, attributes)
                elif self._open_tags[tag]:
                    in_link = False
                    self._end(tag)
            elif tag == "a":
                in_link = not end_slash and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            elif tag == "span" and (hidden_depth or _describe(attributes)[2]):
                hidden_depth = max(hidden_depth + (-1 if end_slash else 1), 0)
        if not hidden_depth:
            self._pieces.append(_unescape_html(html[position:]))

    def _is_block(self, custom_tag: str, end_slash: str) -> bool:
        """Return whether a custom element is a block. Inside prose it is treated as inline."""
        if end_slash:
            return self._open_tags[custom_tag] > 0
        return not (self._is_in_text or self._open[-1].tag in _PROSE_TAGS)

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        parent = self._open[-1]
        name, word_sets, is_hidden = _describe(attributes)
        parent.children.append(label := f"{tag}.{name}")

        mark = FURNITURE if is_hidden else self._mark(tag, word_sets)
        label += "!" * mark
        if tag in _HEADINGS:
            role = TITLE if tag == "h1" else HEADING
        elif tag in _PROSE_TAGS:
            role = LAYOUT if name else PROSE
        else:
            role = {"article": ARTICLE, "main": MAIN}.get(tag, LAYOUT)
            parent.layout_children = parent.layout_children or Counter()
            parent.layout_children[label] += 1
            label = f"{label}#{parent.layout_children[label]}"

        node_index = self._node(parent.node, label, role, mark)
        self._open.append(
            _Element(tag, node_index, is_hidden, role in (TITLE, MAIN, ARTICLE))
        )
        self._open_tags[tag] += 1

    def _mark(self, tag: str, word_sets: list[set[str]]) -> int:
        # A header inside an article holds the title, and a nested article is a user comment.
        allowed = (
            {"header"}
            if self._open_tags["article"] or self._open_tags["main"]
            else set()
        )
        if tag in _BOILERPLATE_TAGS and tag not in allowed:
            return FURNITURE
        if tag == "article" and self._open_tags[tag]:
            return NAMED
        matches = [
            words for words in word_sets if (words & _BOILERPLATE_WORDS) - allowed
        ]
        if any(words - _BOILERPLATE_WORDS <= _NEUTRAL_WORDS for words in matches):
            return NAMED
        return HINTED if matches else UNMARKED

    def _end(self, tag: str) -> None:
        self._end_block()
        while self._close_innermost() != tag:
            pass

    def _close_innermost(self) -> str:
        element = self._open.pop()
        node = self.nodes[element.node]
        node.styles.append(" ".join(element.children))
        self._open_tags[element.tag] -= 1
        if element.holds_content_mark and self._open:
            self._open[-1].holds_content_mark = True
            # Don't trust a boilerplate tag that wraps the main content, such as a page-wide form
            # or an unclosed menu.
            if not element.is_hidden:
                node.mark = min(node.mark, NAMED)
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            node_index = self._node(self._open[-1].node, "", TEXT)
            self.blocks.append(
                Block(node_index, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._is_in_text = [], 0, False

    def _node(self, parent: int, label: str, role: int, mark: int = UNMARKED) -> int:
        node_index = self._numbers.setdefault((parent, label), len(self.nodes))
        if node_index == len(self.nodes):
            node_id = xxh64_intdigest(label.encode(), self.nodes[parent].id) >> 1
            self.nodes.append(Node(node_id, parent, role, mark))
        return node_index


def _describe(attributes: str) -> tuple[str, list[set[str]], bool]:
    """Parse an element's attributes into (primary name, word set per name, is hidden).

    Names come from `class`, `id` and `role`. The primary name is the first, with digits removed.
    """
    if not attributes:
        return "", [], False
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    primary_name = "-".join(_WORD.findall("".join(names.split()[:1])))
    word_sets = [set(map(str.lower, _WORD.findall(name))) for name in names.split()]
    return primary_name, word_sets, is_hidden


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric character references with thousands of digits are invalid and fail int parsing.
        return unescape(re.sub(r"&#\d{20,};?", "\N{REPLACEMENT CHARACTER}", text))
