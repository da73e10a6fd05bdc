"""Split an HTML page into text blocks and hash the element subtrees that contain them.

Real pages are rarely well formed, so unclosed and stray tags are repaired much as a browser would.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

import xxhash

# Block-level elements start a new text block; void elements have no content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_CELL_TAGS = {"td", "th"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _CELL_TAGS | {"tr"},
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Classes with these prefixes describe the layout or topic of an element, not its purpose.
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>[^<]+|<(?![a-z/!?]))
    | <!--.*?(?:-->|\Z)
    | <(?P<unseen>script|style|title|textarea|noscript|iframe)[\s/>].*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Region(IntEnum):
    """A page region, ordered by how explicitly the markup identifies it as main content."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A paragraph, heading, list item or similar text block. `link_share` is its link density."""

    text: str
    region: Region
    is_title: bool
    is_furniture: bool
    link_share: float


class Subtree(NamedTuple):
    """The content hash, tag path hash and block indices of an element that contains text."""

    digest: int
    path: int
    places: range


class Outline(NamedTuple):
    """A page's text blocks in document order, and its subtrees."""

    blocks: list[Block]
    subtrees: list[Subtree]


def outline(page: str) -> Outline:
    """Parse a page into text blocks and subtrees in a single pass.

    A subtree's hash covers its tags, text and ancestor tags, but not attributes. A menu therefore
    hashes the same whichever entry is active, while the same text under another tag path does not.
    """
    builder = _OutlineBuilder()
    for text, _, end_slash, tag, attributes in _TOKEN.findall(page):
        if text:
            builder.add_text(text)
        elif end_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.close(_ROOT)
    return Outline(builder.blocks, builder.subtrees)


_ROOT = "#document"


@dataclass
class _Element:
    tag: str
    is_block: bool = True
    path_hash: int = 0
    first_block: int = 0
    region: Region = Region.PAGE
    is_furniture: bool = False
    is_header: bool = False
    child_hashes: list[bytes] = field(default_factory=list)


def _classify_element(element: _Element, attributes: str) -> None:
    """Update an element's inherited region and flags based on its tag and attributes."""
    tag, role, keywords = element.tag, "", set()
    if attributes and tag not in ("html", "body"):
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        labels = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
        semantic_labels = " ".join(
            label for label in labels if not label.startswith(_DESCRIPTIVE_PREFIXES)
        )
        role = attrs.get("role")
        keywords = set(re.findall("[a-z]+", semantic_labels))
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            element.is_furniture = True
    if tag == "main" or role == "main":
        element.region, element.is_furniture = max(element.region, Region.MAIN), False
    elif (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_KEYWORDS
    ):
        element.is_furniture = True
    elif tag == "article" or role == "article":
        element.region = Region.ARTICLE
    elif tag == "header" or "header" in keywords:
        element.is_header = True


class _OutlineBuilder:
    """Parser state: the stack of open elements and the completed blocks and subtrees."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element(_ROOT)]
        self._open_blocks = self._open.copy()
        self._open_tags = Counter([_ROOT])
        self._text: list[str] = []
        self._linked_chars = 0

    def add_text(self, text: str) -> None:
        # Skip inline boilerplate, such as a button, without ending the block.
        if self._open[-1].is_furniture == self._open_blocks[-1].is_furniture:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._text.append(text)
            self._linked_chars += len(text.strip()) if self._open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.close(open_tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._open[-1]
        element = _Element(
            tag,
            is_block,
            (
                xxhash.xxh3_64_intdigest(tag, parent.path_hash)
                if is_block
                else parent.path_hash
            ),
            len(self.blocks),
            parent.region,
            parent.is_furniture,
            parent.is_header,
        )
        _classify_element(element, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost `tag` element and its descendants. Inline tags don't close blocks."""
        closes_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or tag == _ROOT
        while self._open_tags[tag] and (closes_blocks or not self._open[-1].is_block):
            if self._open[-1].is_block:
                self._end_subtree()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            parent = self._open_blocks[-1]
            # Keep headings in an article's header; the page header only contains the site name.
            is_heading = parent.tag in _HEADINGS and parent.region > Region.PAGE
            is_boilerplate = parent.is_furniture or (
                parent.is_header and not is_heading
            )
            link_density = self._linked_chars / len(text)
            self.blocks.append(
                Block(
                    text,
                    parent.region,
                    parent.tag == "h1",
                    is_boilerplate,
                    link_density,
                )
            )
            parent.child_hashes.append(xxhash.xxh3_64_digest(text))
        self._text, self._linked_chars = [], 0

    def _end_subtree(self) -> None:
        self._end_block()
        element = self._open_blocks.pop()
        if element.child_hashes and self._open_blocks:
            digest = xxhash.xxh3_64_digest(
                b"".join(element.child_hashes), element.path_hash
            )
            self._open_blocks[-1].child_hashes.append(digest)
            block_range = range(element.first_block, len(self.blocks))
            digest_int = int.from_bytes(digest, signed=True)
            self.subtrees.append(
                Subtree(digest_int, element.path_hash >> 1, block_range)
            )
