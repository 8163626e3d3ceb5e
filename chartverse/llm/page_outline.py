"""Parse a web page into an outline of text blocks and their enclosing elements, each with a subtree hash."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Element roles inferred from the markup: generic layout, prose, the article, probable boilerplate and
# definite boilerplate.
LAYOUT, PROSE, ARTICLE, SUSPECT, FURNITURE = range(5)

# HTML tags grouped by purpose.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TABLE_TAGS = set("caption table tbody td tfoot th thead tr".split())
_PROSE_TAGS = (
    _HEADING_TAGS
    | _TABLE_TAGS
    | set("blockquote dd dl dt figcaption li ol p pre ul".split())
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav search".split())
_LAYOUT_TAGS = set(
    "address article center details div fieldset figure form hgroup hr legend main section summary".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*_HEADING_TAGS, "p"], _HEADING_TAGS
)

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_COMMENT_WORDS = set(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class keywords that indicate article content, where a header is not the site header.
_ARTICLE_WORDS = re.compile("article|entry|post|story", re.IGNORECASE)
# Classes with these prefixes or suffixes are modifiers: they describe an element's state, not its role.
_STATE_PREFIXES = {"category", "has", "no", "tag", "with"}
_STATE_SUFFIXES = {"allowed", "closed", "disabled", "enabled", "open"}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Match a comment, tag or declaration. As in browsers, an unterminated one consumes the rest of the page, so no text
# is scanned twice. A tag's capture groups are the end-tag slash, the name, the attributes and the self-closing slash.
_VALUE = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_TAG = rf"<(/?)([A-Za-z][^\s/>]*+)((?:[^>=/]++|/(?!>)|{_VALUE})*+)(/?)>?"
_MARKUP = re.compile(rf"<!--(?:-?>|.*?--!?>|.*)|{_TAG}|<[!?/][^>]*+>?", re.DOTALL)
_ATTRIBUTE = re.compile(rf"([^\s/=]++)\s*+({_VALUE})?")
# Match the end of each raw text element, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Python rejects very long integer strings. No valid code point has eight digits, so truncating to eight is safe.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A block of text, with its link character count and the index of the element that contains it."""

    text: str
    linked: int
    owner: int


class Element(NamedTuple):
    """An element spanning blocks [`first`, `end`). `path` hashes the tags and classes from the root to the element."""

    tag: str
    parent: int
    role: int
    path: int
    first: int
    end: int
    digest: int


class Outline(NamedTuple):
    """A page's blocks and elements, both in document order. The first element is the page root."""

    blocks: list[Block]
    elements: list[Element]

    def dumps(self) -> str:
        """Serialize the outline to JSON."""
        return json.dumps(self, ensure_ascii=False, separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> "Outline":
        """Deserialize an outline written by `dumps`."""
        blocks, elements = json.loads(text)
        return cls([*map(Block._make, blocks)], [*map(Element._make, elements)])


def digest(text: str) -> int:
    """Return a 63-bit hash of `text`."""
    return xxh3_64_intdigest(text.encode()) >> 1


def _classify_element(
    tag: str, attributes: dict[str, str], in_article: bool, in_code: bool
) -> int:
    # Treat the name of a custom element, such as `site-footer`, like a class name.
    words = set(tag.split("-")) if "-" in tag else set()
    if attributes:
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if (
            hidden
            or attributes.get("role") in _BOILERPLATE_ROLES
            or _INVISIBLE.search(attributes.get("style", ""))
        ):
            return FURNITURE
        # Skip headings, whose ids usually derive from their text, and code, whose classes are for syntax highlighting.
        names = (
            ""
            if in_code or tag in _HEADING_TAGS
            else f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        for parts in (
            [word.lower() for word in _NAME_WORD.findall(name)]
            for name in names.split()
        ):
            if _STATE_PREFIXES.isdisjoint(parts[:1]) and _STATE_SUFFIXES.isdisjoint(
                parts[-1:]
            ):
                words.update(parts)
    exempt_names = {"header"} if in_article else set()
    if tag in _BOILERPLATE_TAGS and tag not in exempt_names or words & _COMMENT_WORDS:
        return FURNITURE
    if (
        tag == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    if tag == "form" or (words - exempt_names) & _BOILERPLATE_WORDS:
        return SUSPECT
    return ARTICLE if tag == "article" else PROSE if tag in _PROSE_TAGS else LAYOUT


@dataclass(slots=True)
class _OpenElement:
    """An element still being parsed, with its outline index (`number`), tag stack `depth` and accumulated content."""

    number: int
    depth: int
    tag: str
    role: int
    path: int
    first: int
    content: list[str] = field(default_factory=list)


@dataclass(slots=True)
class _OpenTag:
    """An entry on the tag stack. Its `name` is cleared if it closes while block elements inside it are still open."""

    name: str
    is_container: bool = True
    hidden: bool = False
    in_article: bool = False


class _OutlineParser:
    """A lenient HTML parser that closes elements as browsers do in common cases and ignores unmatched end tags."""

    def __init__(self):
        self.blocks, self.elements = [], [None]
        self._containers = [_OpenElement(0, 0, "", LAYOUT, 0, 0)]
        self._tags = [_OpenTag("")]
        self._depths = defaultdict(list)
        self._texts = []
        self._linked = 0
        self._last_break = None
        self._is_bookmark = False

    def read(self, html: str) -> Outline:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, (is_end_tag, name, attributes, is_self_closing) = (
                markup.end(),
                markup.groups(""),
            )
            tag = name.lower()
            if tag and not is_end_tag:
                self._start_tag(tag, attributes)
            if is_end_tag or (is_self_closing and tag not in _VOID_TAGS):
                self._end_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        while self._tags:
            self._end_innermost()
        return Outline(self.blocks, self.elements)

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._tags[-1].hidden:
            while (
                open_tag := self._containers[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(open_tag)
            self._end_block()
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {
            name.lower(): value[1:].strip().strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        has_href = attributes.pop("href", None) is not None
        if tag == "a":
            self._end_tag("a")
            self._is_bookmark = (
                "name" in attributes or "id" in attributes
            ) and not has_href
        parent = self._tags[-1]
        in_article = parent.in_article or bool(
            _ARTICLE_WORDS.search(attributes.get("class", ""))
        )
        role = _classify_element(
            tag,
            attributes,
            in_article,
            bool(self._depths["pre"] or self._depths["code"]),
        )
        is_boilerplate = role in (SUSPECT, FURNITURE)
        is_container = (
            tag in _BLOCK_TAGS or (is_boilerplate and "-" in tag)
        ) and not parent.hidden
        if is_container:
            self._end_block()
            path = digest(
                f"{self._containers[-1].path} {tag} {attributes.get('class', '')}"
            )
            self._containers.append(
                _OpenElement(
                    len(self.elements),
                    len(self._tags),
                    tag,
                    role,
                    path,
                    len(self.blocks),
                )
            )
            self.elements.append(None)
        hidden = (
            parent.hidden
            or tag in _IGNORED_TAGS
            or (is_boilerplate and not is_container)
        )
        self._depths[tag].append(len(self._tags))
        self._tags.append(
            _OpenTag(tag, is_container, hidden, in_article or role == ARTICLE)
        )

    def _end_tag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._containers[-1].tag in _HEADING_TAGS:
            tag = self._containers[-1].tag
        if self._depths[tag]:
            self._end_tag_at(self._depths[tag][-1])
        elif tag == "br":
            self._break_line()
        elif tag == "p" and not self._tags[-1].hidden:
            self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._tags[-1].hidden:
            self._texts.append(text := unescape(raw_text))
            self._linked += (
                len(text.strip()) if self._depths["a"] and not self._is_bookmark else 0
            )

    def _end_tag_at(self, depth: int) -> None:
        """Close the tag at `depth` and its descendants. Inline tags never close blocks, nor does a `div` close a table."""
        tag = self._tags[depth]
        table_depths = self._depths["table"]
        if not tag.is_container and depth < self._containers[-1].depth:
            self._depths[tag.name].pop()
            tag.name = ""
        elif not (tag.name == "div" and table_depths and depth < table_depths[-1]):
            while len(self._tags) > depth:
                self._end_innermost()

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph break."""
        if self._tags[-1].hidden:
            return
        if (
            self._last_break is not None
            and not "".join(self._texts[self._last_break :]).strip()
        ):
            self._end_block()
        self._last_break = len(self._texts)
        self._add_text(" ")

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._linked, len(text)), self._containers[-1].number)
            )
            self._containers[-1].content.append(text)
        self._texts, self._linked, self._last_break = [], 0, None

    def _end_innermost(self) -> None:
        tag = self._tags.pop()
        if tag.name:
            self._depths[tag.name].pop()
        if tag.is_container:
            self._end_block()
            closed = self._containers.pop()
            subtree_hash = digest("\n".join([closed.tag, *closed.content]))
            parent = (self._containers or [closed])[-1]
            element = Element(
                closed.tag,
                parent.number,
                closed.role,
                closed.path,
                closed.first,
                len(self.blocks),
                subtree_hash,
            )
            self.elements[closed.number] = element
            if closed.content:
                parent.content.append(f"\t{subtree_hash}")


def outline(html: str) -> Outline:
    """Parse HTML into an outline, tolerating malformed or arbitrarily nested markup.

    A subtree's hash covers its tags and its visible text, but not attributes, which vary within a template.
    """
    return _OutlineParser().read(
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff"))
    )
