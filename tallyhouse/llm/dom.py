"""A lenient HTML parser that builds flattened trees of block elements and text blocks.

Inline markup is merged into its enclosing block. Content that is not visible text is dropped:
scripts, styles, embedded objects, form controls, hidden elements and comments. The parser is
non-recursive and accepts any input.
"""

import re
from collections import Counter
from enum import IntFlag, auto
from functools import lru_cache
from html import unescape


class Hint(IntFlag):
    """The likely role of an element, inferred from its tag or from keywords in its attributes."""

    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    TITLE = auto()
    HEADER = auto()
    FORM = auto()
    MENU = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    ADVERT = auto()
    NOTICE = auto()
    COMMENTS = auto()
    SHARING = auto()


TAG_HINTS = {
    "article": Hint.ARTICLE,
    "main": Hint.MAIN,
    "h1": Hint.TITLE,
    "header": Hint.HEADER,
    "form": Hint.FORM,
    "nav": Hint.MENU,
    "menu": Hint.MENU,
    "footer": Hint.FOOTER,
    "aside": Hint.SIDEBAR,
    "dialog": Hint.NOTICE,
}
# Keywords commonly used in the class, id, role, itemprop and aria-label attributes.
HINT_WORDS = {
    Hint.ARTICLE: "article post entry story prose",
    Hint.MAIN: "main primary",
    Hint.CONTENT: "content body text",
    Hint.TITLE: "title headline",
    Hint.HEADER: "header masthead topbar branding logo hdr",
    Hint.FORM: "form search login signup subscribe newsletter",
    Hint.MENU: "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager",
    Hint.FOOTER: "footer foot copyright contentinfo colophon legal ftr",
    Hint.SIDEBAR: (
        "sidebar side aside widget rail complementary related recommended popular trending"
    ),
    Hint.ADVERT: (
        "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner"
    ),
    Hint.NOTICE: "cookie cookies consent gdpr notice alert modal popup dialog overlay disclaimer",
    Hint.COMMENTS: "comments comment replies reply discussion responses respond",
    Hint.SHARING: "share sharing social tags follow",
}

# HTML block elements grouped by kind. Kind 0 is a text block.
TAG_KINDS = (
    "",
    "p address",
    "h1",
    "h2 h3 h4 h5 h6 hgroup",
    "ul ol dl menu",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "blockquote pre figure figcaption details summary",
    "article main",
    "nav aside footer dialog",
    "header",
    "form fieldset legend",
    "div section center",
)
_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAG_KINDS) for tag in tags.split()
}
_WORD_HINTS = {
    word: hint.value for hint, words in HINT_WORDS.items() for word in words.split()
}
_BOILERPLATE_HINTS = sum(hint.value for hint in Hint if hint >= Hint.MENU)

# HTML elements that have no end tag, contain no body text, or are implicitly opened or closed.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas datalist label object option select svg template video".split()
)
_IMPLIED_TAGS = {"html", "head", "body"}
_AUTO_CLOSED_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLIED_END_TAGS = dict.fromkeys(_AUTO_CLOSED_TAGS, _AUTO_CLOSED_TAGS) | {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Formatting-only elements. They are often misnested across a block, and must not close it.
_FORMATTING_TAGS = set("b big code em font i nobr s small strike strong tt u".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}
            (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
        | (/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HINT_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"class|id|role|itemprop|aria-label|style", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_IN_LINK, _IN_CLUTTER, _UNSEEN = 1, 2, 4


@lru_cache(maxsize=1 << 12)
def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the hint flags in an element's attributes and whether the element is hidden."""
    hints, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            for word in _NAME_WORD_PATTERN.findall(value):
                hints |= _WORD_HINTS.get(word.lower(), 0)
        is_hidden |= name == "hidden" or (
            name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return hints, is_hidden


class Forest:
    """The DOM nodes of multiple pages in document order. Each page's root is its own parent.

    Each row of ``nodes`` holds a node's parent, depth, kind and hints, followed by the total, link
    and inline boilerplate character counts for text blocks. ``texts`` maps node index to text.
    """

    def __init__(self):
        self.nodes: list[tuple[int, int, int, int, int, int, int]] = []
        self.texts: dict[int, str] = {}

    def add_page(self, html: str) -> None:
        builder = _PageBuilder(self)
        tokens = iter(_MARKUP_PATTERN.split(html.removeprefix("\ufeff")))
        builder.add_text(next(tokens))
        for _, closing_slash, tag, attributes, text in zip(*[tokens] * 5):
            if closing_slash:
                builder.close(tag.lower())
            elif tag:
                builder.open(tag.lower(), attributes)
            if text:
                builder.add_text(text)
        builder.end_block()


class _PageBuilder:
    def __init__(self, forest: Forest):
        self._nodes = forest.nodes
        self._texts = forest.texts
        # Track the innermost block element as (node, tag, depth), and the current text state flags.
        self._block = (len(self._nodes), "", 0)
        self._state = 0
        self._nodes.append((len(self._nodes), 0, _KIND_BY_TAG["div"], 0, 0, 0, 0))
        self._stack, self._n_open = [], Counter()
        self._pieces = []
        self._in_links = 0
        self._in_clutter = 0
        self._follows_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag == "hr" or (tag == "br" and self._follows_break):
                self.end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._follows_break = True
            return
        has_relevant_attrs = attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(
            attributes
        )
        hints, is_hidden = (
            _parse_attributes(attributes) if has_relevant_attrs else (0, False)
        )
        if tag in _FORMATTING_TAGS and not (
            is_hidden or hints & _BOILERPLATE_HINTS or self._n_open.get(tag)
        ):
            return
        kind = _KIND_BY_TAG.get(tag)
        if kind:
            while self._block[1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.close(self._block[1])
        elif attributes.endswith("/") and tag != "a":
            return
        self._stack.append((tag, self._block, self._state))
        self._n_open[tag] += 1
        if is_hidden or tag in _SKIPPED_TAGS:
            self._state |= _UNSEEN
        if kind:
            self.end_block()
            parent, _, depth = self._block
            self._block = len(self._nodes), tag, depth + 1
            hints |= int(TAG_HINTS.get(tag, 0))
            self._nodes.append((parent, depth + 1, kind, hints, 0, 0, 0))
        elif tag == "a" and "href" in attributes.lower():
            self._state |= _IN_LINK
        elif hints & _BOILERPLATE_HINTS:
            self._state |= _IN_CLUTTER

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._n_open.get(tag):
            closed_tag, outer_block, self._state = self._stack.pop()
            self._n_open[closed_tag] -= 1
            if outer_block is not self._block:
                self.end_block()
                self._block = outer_block
        if closed_tag is None and tag == "p":
            self.end_block()

    def add_text(self, text: str) -> None:
        if self._state & _UNSEEN:
            return
        self._pieces.append(text := unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)))
        self._follows_break = self._follows_break and text.isspace()
        if self._state & _IN_LINK:
            self._in_links += len(text.strip())
        if self._state & _IN_CLUTTER:
            self._in_clutter += len(text.strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            parent, _, depth = self._block
            self._texts[len(self._nodes)] = text
            char_counts = len(text), self._in_links, self._in_clutter
            self._nodes.append((parent, depth + 1, 0, 0, *char_counts))
        self._pieces, self._in_links, self._in_clutter = [], 0, 0
