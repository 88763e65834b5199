"""A lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Cues: bit flags for an element's purpose, inferred from its tag, class, id or role.
STORY, CONTENT, CLUTTER, COMMENTS, HEADER, FORM, HIDDEN, LINK = (
    1 << bit for bit in range(8)
)

# Node kinds, and the block-level tags that map to each.
KINDS = range(12)
TEXT, ROOT, BOX, ARTICLE, MAIN, PARAGRAPH, TITLE, HEADING, LIST, TABLE, CELL, QUOTE = (
    KINDS
)
_BLOCK_TAGS = {
    BOX: "div section nav header footer aside form fieldset center details dialog address menu",
    ARTICLE: "article",
    MAIN: "main",
    PARAGRAPH: "p",
    TITLE: "h1",
    HEADING: "h2 h3 h4 h5 h6 hgroup summary legend",
    LIST: "ul ol dl li dt dd",
    TABLE: "table caption thead tbody tfoot tr",
    CELL: "td th",
    QUOTE: "blockquote pre figure figcaption",
}
# Tags and attribute keywords that web authors commonly use for each part of a page.
_CUE_WORDS = {
    STORY: "article post entry story prose",
    CONTENT: "main content",
    CLUTTER: (
        "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar "
        "skip footer foot contentinfo copyright legal imprint aside sidebar side rail widget "
        "complementary related recommended popular trending tags share sharing social byline meta "
        "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner "
        "notice cookie cookies consent gdpr alert dialog modal popup overlay newsletter subscribe "
        "signup login search button label"
    ),
    COMMENTS: "comment comments commentlist reply replies respond responses discussion feedback",
    HEADER: "header masthead topbar logo",
    FORM: "form",
}
_KIND_OF = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
_CUE_OF = {word: cue for cue, words in _CUE_WORDS.items() for word in words.split()}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OUTER_TAGS = frozenset(["html", "head", "body"])
_CONTROL_TAGS = frozenset(["input", "button", "select", "textarea"])
# Elements whose text is a control label or fallback content for browsers that don't support them.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist meter object progress video".split()
)
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])([^<>]*+)>?", re.IGNORECASE)
    for tag in "script style title noscript noframes template iframe svg select textarea".split()
}
_NESTING_TAGS = frozenset(["svg", "template"])
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_STATE_WORDS = frozenset(["has", "no", "with", "without"])


@dataclass
class Forest:
    """The trees of multiple pages, stored as one flat list of nodes in document order.

    The subtree of node `i` spans `i` to ``ends[i]`` (exclusive). A root is its own parent.

    Attributes:
        styles: An id shared by the elements of a page that have the same tag and class.
        linked, cued: A text node's character counts inside links and inside inline boilerplate.
        controls: The number of form controls directly inside an element.
    """

    titles: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    styles: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    cued: list[int] = field(default_factory=list)
    controls: list[int] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse a page, ignoring unmatched end tags and closing any open elements at the end."""
        _PageParser(self).read(html)

    def add_node(
        self, parent: int, kind: int, cues: int = 0, style: int = 0, text: str = ""
    ) -> int:
        """Append a node with no descendants yet and return its index."""
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.kinds.append(kind)
        self.cues.append(cues)
        self.styles.append(style)
        self.texts.append(text)
        self.linked.append(0)
        self.cued.append(0)
        self.controls.append(0)
        return len(self.parents) - 1


class _PageParser:
    """A single-page parser that tracks the open elements and the current block's text."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        root = forest.add_node(len(forest.parents), ROOT)
        forest.titles.append("")
        # Per open element: (tag, its block's node index, its block's stack index, text cues).
        self.stack: list[tuple[str, int, int, int]] = [("html", root, 0, 0)]
        self.places: dict[str, list[int]] = defaultdict(list, html=[0])
        self.styles: dict[tuple[str, str], int] = {}
        self.run: list[str] = []
        self.linked = self.cued = 0

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _OUTER_TAGS:
                continue
            if closing_slash:
                self._end_tag(tag)
                continue
            if tag in _CONTROL_TAGS:
                self.forest.controls[self.stack[-1][1]] += 1
            if tag not in _SKIPPED_TAG_PATTERNS:
                self._start_tag(tag, attributes)
            elif not _is_self_closing(attributes):
                content_end, element_end = _find_skipped_element_end(html, tag, pos)
                if tag == "title":
                    self.forest.titles[-1] = " ".join(
                        _decode_entities(html[pos:content_end]).split()
                    )
                pos = element_end
        self._text(html[pos:])
        self._close(0)

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind = _KIND_OF.get(tag)
        if tag in _VOID_TAGS or (kind is None and _is_self_closing(attributes)):
            # A single <br> becomes a space; two in a row form a blank line, which ends the block.
            if tag == "hr" or (tag == "br" and self.run[-1:] == ["\n"]):
                self._end_block()
            elif tag == "br":
                self.run.append("\n")
            return
        cues, first_class = _parse_attributes(attributes) if attributes else (0, "")
        cues |= HIDDEN if tag in _NON_TEXT_TAGS else _CUE_OF.get(tag, 0)
        if kind is None:
            if tag == "a":
                self._end_tag(tag)
            _, node, block_idx, inherited_cues = self.stack[-1]
            inherited_cues |= cues & (HIDDEN | LINK | CLUTTER | COMMENTS)
        else:
            self._end_block()
            while self.stack[block_idx := self.stack[-1][2]][0] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(block_idx)
            _, parent, _, inherited_cues = self.stack[-1]
            style = self.styles.setdefault((tag, first_class), len(self.styles) + 1)
            node = self.forest.add_node(parent, kind, cues, style)
            block_idx = len(self.stack)
            inherited_cues |= cues & HIDDEN
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, node, block_idx, inherited_cues))

    def _end_tag(self, tag: str) -> None:
        indices = self.places[tag]
        if indices and (
            tag in _KIND_OF or tag in _NON_TEXT_TAGS or indices[-1] > self.stack[-1][2]
        ):
            self._close(indices[-1])
        elif tag == "p":
            self._end_block()

    def _close(self, stack_idx: int) -> None:
        """Close the open elements at or above `stack_idx`."""
        if self.stack[-1][2] >= stack_idx:
            self._end_block()
        while len(self.stack) > stack_idx:
            tag, node, _, _ = self.stack.pop()
            self.places[tag].pop()
            self.forest.ends[node] = len(self.forest.parents)

    def _text(self, raw: str) -> None:
        cues = self.stack[-1][3]
        if cues & HIDDEN:
            return
        if raw.isspace():
            if self.run and self.run[-1] != "\n":
                self.run.append(" ")
            return
        text = _decode_entities(raw) if "&" in raw else raw
        self.run.append(text)
        self.linked += len(text) if cues & LINK else 0
        self.cued += len(text) if cues & (CLUTTER | COMMENTS) else 0

    def _end_block(self) -> None:
        if not self.run:
            return
        if text := " ".join("".join(self.run).split()):
            node = self.forest.add_node(self.stack[-1][1], TEXT, text=text)
            self.forest.linked[node] = min(self.linked, len(text))
            self.forest.cued[node] = min(self.cued, len(text))
        self.run, self.linked, self.cued = [], 0, 0


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that isn't part of an unquoted value."""
    if not attributes.endswith("/"):
        return False
    return (
        attributes.endswith(('"/', "'/"))
        or "=" not in attributes.rsplit(maxsplit=1)[-1]
    )


def _find_skipped_element_end(html: str, tag: str, start: int) -> tuple[int, int]:
    """Return the span of a skipped element's end tag, or the end of the page if it is unclosed."""
    depth = 1
    for match in _SKIPPED_TAG_PATTERNS[tag].finditer(html, start):
        closing_slash, attributes = match.groups()
        if closing_slash:
            depth -= 1
        elif tag in _NESTING_TAGS and not _is_self_closing(attributes):
            depth += 1
        if not depth:
            return match.span()
    return len(html), len(html)


def _decode_entities(raw: str) -> str:
    """Decode HTML character references, replacing overlong numeric ones with U+FFFD."""
    return unescape(re.sub(r"&#\d{32,};?", "�", raw))


def _parse_attributes(attributes: str) -> tuple[int, str]:
    """Return the cue flags and the first class name from an element's attributes."""
    cues, first_class = 0, ""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "href":
            cues |= LINK
        elif name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                first_class = first_class or (token if name == "class" else "")
                cues |= _extract_cues(token)
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            cues |= HIDDEN
    return cues, first_class


def _extract_cues(token: str) -> int:
    """Return a token's cue flags, ignoring state (``has-sidebar``) and generated (``x7ad``) names."""
    words = [word.lower() for word in _NAME_WORD.findall(token)]
    if _GENERATED_NAME.search(token) or _STATE_WORDS.intersection(words):
        return 0
    return sum({_CUE_OF.get(word, 0) for word in words})
