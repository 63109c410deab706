"""Tokenize possibly malformed HTML into a balanced stream of block tags and text."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Element roles inferred from markup alone. SUSPECT means a class, id or role names boilerplate,
# like "cookie-bar". DOUBTFUL means it only contains a boilerplate keyword, like "share-price".
PLAIN, ARTICLE, MAIN, DOUBTFUL, SUSPECT, FURNITURE = range(6)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which start a new text block. All other elements are treated as inline.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr iframe li main menu nav noscript ol p pre section
    summary table tbody td template tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADINGS, HEADINGS),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements that never contain the article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header iframe label menu nav noscript object select
    svg template video""".split()
)
# Keywords in a class, id or role that usually indicate boilerplate.
_BOILERPLATE_HINT_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social
    sponsor sponsored subscribe""".split()
)
# Generic words that only describe a part of a boilerplate component or its position.
_LAYOUT_WORDS = frozenset(
    """area article articles author bar block body bottom box btn button buttons col column
    container content entry form global icon icons inline inner item items leaderboard left link
    links list main meta outer page panel post posts primary reader right secondary section signup
    site slot stories text thread tools top unit user widget wrap wrapper""".split()
)
# Words that mark a class as a modifier rather than a component name, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


class StartTag(NamedTuple):
    """A block element's start tag, with its label (tag name plus first class or id) and role."""

    label: str
    role: int


class TextBlock(NamedTuple):
    """A block of text and the number of its characters that are link text."""

    content: str
    linked: int


def tokenize(page: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield the page's tokens, where None closes the innermost open element.

    Scripts, styles, comments and inline boilerplate are skipped. Missing end tags are inserted and
    unmatched ones are ignored. A custom element is block-level only if it contains a block element.
    """
    parts = _TAG.split(page.removeprefix("\N{BOM}"))
    end_markers, tags, attributes, texts = (parts[i::5] for i in range(2, 6))
    tags = [(name or "").lower() for name in tags]
    custom_blocks = (
        _find_custom_blocks(end_markers, tags) if "-" in "".join(tags) else ()
    )
    buffer, stack = _TextBuffer(), _OpenElementStack()
    buffer.add(parts[0])
    for i, tag in enumerate(tags):
        if tag in _BLOCK_TAGS or i in custom_blocks:
            yield from buffer.finish()
            yield from (
                stack.end(tag) if end_markers[i] else stack.start(tag, attributes[i])
            )
        elif end_markers[i]:
            buffer.leave(tag)
        elif tag:
            buffer.enter(tag, "" if stack.counts["pre"] else attributes[i])
        if texts[i]:
            buffer.add(texts[i])
    yield from buffer.finish()
    yield from [None] * len(stack.tags)


def _find_custom_blocks(end_markers: Sequence[str], tags: Sequence[str]) -> set[int]:
    """Return the start and end tag indices of custom elements that contain a block element."""
    indices = set()
    starts = defaultdict(list)
    last_block = -1
    for i, tag in enumerate(tags):
        if tag in _BLOCK_TAGS:
            last_block = i
        elif "-" in tag and not end_markers[i]:
            starts[tag].append(i)
        elif starts.get(tag) and (start := starts[tag].pop()) < last_block:
            indices |= {start, i}
    return indices


class _OpenElementStack:
    """Stack of currently open block elements, outermost first."""

    def __init__(self):
        self.tags, self.counts = [], defaultdict(int)

    def start(self, tag: str, attributes: str) -> Iterator[StartTag | None]:
        while self.tags and (
            self.tags[-1] == "p" or self.tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            yield from self.end(self.tags[-1])
        if tag in _VOID_TAGS:
            return
        element = _classify_tag(tag, attributes)
        if tag == "header" and (self.counts["article"] or self.counts["main"]):
            element = StartTag(tag, PLAIN)
        elif element.role == DOUBTFUL and self.counts["article"]:
            element = element._replace(role=PLAIN)
        self.tags.append(tag)
        self.counts[tag] += 1
        yield element

    def end(self, tag: str) -> Iterator[None]:
        remaining = max(self.counts[tag] - 1, 0)
        while self.counts[tag] > remaining:
            self.counts[self.tags.pop()] -= 1
            yield None


def _classify_tag(tag: str, attributes: str) -> StartTag:
    role = (
        FURNITURE if tag in _BOILERPLATE_TAGS else SUSPECT if tag == "form" else PLAIN
    )
    role = {"article": ARTICLE, "main": MAIN}.get(tag, role)
    if not attributes:
        return StartTag(tag, role)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are slugs of the heading text, as in "social-history".
    element_id = "" if tag in HEADINGS else values.get("id", "")
    names = f"{values.get('class', '')} {element_id} {values.get('role', '')}".split()
    word_lists = [[word.lower() for word in _WORD.findall(name)] for name in names]
    unqualified = (set(words) for words in word_lists if _QUALIFIERS.isdisjoint(words))
    hint_contexts = [
        words - _BOILERPLATE_HINT_WORDS
        for words in unqualified
        if words & _BOILERPLATE_HINT_WORDS
    ]
    if (
        role == FURNITURE
        or "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
    ):
        role = FURNITURE
    elif role == MAIN or values.get("role") == "main":
        role = MAIN
    elif any(context_words <= _LAYOUT_WORDS for context_words in hint_contexts):
        role = SUSPECT
    elif hint_contexts and role == PLAIN:
        role = DOUBTFUL
    return StartTag(".".join([tag, *word_lists[0]]) if word_lists else tag, role)


class _TextBuffer:
    """Buffer for the text seen since the last block tag."""

    def __init__(self):
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._muted = []

    def add(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = html.unescape(_LONG_NUMBER.sub(r"&#\1", text))
        self._parts.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def enter(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add(" ")
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            should_skip = (
                tag == self._muted[0]
                if self._muted
                else _is_boilerplate(tag, attributes)
            )
            if should_skip and not attributes.endswith("/"):
                self._muted.append(tag)

    def leave(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._muted[-1:]:
            self._muted.pop()

    def finish(self) -> Iterator[TextBlock]:
        if content := " ".join("".join(self._parts).split()):
            yield TextBlock(content, min(self._linked, len(content)))
            # Reset so that an unclosed link doesn't make the rest of the page look like a menu.
            self._in_link = False
        self._parts, self._linked, self._muted = [], 0, []


def _is_boilerplate(tag: str, attributes: str) -> bool:
    return _classify_tag(tag, attributes).role >= SUSPECT
