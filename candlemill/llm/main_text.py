"""Main content extraction: select the wrapper slots that contain a page's article."""

from collections.abc import Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

from candlemill.llm.markup import ARTICLE, DOUBTFUL, FURNITURE, HEADINGS, MAIN
from candlemill.llm.trees import fold_postorder, traverse_preorder
from candlemill.llm.wrappers import GROUP, TEXT, Node, generalise, parse_page

# Tags that make up article content, as opposed to layout containers.
_PROSE = HEADINGS | {TEXT, "blockquote", "dl", "figure", "ol", "p", "pre", "ul"}
# Captions are kept with the adjacent content, even if they are identical across pages.
_CAPTIONS = HEADINGS | {"caption", "dt", "th", "thead"}
# List items and table cells, which can repeat across pages without being boilerplate notices.
_ENTRIES = frozenset(("dd", "li", "td"))
_DOMINANT_SHARE = 0.6
_ARTICLE_SHARE = 0.25

# Bit flags for a region's contents: text from this page, a non-template title, an explicit article
# or main element, and a title inside an excluded element.
_BLOCKS, _TITLE, _ARTICLE, _MAIN, _LOST_TITLE = (1 << bit for bit in range(5))
_DECLARED = {ARTICLE: _ARTICLE, MAIN: _MAIN}


class _Region(NamedTuple):
    """A node, its mean length of non-template, non-link text, and its non-boilerplate children."""

    node: Node
    tag: str
    weight: float
    parts: Sequence["_Region"]
    holds: int
    is_prose: bool

    def is_on_page(self) -> bool:
        return not self.node.optional or bool(self.holds & _BLOCKS)

    def has_title(self) -> bool:
        return bool(self.holds & _TITLE)


def extract_article_text(page: str, wrapper: Node | None) -> str:
    """Return the article's text blocks joined by blank lines.

    Elements missing from the wrapper are classified from this page alone.
    """
    page_tree, blocks = parse_page(page)
    aligned = generalise(wrapper, page_tree) if wrapper else page_tree
    root = fold_postorder(aligned, _drop_boilerplate, partial(_build_region, None))
    if root.holds & _LOST_TITLE:
        root = fold_postorder(aligned, _drop_boilerplate, partial(_build_region, root))
    candidates = sorted(_content(_find_article(root), blocks))
    all_texts = [blocks[index] for index, _ in candidates]
    page_specific = [blocks[index] for index, is_notice in candidates if not is_notice]
    # If most of the text also appears on other pages, this is a reprint, so keep the shared text.
    is_reprint = 2 * len(page_specific) < len(all_texts) and 2 * _total_length(
        page_specific
    ) < _total_length(all_texts)
    return "\n\n".join(all_texts if is_reprint else page_specific)


def _total_length(texts: Sequence[str]) -> int:
    return sum(map(len, texts))


def _drop_boilerplate(node: Node) -> list[Node]:
    return [child for child in node.children if child.role != FURNITURE]


def _build_region(rest: _Region | None, node: Node, parts: list[_Region]) -> _Region:
    """Build the region for ``node`` from its child regions.

    ``rest`` is the page without suspected boilerplate, or None on the first pass.
    """
    if slot := node.slot:
        is_content = (
            not slot.is_template() and slot.linked < _DOMINANT_SHARE * slot.characters
        )
        weight = is_content * (slot.characters - slot.linked) / slot.uses
        return _Region(node, TEXT, weight, (), _BLOCKS if slot.blocks else 0, True)
    tag = node.label.partition(".")[0]
    children = []
    weight = 0
    flags = _DECLARED.get(node.role, 0)
    # Non-template prose among the siblings outweighs a single boilerplate keyword in a name.
    has_prose = any(
        part.is_prose and part.weight and part.node.role < DOUBTFUL for part in parts
    )
    for part in parts:
        role = part.node.role
        if (
            role < DOUBTFUL
            or (role == DOUBTFUL and has_prose)
            or _wraps_article(part, rest)
        ):
            children.append(part)
            weight = weight + part.weight
            flags = flags | part.holds
        elif part.holds & (_TITLE | _LOST_TITLE):
            flags |= _LOST_TITLE
    flags |= _TITLE if tag == "h1" and weight else 0
    is_prose = (
        any(part.is_prose for part in children) if tag == GROUP else tag in _PROSE
    )
    return _Region(node, tag, weight, children, flags, is_prose)


def _wraps_article(region: _Region, rest: _Region | None) -> bool:
    """Return whether a form or misleadingly named element actually contains the article."""
    if region.holds & _MAIN:
        return True
    if not (rest and region.has_title()):
        return False
    return region.weight >= rest.weight or bool(
        region.holds & _ARTICLE and not rest.has_title()
    )


def _find_article(region: _Region) -> _Region:
    """Return the explicit article, or else the innermost container of most non-template text."""
    for role in (MAIN, ARTICLE):
        subtree = (
            traverse_preorder(region, attrgetter("parts"))
            if region.holds & _DECLARED[role]
            else ()
        )
        declared = [
            part for part in subtree if part.node.role == role and part.is_on_page()
        ]
        min_weight = _ARTICLE_SHARE * region.weight
        candidates = (
            part for part in declared if part.has_title() or part.weight >= min_weight
        )
        region = max(
            candidates, key=lambda part: (part.has_title(), part.weight), default=region
        )

    while region.node.role != ARTICLE:
        parts = [part for part in region.parts if part.weight and part.is_on_page()]
        if not parts or any(part.is_prose for part in parts):
            break
        *siblings, largest = sorted(parts, key=lambda part: part.weight)
        drops_title = any(map(_Region.has_title, siblings)) and not largest.has_title()
        if drops_title or largest.weight < _DOMINANT_SHARE * sum(
            part.weight for part in parts
        ):
            break
        region = largest
    return region


def _content(article: _Region, blocks: Sequence[str]) -> Iterator[tuple[int, bool]]:
    """Yield ``(index, is_notice)`` for each article block, skipping template text and menus."""
    stack = [(article, "", False)]
    while stack:
        region, parent_tag, is_caption = stack.pop()
        is_caption = is_caption or region.tag in _CAPTIONS
        if not (region.weight or is_caption or region.tag in ("header", GROUP)):
            continue
        stack += ((part, region.tag, is_caption) for part in region.parts)
        if slot := region.node.slot:
            is_removable = not is_caption and parent_tag not in _ENTRIES
            yield from (
                (i, is_removable and slot.is_notice(blocks[i])) for i in slot.blocks
            )
