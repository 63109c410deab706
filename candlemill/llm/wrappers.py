"""Wrapper induction with union-free regular expressions over tags and text (Crescenzi et al., 2001).

A parsed page is a wrapper that matches only itself. Aligning two wrappers gives one that matches
both: differing texts become a slot, adjacent duplicates become a repeated group, and any other
unmatched nodes become optional. Each slot stores a fixed-size sketch of its texts.
There is no limit on page depth or on the length of runs and groups.
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, count
from operator import attrgetter
from typing import Any, NamedTuple

from candlemill.llm.alignment import align_symbols, find_tandem_repeat_lengths
from candlemill.llm.markup import (
    HEADINGS,
    PLAIN,
    SUSPECT,
    StartTag,
    TextBlock,
    tokenize,
)
from candlemill.llm.trees import fold_postorder, traverse_preorder

TEXT, GROUP = "#text", "#group"
# A text occurrence is encoded as the page hash followed by this many bits of text hash.
TEXT_BITS = 32

_MAX_SAMPLE_HASHES = 24
# Unnamed containers with the same shape may be unrelated (e.g. menu, article and footer), so a run
# of them counts as a repeat only once its length varies between pages.
_GENERIC_CONTAINER_TAGS = frozenset(("div", "section", "table", "td", "tr"))

_children = attrgetter("children")
_shape = attrgetter("shape")
_name = attrgetter("label", "role")


class Slot(NamedTuple):
    """Bottom-k hash sketches of a slot's distinct texts and pages, and totals over its ``uses``.

    The hashes guide alignment. ``n_texts`` and ``n_pages`` are the full counts across all of the
    host's slots with this ``key``, and ``notices`` holds the hashes of texts found there on most of
    those pages; all are empty until counted. ``blocks`` indexes its texts on the current page.
    """

    texts: Sequence[int]
    pages: Sequence[int]
    uses: int
    characters: int
    linked: int
    key: int | None = None
    n_texts: int = 0
    n_pages: int = 0
    notices: Sequence[int] = ()
    blocks: Sequence[int] = ()

    def is_template(self) -> bool:
        """Return whether the slot has at least three times as many distinct pages as texts."""
        return 3 * max(self.n_texts, len(self.texts)) <= max(
            self.n_pages, len(self.pages)
        )

    def is_notice(self, text: str) -> bool:
        """Return whether ``text`` is recurring boilerplate among the slot's variable texts."""
        return bool(self.notices) and _hash(text) in self.notices


class Node(NamedTuple):
    """An element, group or text. Nodes of equal ``shape`` differ only in slots and quantifiers."""

    label: str
    role: int
    shape: int
    children: Sequence["Node"]
    slot: Slot | None
    optional: bool
    repeated: bool
    first_slot: Slot | None

    def size(self) -> int:
        """Return the number of nodes in this subtree."""
        return sum(1 for _ in traverse_preorder(self, _children))

    def slots(self) -> Iterator[Slot]:
        """Iterate over the slots in document order."""
        return (node.slot for node in traverse_preorder(self, _children) if node.slot)

    def with_slots(self, transform: Callable[[Slot], Slot]) -> "Node":
        """Return a copy with ``transform`` applied to each slot in document order."""

        def rebuild(node: Node, children: list[Node]) -> Node:
            slot = node.slot and transform(node.slot)
            return _copy_node(node, children, slot, node.optional, node.repeated)

        return fold_postorder(self, _children, rebuild)

    def expression(self) -> str:
        """Render the wrapper, with ``#text`` for variable text and ``#fixed`` for constant text."""

        def render(node: Node, children: list[str]) -> str:
            body = "".join(children)
            if node.slot:
                body = TEXT if len(node.slot.texts) > 1 else "#fixed"
            elif node.label != GROUP:
                body = f"<{node.label}>{body}</>"
            quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            return f"({body}){quantifier}" if quantifier else body

        return fold_postorder(self, _children, render)


def parse_page(html: str) -> tuple[Node, list[str]]:
    """Parse a page into its wrapper and its text blocks in document order."""
    tokens = list(tokenize(html))
    page_hashes = [_fingerprint_page(tokens)]
    blocks = []
    stack = [(StartTag(GROUP, PLAIN), [])]
    for token in tokens:
        if token is None:
            element, children = stack.pop()
            if children or "." in element.label or element.role != PLAIN:
                stack[-1][1].append(_make_node(*element, _collapse_repeats(children)))
        elif isinstance(token, TextBlock):
            text = token.content
            slot = Slot(
                [_hash(text)],
                page_hashes,
                1,
                len(text),
                token.linked,
                blocks=[len(blocks)],
            )
            stack[-1][1].append(Node(TEXT, PLAIN, 0, (), slot, False, False, slot))
            blocks.append(text)
        else:
            stack.append((token, []))
    return _make_node(GROUP, PLAIN, _collapse_repeats(stack[0][1])), blocks


def get_slot_text_hashes(page: Node, blocks: Sequence[str]) -> list[set[int]]:
    """Return each slot's packed (page, text) hashes, given the output of ``parse_page``."""
    return [
        {slot.pages[0] << TEXT_BITS | _hash(blocks[index]) for index in slot.blocks}
        for slot in page.slots()
    ]


def generalise(left: Node, right: Node) -> Node:
    """Merge two wrappers with the same label into one that matches anything either matches."""
    return fold_postorder((left, right), _align_children, _merged)


def merge_nodes(
    nodes: Sequence[Node], agg_uses: Callable[[Iterable[int]], int] = sum
) -> Node:
    """Merge nodes of the same shape; the order doesn't matter."""

    def zip_children(matches: Sequence[Node]) -> Sequence[Sequence[Node]]:
        return matches[0].children and list(zip(*map(_children, matches), strict=True))

    def merge(matches: Sequence[Node], children: list[Node]) -> Node:
        *_, slots, optional, repeated, _ = zip(*matches, strict=True)
        slot = slots[0] and _merge_slots(slots, agg_uses)
        return _copy_node(matches[0], children, slot, any(optional), any(repeated))

    return fold_postorder(nodes, zip_children, merge)


def align_slot_keys(target: Node, wrapper: Node) -> list[int | None]:
    """Return the key of the aligned ``wrapper`` slot, if any, for each slot of ``target``."""
    if target.shape == wrapper.shape:
        return [slot.key for slot in wrapper.slots()]
    indices = count()
    merged = generalise(
        wrapper, target.with_slots(lambda slot: slot._replace(blocks=[next(indices)]))
    )
    keys = {index: slot.key for slot in merged.slots() for index in slot.blocks}
    return [keys[index] for index in range(len(keys))]


def assign_slot_keys(
    wrapper: Node, references: Sequence[Node], new_keys: Iterator[int]
) -> Node:
    """Assign each slot its key from one of ``references``, falling back to ``new_keys``."""
    aligned_keys = zip(
        *(align_slot_keys(wrapper, ref) for ref in references), strict=True
    )

    def assign_key(slot: Slot) -> Slot:
        return slot._replace(
            key=next(filter(None, chain(next(aligned_keys, ()), new_keys)))
        )

    return wrapper.with_slots(assign_key)


def with_slot_counts(wrapper: Node, counts: Iterable[Mapping[str, Any]]) -> Node:
    """Update each slot with the fields of the record in ``counts`` that has the same ``key``."""
    by_key = {record["key"]: record for record in counts}
    return wrapper.with_slots(lambda slot: slot._replace(**by_key.get(slot.key, {})))


def to_json(wrapper: Node) -> str:
    """Serialize the wrapper as a flat JSON list of nodes, omitting the page-specific ``blocks``."""

    def encode(node: Node) -> list:
        slot = node.slot and node.slot[:-1]
        return [
            node.label,
            node.role,
            len(node.children),
            slot,
            node.optional,
            node.repeated,
        ]

    return json.dumps(
        list(map(encode, traverse_preorder(wrapper, _children))), separators=(",", ":")
    )


def from_json(text: str) -> Node:
    """Deserialize a wrapper written by ``to_json``."""
    stack = []
    for label, role, n_children, slot_fields, *flags in reversed(json.loads(text)):
        if slot := slot_fields and Slot(*slot_fields):
            stack.append(Node(label, role, 0, (), slot, *flags, slot))
        else:
            stack.append(
                _make_node(
                    label, role, [stack.pop() for _ in range(n_children)], *flags
                )
            )
    return stack[0]


def _hash(text: str) -> int:
    return zlib.crc32(text.encode())


def _make_node(
    label: str,
    role: int,
    children: Sequence[Node],
    optional: bool = False,
    repeated: bool = False,
) -> Node:
    shape = hash((_hash(label), role, *map(_shape, children)))
    return Node(
        label, role, shape, children, None, optional, repeated, _first_slot(children)
    )


def _copy_node(
    node: Node, children: Sequence[Node], slot: Slot | None, *flags: bool
) -> Node:
    return Node(*node[:3], children, slot, *flags, slot or _first_slot(children))


def _first_slot(nodes: Sequence[Node]) -> Slot | None:
    for node in nodes:
        if node.first_slot:
            return node.first_slot
    return None


def _merge_slots(
    slots: Sequence[Slot], agg_uses: Callable[[Iterable[int]], int]
) -> Slot:
    fields = Slot(*zip(*slots, strict=True))
    texts, pages = (
        sorted(set(chain(*hashes)))[:_MAX_SAMPLE_HASHES] for hashes in fields[:2]
    )
    totals = agg_uses(fields.uses), sum(fields.characters), sum(fields.linked)
    key_and_counts = (
        next(filter(None, fields.key), None),
        max(fields.n_texts),
        max(fields.n_pages),
    )
    notices = sorted(set(chain(*fields.notices)))
    return Slot(
        texts, pages, *totals, *key_and_counts, notices, list(chain(*fields.blocks))
    )


def _fingerprint_page(tokens: Sequence[StartTag | TextBlock | None]) -> int:
    """Return a 31-bit hash of the text blocks with the fewest likely boilerplate ancestors.

    Only the headings and the longer half of those blocks are hashed. Copies that differ only in the
    dateline then get the same fingerprint, while pages that merely share a long disclaimer don't.
    """
    stack, candidates = [(0, False)], []
    for token in tokens:
        if token is None:
            stack.pop()
        elif isinstance(token, StartTag):
            stack.append(
                (stack[-1][0] + (token.role >= SUSPECT), token.label[:2] in HEADINGS)
            )
        elif token.linked < len(token.content) / 2:
            candidates.append(
                (stack[-1][0], -len(token.content), token.content, stack[-1][1])
            )
    candidates.sort()
    main_blocks = [entry[2:] for entry in candidates if entry[0] == candidates[0][0]]
    half = len(main_blocks) // 2
    selected = (
        text
        for i, (text, is_heading) in enumerate(main_blocks)
        if is_heading or i <= half
    )
    return _hash("\n".join(selected)) >> 1


def _align_children(pair: tuple[Node, ...]) -> list[tuple[Node, ...]]:
    """Align the children of two differently shaped nodes into pairs and unmatched singletons."""
    if pair[0].shape == pair[-1].shape:
        return []
    left, right = map(_children, pair)
    sides = _match_grouping(left, right), _match_grouping(right, left)
    return list(_align(*sides, (_anchor_key, _shape, _name)))


def _merged(pair: tuple[Node, ...], children: list[Node]) -> Node:
    if len(pair) == 1:
        return pair[0]._replace(optional=True)
    left, right = pair
    if left.shape == right.shape:
        return merge_nodes(pair)
    optional = left.optional or right.optional
    repeated = left.repeated or right.repeated
    return _make_node(
        left.label, left.role, _collapse_repeats(children), optional, repeated
    )


def _anchor_key(node: Node) -> tuple:
    return node.label, node.role, node.first_slot and node.first_slot.texts[0]


def _match_grouping(nodes: Sequence[Node], others: Sequence[Node]) -> list[Node]:
    """Wrap each run of ``nodes`` in a group if it matches the body of a group in ``others``."""
    groups = (other for other in others if other.label == GROUP)
    bodies = dict.fromkeys(tuple(map(_shape, group.children)) for group in groups)
    grouped = []
    for node in nodes:
        grouped.append(node)
        for body in bodies:
            if tuple(map(_shape, grouped[-len(body) :])) == body:
                grouped[-len(body) :] = [
                    _make_node(GROUP, PLAIN, grouped[-len(body) :])
                ]
    return grouped


def _align(
    left: Sequence[Node], right: Sequence[Node], key_funcs: Sequence[Callable]
) -> Iterator[tuple[Node, ...]]:
    """Align nodes on the first key, then align the gaps recursively on the fallback keys."""
    if not (left and right and key_funcs):
        yield from zip((*left, *right))
        return
    left_end = right_end = 0
    for i, j in align_symbols(
        list(map(key_funcs[0], left)), list(map(key_funcs[0], right))
    ):
        yield from _align(left[left_end:i], right[right_end:j], key_funcs[1:])
        yield left[i], right[j]
        left_end, right_end = i + 1, j + 1
    yield from _align(left[left_end:], right[right_end:], key_funcs[1:])


def _collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse each tandem repeat into one repeated node or group, shortest period first."""
    period = 0
    while len(nodes) > 1:
        periods = find_tandem_repeat_lengths(list(map(_shape, nodes)))
        periods.update(len(node.children) for node in nodes if node.label == GROUP)
        period = min((length for length in periods if length > period), default=0)
        if not period:
            break
        nodes = list(_collapse_repeats_of_period(nodes, period))
    return nodes


def _collapse_repeats_of_period(nodes: list[Node], period: int) -> Iterator[Node]:
    start = 0
    while start < len(nodes):
        repeats, end = _find_repeats(nodes, start, period)
        if len(repeats) > 1 and any(map(_may_repeat, nodes[start:end])):
            body = [merge_nodes(matches, max) for matches in zip(*repeats, strict=True)]
            body = [node._replace(optional=False) for node in body]
            node = body[0] if period == 1 else _make_node(GROUP, PLAIN, body)
            optional = all(member.optional for member in nodes[start:end])
            yield node._replace(optional=optional, repeated=True)
        else:
            end = max(start, end - period) + 1
            yield from nodes[start:end]
        start = end


def _find_repeats(
    nodes: Sequence[Node], start: int, period: int
) -> tuple[list[Sequence[Node]], int]:
    """Return the run of same-shaped units of ``period`` nodes at ``start``, and its end index."""
    repeats, shapes = [], None
    while start < len(nodes):
        is_group = nodes[start].label == GROUP and len(nodes[start].children) == period
        unit = nodes[start].children if is_group else nodes[start : start + period]
        shapes = shapes or list(map(_shape, unit))
        if list(map(_shape, unit)) != shapes or all(map(_is_landmark, unit)):
            break
        repeats.append(unit)
        start += 1 if is_group else period
    return repeats, start


def _is_landmark(node: Node) -> bool:
    """Return whether this is a generic container starting with the same text on several pages."""
    slot = node.label in _GENERIC_CONTAINER_TAGS and node.first_slot
    return bool(slot) and len(slot.texts) == 1 < len(slot.pages)


def _may_repeat(node: Node) -> bool:
    return node.label not in _GENERIC_CONTAINER_TAGS or node.optional or node.repeated
