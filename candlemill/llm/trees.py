"""Traverse and fold trees iteratively, so their depth isn't bounded by the recursion limit."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

Item, Result = TypeVar("Item"), TypeVar("Result")


def traverse_preorder(
    root: Item, get_children: Callable[[Item], Sequence[Item]]
) -> Iterator[Item]:
    """Yield each node before its children, visiting children left to right."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack += reversed(get_children(node))


def fold_postorder(
    root: Item,
    get_children: Callable[[Item], Sequence[Item]],
    combine: Callable[[Item, list[Result]], Result],
) -> Result:
    """Apply ``combine`` to each node and its children's results, visiting children left to right."""
    stack = [(root, iter(get_children(root)), [])]
    while True:
        node, children, results = stack[-1]
        for child in children:
            if grandchildren := get_children(child):
                stack.append((child, iter(grandchildren), []))
                break
            results.append(combine(child, []))
        else:
            stack.pop()
            if not stack:
                return combine(node, results)
            stack[-1][2].append(combine(node, results))
