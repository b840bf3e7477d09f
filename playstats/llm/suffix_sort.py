"""Deep-shallow sorting of byte strings with long common prefixes.

Strings are first sorted by multikey quicksort, eight bytes at a time, to a
shallow depth. What still shares a prefix there tends to share a long one, so
each such group is ordered with a blind trie: it stores only the places where
strings branch, finds a new string's neighbour by looking at these bytes alone,
and compares the two once.
"""

from __future__ import annotations

SHALLOW_BYTES = 40
_KEY_BYTES = 8


def common_prefix(a: int, b: int, length: int) -> int:
    """Equal leading bytes of two strings of ``length`` bytes, given as big-endian integers."""
    return length - ((a ^ b).bit_length() + 7) // 8


def _blind_trie_order(strings: list[bytes], numbers: list[int], items: list[int], length: int) -> list[int]:
    # An inner node is [depth of its branching byte, children by byte]; a leaf is an item.
    root = items[0]
    for item in items[1:]:
        node, string = root, strings[item]
        while type(node) is list:
            children = node[1]
            node = children.get(string[node[0]]) or next(iter(children.values()))
            if type(node) is tuple:
                node = node[0]
        depth = common_prefix(numbers[item], numbers[node], length)
        parent, node, branch = None, root, None
        while type(node) is list and node[0] < depth:
            parent, branch = node, string[node[0]]
            node = node[1][branch]
            if type(node) is tuple:
                node = node[0]
        leaf = (item,)
        if type(node) is list and node[0] == depth:
            node[1][string[depth]] = leaf
            continue
        below = node
        while type(below) is list:
            below = next(iter(below[1].values()))
            if type(below) is tuple:
                below = below[0]
        new = [depth, {strings[below][depth]: node if type(node) is list else (node,), string[depth]: leaf}]
        if parent is None:
            root = new
        else:
            parent[1][branch] = new
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            order.append(node[0] if type(node) is tuple else node)
    return order


def deep_shallow_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sort distinct strings of one length.

    Returns the sorted order, and for each place in it the number of leading
    bytes shared with the string before (0 for the first).
    """
    length = len(strings[0]) if strings else 0
    numbers = [int.from_bytes(string, "big") for string in strings]
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        items, depth = stack.pop()
        if len(items) < 2:
            order += items
        elif depth >= min(SHALLOW_BYTES, length):
            order += _blind_trie_order(strings, numbers, items, length)
        else:
            keys = [strings[item][depth : depth + _KEY_BYTES] for item in items]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less = [item for item, key in zip(items, keys, strict=True) if key < pivot]
            more = [item for item, key in zip(items, keys, strict=True) if key > pivot]
            same = [item for item, key in zip(items, keys, strict=True) if key == pivot]
            stack += [(more, depth), (same, depth + _KEY_BYTES), (less, depth)]
    shared = [common_prefix(numbers[a], numbers[b], length) for a, b in zip(order, order[1:], strict=False)]
    return order, [0, *shared] if order else []
