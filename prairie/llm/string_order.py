"""Deep-shallow sorting of byte strings that may agree for a long way.

Multikey quicksort splits the strings byte by byte, down to a shallow depth. Those that
still agree there go into a blind trie, which keeps only the places where strings part:
placing a string takes one real comparison, however long the common part is.
"""

from __future__ import annotations

from collections.abc import Iterator

SHALLOW = 12
END = -1  # sorts before every byte


def common_length(a: bytes, b: bytes) -> int:
    """The number of bytes that both strings begin with."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (apart.bit_length() + 7) // 8


def _byte(string: bytes, at: int) -> int:
    return string[at] if at < len(string) else END


class BlindTrie:
    """Branches are (depth, children by byte); leaves are lists of equal strings' numbers."""

    def __init__(self, strings: list[bytes], first: int):
        self.strings, self.root = strings, [first]

    def add(self, number: int) -> None:
        new = self.strings[number]
        node = self.root
        while isinstance(node, tuple):  # blind: skipped bytes are not looked at
            depth, children = node
            node = children.get(_byte(new, depth)) or next(iter(children.values()))
        like = self.strings[node[0]]
        if new == like:
            node.append(number)
            return
        depth = common_length(new, like)
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][new[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][_byte(new, depth)] = [number]
            return
        branch = (depth, {_byte(like, depth): node, _byte(new, depth): [number]})
        if above:
            above[1][new[above[0]]] = branch
        else:
            self.root = branch

    def in_order(self, node: tuple | list | None = None) -> Iterator[int]:
        node = node or self.root
        if isinstance(node, list):
            yield from node
        else:
            for _, child in sorted(node[1].items()):
                yield from self.in_order(child)


def sorted_numbers(strings: list[bytes], members: list[int] | None = None, depth: int = 0) -> list[int]:
    """The numbers of the strings in byte order; ``members`` agree in their first ``depth`` bytes."""
    members = list(range(len(strings))) if members is None else members
    if len(members) < 2:
        return members
    if depth == SHALLOW:
        trie = BlindTrie(strings, members[0])
        for number in members[1:]:
            trie.add(number)
        return list(trie.in_order())
    pivot = _byte(strings[members[len(members) // 2]], depth)
    less, same, more = [], [], []
    for number in members:
        byte = _byte(strings[number], depth)
        (same if byte == pivot else less if byte < pivot else more).append(number)
    if pivot != END:
        same = sorted_numbers(strings, same, depth + 1)
    return sorted_numbers(strings, less, depth) + same + sorted_numbers(strings, more, depth)
