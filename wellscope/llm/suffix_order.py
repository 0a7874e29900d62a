"""Deep-shallow sorting of strings, as for a suffix array.

Multikey quicksort orders strings by their first bytes. Strings that are still equal
there mostly share much more, so each such group is ordered by a blind trie, which
looks at the bytes where strings part and compares whole strings once each.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 64


def trie_order(strings: list[bytes]) -> list[int]:
    """The order of strings of one length, by a blind trie.

    An inner node is ``[depth, {byte: node}]`` and a leaf the number of a string. A string goes down by
    the bytes at the nodes' depths alone. Comparing it with the leaf where it arrives tells how far it
    follows the trie, and so where it belongs.
    """
    equal: dict[bytes, list[int]] = {}
    for i, s in enumerate(strings):
        equal.setdefault(s, []).append(i)
    distinct = list(equal)
    numbers = [int.from_bytes(s) for s in distinct]
    root: int | list = 0
    for new in range(1, len(distinct)):
        text, node = distinct[new], root
        while not isinstance(node, int):
            children = node[1]
            node = children.get(text[node[0]]) if text[node[0]] in children else next(iter(children.values()))
        common = len(text) - ((numbers[new] ^ numbers[node]).bit_length() + 7) // 8
        known, above, node = distinct[node], None, root
        while not isinstance(node, int) and node[0] < common:
            above, node = node, node[1][text[node[0]]]
        if not isinstance(node, int) and node[0] == common:
            node[1][text[common]] = new
            continue
        split = [common, {known[common]: node, text[common]: new}]
        if above:
            above[1][text[above[0]]] = split
        else:
            root = split
    order, left = [], [root]
    while left:
        node = left.pop()
        if isinstance(node, int):
            order += equal[distinct[node]]
        else:
            left += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return order


def string_order(rows: np.ndarray, shallow: int = SHALLOW_BYTES) -> np.ndarray:
    """The row numbers of the byte matrix ``rows`` in the order of their strings."""
    count, length = rows.shape
    order, group = np.arange(count), np.zeros(count, np.int64)
    for depth in range(0, min(shallow, length), 8):
        # Eight bytes are one character. Groups of one string are in place.
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if count else group
        sizes = np.diff(np.append(starts, count))
        open_places = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not len(open_places):
            return order
        piece = np.zeros((len(open_places), 8), np.uint8)
        part = rows[order[open_places], depth:depth + 8]
        piece[:, :part.shape[1]] = part
        character, of_group = piece.view(">u8").ravel().astype(np.uint64), group[open_places]
        sorted_places = np.lexsort((character, of_group))
        order[open_places] = order[open_places][sorted_places]
        character, of_group = character[sorted_places], of_group[sorted_places]
        apart = np.zeros(count, bool)
        apart[open_places[1:]] = character[1:] != character[:-1]
        apart[starts] = True
        group = np.cumsum(apart) - 1
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if count else group
    for start, stop in zip(starts, np.append(starts[1:], count)):
        if stop - start > 1:
            members = order[start:stop].copy()
            whole = rows[members, min(shallow, length):].tobytes()
            width = length - min(shallow, length)
            order[start:stop] = members[trie_order([whole[i * width:(i + 1) * width] for i in range(len(members))])]
    return order


def common_prefixes(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each string in ``order`` shares with the one before; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    for start in range(1, len(order), 8192):
        here = order[start:start + 8192]
        apart = rows[here] != rows[order[start - 1:start - 1 + len(here)]]
        shared[start:start + 8192] = np.where(apart.any(axis=1), apart.argmax(axis=1), rows.shape[1])
    return shared
