"""Joins lines that share their ends into rings, and finds the gaps in them."""

from __future__ import annotations

from collections import defaultdict


def join_rings(lines: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, list[int] | None]]:
    """Groups of lines that are connected by their ends, directly or through others.

    ``lines`` are pairs of a way id and at least two node ids, in any order and
    direction. Each group gives its smallest way id, its number of lines, the
    number of nodes where an odd number of ends meet, and its outline: the nodes
    along the ring, the first again at the end, or None unless exactly two ends
    meet at every end.
    """
    at: dict[int, list[int]] = defaultdict(list)
    for i, (_, nodes) in enumerate(lines):
        at[nodes[0]].append(i)
        at[nodes[-1]].append(i)
    found, seen = [], set()
    for start in range(len(lines)):
        if start in seen:
            continue
        seen.add(start)
        group, ends = [start], set()
        for i in group:  # grows while it is read
            for end in (lines[i][1][0], lines[i][1][-1]):
                ends.add(end)
                new = set(at[end]) - seen
                seen |= new
                group += sorted(new)
        outline = None
        if all(len(at[end]) == 2 for end in ends):
            outline, here = list(lines[start][1]), start
            while outline[-1] != outline[0]:
                first, second = at[outline[-1]]
                here = second if first == here else first
                nodes = lines[here][1]
                outline += nodes[1:] if nodes[0] == outline[-1] else nodes[-2::-1]
        found.append((min(lines[i][0] for i in group), len(group), sum(len(at[end]) % 2 for end in ends), outline))
    return found
