"""Suffix arrays in linear time, by grouping suffixes with the same Lyndon prefix.

The first phase sorts suffixes into groups by their longest Lyndon prefix. It takes the
groups from the highest down; every member points to the nearest suffix before it in a
lower group, and that suffix moves up within its group, for its prefix grows by the
member's. The second phase reads the finished order off the groups: each suffix in its
turn puts the suffixes whose prefix ends where it begins next in their groups. Nothing is
renamed and no smaller problem is solved on the way.
"""

from __future__ import annotations

from collections.abc import Sequence


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """For every suffix, the place where its group starts in the final order, and its previous smaller suffix or -1."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    group = [0] * n
    ends = [0] * n  # by start of a group: its last place
    start = 0
    for at, suffix in enumerate(order):
        place[suffix] = at
        if text[suffix] != text[order[start]]:
            start = at
        group[suffix] = start
        ends[start] = at

    smaller = [-1] * n
    last = n - 1
    while last >= 0:
        suffix = order[last]
        start = group[suffix]
        if start == last:  # most groups have one member, which moves one suffix
            last -= 1
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                old = group[before]
                front = ends[old]
                if front > old:
                    ends[old], ends[front] = front - 1, front
                    other, at = order[front], place[before]
                    order[at], place[other] = other, at
                    order[front], place[before] = before, front
                    group[before] = front
            continue
        members = sorted(order[start : last + 1])
        last = start - 1
        pointed: dict[int, int] = {}
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        # A prefix that grows by more copies of the members' prefix is the larger one, so it moves first.
        most = max(pointed.values(), default=0)
        if most <= 1:
            batches = [pointed] if pointed else []
        else:
            by_count: dict[int, list[int]] = {}
            for suffix, count in pointed.items():
                by_count.setdefault(count, []).append(suffix)
            batches = [by_count[count] for count in sorted(by_count, reverse=True)]
        for batch in batches:
            fronts: dict[int, int] = {}
            for suffix in batch:
                old = group[suffix]
                front = fronts.get(old)
                front = ends[old] if front is None else front - 1
                fronts[old] = front
                other, at = order[front], place[suffix]
                order[at], place[other] = other, at
                order[front], place[suffix] = suffix, front
            for old, front in fronts.items():
                if front > old:
                    end = ends[old]
                    ends[old], ends[front] = front - 1, end
                    for at in range(front, end + 1):
                        group[order[at]] = front
    return group, smaller


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order.

    The last item must be smaller than all others. An empty text has no suffixes.
    """
    group, smaller = _lyndon_groups(text)
    n = len(text)
    free = list(range(n))  # by start of a group: its next place to fill
    placed = bytearray(n)
    order = [0] * n
    if n:
        order[0], placed[n - 1] = n - 1, 1
    for at in range(n):
        suffix = order[at] - 1
        while suffix >= 0 and not placed[suffix]:
            start = group[suffix]
            order[free[start]] = suffix
            free[start] += 1
            placed[suffix] = 1
            suffix = smaller[suffix]
    return order
