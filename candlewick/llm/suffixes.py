"""Suffix arrays by grouping: suffixes are grouped by their longest Lyndon prefix, then put in order.

A Lyndon word is smaller than all its own endings.  Groups are finished from the greatest down.
The suffixes that directly precede those of a finished group, found by pointers to the previous
smaller one, have its word in their prefix, once or more, and so move up into new groups.  When
all groups are final, one pass over the suffixes in order puts each before the rest of its group.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes of a sequence of numbers, in the order of the suffixes."""
    first = defaultdict(list)
    for i, symbol in enumerate(symbols):
        first[symbol].append(i)
    members = [first[symbol] for symbol in sorted(first)]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))  # neighbouring groups
    group = [0] * len(symbols)
    for number, suffixes in enumerate(members):
        for i in suffixes:
            group[i] = number
    previous = list(range(-1, len(symbols) - 1))
    done = bytearray(len(symbols))
    at, finished = len(members) - 1, []
    while at >= 0:
        suffixes = [i for i in members[at] if group[i] == at]
        members[at] = suffixes
        finished.append(at)
        for i in suffixes:
            done[i] = 1
        times = defaultdict(int)
        for i in suffixes:
            p = previous[i]
            while p >= 0 and done[p]:
                p = previous[p]
            previous[i] = p
            times[p] += 1
        times.pop(-1, None)
        moved = defaultdict(list)
        for p, n in times.items():
            moved[n, group[p]].append(p)
        # The more often the word follows, the greater the suffix: each new group goes right above the old one.
        for n, old in sorted(moved, reverse=True):
            new = len(members)
            suffixes = moved[n, old]
            members.append(suffixes)
            for p in suffixes:
                group[p] = new
            upper = above[old]
            below.append(old)
            above.append(upper)
            below[upper], above[old] = new, new
        at = below[at]

    free, total = [0] * len(members), 0  # the next place of each group in the order
    for number in reversed(finished):
        free[number] = total
        total += len(members[number])
    order = [-1] * len(symbols)
    placed = bytearray(len(symbols))
    for place in range(-1, len(symbols)):
        # Suffixes whose Lyndon prefix ends where this suffix begins are the next of their groups.
        i = (order[place] if place >= 0 else len(symbols)) - 1
        while i >= 0 and not placed[i]:
            order[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = 1
            i = previous[i]
    return order
