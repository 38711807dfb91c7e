"""Pure-Python reference implementations of the operators that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, count


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def close_pairs(rows: list[tuple]) -> list[tuple]:
    """Return (key, key, distance) for same-block pairs of (key, block, text) rows within 1 edit."""
    blocks = defaultdict(list)
    for key, block, text in sorted(rows):
        blocks[block].append((key, text))
    pairs = (pair for members in blocks.values() for pair in combinations(members, 2))
    scored_pairs = (
        (a, b, edit_distance(left, right)) for (a, left), (b, right) in pairs
    )
    return [pair for pair in scored_pairs if pair[2] <= 1]


def components(edges: list[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    connected_components = []
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        connected_components.append(component)
    return connected_components


def clipping_passes(incomes: dict) -> dict:
    """Sigma-clip a group's log incomes in exact arithmetic; map outlier keys to their pass number."""
    remaining = {key: Fraction(math.log(income)) for key, income in incomes.items()}
    removed = {}
    for pass_number in count(1):
        if len(remaining) < 30:
            return removed
        mean = sum(remaining.values()) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining.values()) / len(
            remaining
        )
        outliers = [
            key
            for key, value in remaining.items()
            if (value - mean) ** 2 > 9 * variance
        ]
        if not outliers:
            return removed
        for key in outliers:
            removed[key] = pass_number
            del remaining[key]
