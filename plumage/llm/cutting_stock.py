"""Packing patterns for fixed-size sequences, by column generation.

The items are histogram counts of size classes, not documents, so the linear
program has one row per class whatever the corpus size.  A pattern says how
many items of each class share one sequence.  The simplex method starts from
one-class patterns; a knapsack recursion over the dual prices finds the pattern
worth adding next, until no pattern could lower the bound noticeably.
"""

from __future__ import annotations

import numpy as np

GAP = 0.001


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern with the highest total price that fits (unbounded knapsack)."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room], choice[room] = value[room - 1], -1
        if fits:
            gains = value[room - sizes[:fits]] + prices[:fits]
            best = int(np.argmax(gains))
            if gains[best] > value[room] + 1e-12:
                value[room], choice[room] = gains[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                   max_columns: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often the relaxed optimum uses each."""
    n = len(sizes)
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1.0 / np.diag(patterns))
    used = inverse @ demand
    material = float(sizes @ demand) / capacity
    for _ in range(max_columns):
        prices = inverse.sum(axis=0)
        column = best_pattern(np.maximum(prices, 0), sizes, capacity)
        worth = float(prices @ column)
        # Two lower bounds on the optimum: the material itself, and the dual one of this step.
        if used.sum() <= (1 + GAP) * max(material, used.sum() / max(worth, 1.0)):
            break
        direction = inverse @ column
        steps = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        leave = int(np.argmin(steps))
        if not np.isfinite(steps[leave]):
            break
        step = max(steps[leave], 0.0)
        used = np.maximum(used - step * direction, 0)
        used[leave] = step
        patterns[:, leave] = column
        pivot = inverse[leave] / direction[leave]
        inverse -= np.outer(direction, pivot)
        inverse[leave] = pivot
    return patterns.T.astype(np.int64), used


def whole_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole counts whose slots match the demand of every class exactly.

    The relaxed counts are rounded down.  What is left, less than one sequence
    per pattern, is packed largest first into the fullest sequence with room.
    """
    if not len(sizes):
        return np.zeros((0, 0), np.int64), np.zeros(0, np.int64)
    patterns, used = solve_patterns(sizes, demand.astype(float), capacity)
    counts = np.floor(used + 1e-6).astype(np.int64)
    rest = demand - counts @ patterns
    while (rest < 0).any():
        counts[np.argmax((counts > 0) * (patterns[:, rest < 0].sum(axis=1)))] -= 1
        rest = demand - counts @ patterns
    room, extra = [], []
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(int(rest[k])):
            fitting = [i for i, r in enumerate(room) if r >= sizes[k]]
            if not fitting:
                room.append(capacity)
                extra.append(np.zeros(len(sizes), np.int64))
                fitting = [len(room) - 1]
            at = min(fitting, key=room.__getitem__)
            room[at] -= sizes[k]
            extra[at][k] += 1
    keep = counts > 0
    return (np.vstack([patterns[keep], *extra]) if extra else patterns[keep],
            np.concatenate([counts[keep], np.ones(len(extra), np.int64)]))
