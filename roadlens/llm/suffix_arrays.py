"""Suffix arrays of byte strings by induced sorting, and their common prefixes.

Every step works on whole arrays: a bucket of suffixes that start with the same
byte is induced at once, so the number of steps depends on the alphabet and the
longest run of one byte, not on the length of the text.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them; the last one is not."""
    step = np.sign(np.diff(text.astype(np.int16), append=np.int16(-1)))
    # Inside a run of one byte, the run's end decides.
    decided = np.where(step[::-1] != 0, np.arange(len(text)), 0)
    return (step[::-1][np.maximum.accumulate(decided)] > 0)[::-1]


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order.

    A suffix follows from the one after it: larger suffixes are placed from the
    front of their bucket in ascending order, smaller ones from its back in
    descending order.
    """
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    begins = ends - counts
    heads, tails = begins.copy(), ends.copy()
    order = np.zeros(len(text), np.int32)
    seed_bounds = np.searchsorted(text[seeds], np.arange(257))

    def place(found: np.ndarray, at: np.ndarray, direction: int) -> None:
        first = text[found]
        by_byte = np.argsort(first, kind="stable")
        number = np.bincount(first, minlength=256)
        first = first[by_byte]
        rank = np.arange(len(found)) - (np.cumsum(number) - number)[first]
        order[at[first] + (rank if direction > 0 else -1 - rank)] = found[by_byte]
        at += direction * number

    def before(found: np.ndarray, small: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[smaller[found] == small]

    place(np.array([len(text) - 1], np.int32), heads, 1)
    for byte in np.flatnonzero(counts).tolist():
        done = begins[byte]
        while done < heads[byte]:
            done, start = heads[byte], done
            place(before(order[start:done], False), heads, 1)
        place(before(seeds[seed_bounds[byte]:seed_bounds[byte + 1]], False), heads, 1)
    for byte in np.flatnonzero(counts)[::-1].tolist():
        done = ends[byte]
        while done > tails[byte]:
            done, stop = tails[byte], done
            place(before(order[done:stop][::-1], True), tails, -1)
        place(before(order[begins[byte]:heads[byte]][::-1], True), tails, -1)
    return order


def ranked(names: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of a string of numbers by at least their first ``depth`` numbers.

    Each round sorts by twice as many numbers as the one before.
    """
    rank, step = names.astype(np.int64), 1
    while True:
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.zeros(len(rank), np.int64)
        rank[order[1:]] = np.cumsum(np.diff(key[order]) > 0)
        step *= 2
        if step >= min(depth, len(rank)) or rank[order[-1]] == len(rank) - 1:
            return order


def suffix_array(text: np.ndarray, depth: int = 1 << 30) -> np.ndarray:
    """Start positions of all suffixes in order, compared by at least ``depth`` bytes."""
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(leftmost) < 2:
        return induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    # First order the substrings between leftmost smaller suffixes, and name equal ones alike.
    order = induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    order = order[is_leftmost[order]]
    number = np.zeros(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    sizes = np.diff(leftmost, append=len(text) + 1)
    one, other = order[:-1], order[1:]
    equal = np.flatnonzero(sizes[number[one]] == sizes[number[other]])
    longest, at, same = sizes[number[one]], 0, np.zeros(len(one), bool)
    while len(equal):
        ended = longest[equal] < at
        same[equal[ended]] = True
        equal = equal[~ended]
        inside = other[equal] + at < len(text)
        equal = equal[inside & (one[equal] + at < len(text))]
        equal = equal[text[one[equal] + at] == text[other[equal] + at]]
        at += 1
    names = np.zeros(len(leftmost), np.int64)
    names[number[other]] = np.cumsum(~same)
    # The string of names is shorter; its order is the order of the leftmost smaller suffixes.
    return induce(text, smaller, leftmost[ranked(names, depth)])


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int, starts: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For every position, the suffix before it in order and the length of their common prefix.

    Lengths are found in text order.  Where the bytes before both suffixes agree,
    the length is one less than at the position before; only elsewhere are bytes
    compared, up to ``longest``, and at ``starts``.  With texts joined into one,
    their starts keep a length that was cut short from reaching into the next.
    The first suffix has no neighbour (-1).
    """
    neighbour = np.full(len(text), -1, np.int32)
    neighbour[order[1:]] = order[:-1]
    compared = neighbour <= 0
    compared[0] = True
    rest = np.flatnonzero(~compared)
    compared[rest] = text[rest - 1] != text[neighbour[rest] - 1]
    compared[starts] = True
    begun = np.flatnonzero(compared & (neighbour >= 0))
    padded = np.concatenate([text, np.zeros(longest + 16, np.uint8)])
    ahead = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))
    lengths, open_rows = np.zeros(len(text), np.int32), begun
    for at in range(0, longest, 8):
        different = ahead[open_rows + at] ^ ahead[neighbour[open_rows] + at]
        stops = different != 0
        low = different[stops] & (~different[stops] + np.uint64(1))
        lengths[open_rows[stops]] = at + np.log2(low.astype(np.float64)).astype(np.int32) // 8
        open_rows = open_rows[~stops]
        if not len(open_rows):
            break
    lengths[open_rows] = longest
    source = np.maximum.accumulate(np.where(compared, np.arange(len(text)), 0))
    lengths = np.maximum(lengths[source] - (np.arange(len(text)) - source), 0)
    return neighbour, np.minimum(lengths, len(text) - np.maximum(neighbour, np.arange(len(text))))
