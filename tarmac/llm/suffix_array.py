"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are of type S when they are smaller than the one after them, else of
type L. The leftmost S-type suffix of each run is sorted first, by its
substring up to the next one, recursively; the order of all others follows
from it in one pass upwards and one downwards over the first characters.
"""

from __future__ import annotations

import numpy as np

from tarmac.llm.arrays import ranges

#: Largest alphabet of a reduced text that is sorted by induction again. Over
#: a larger one the characters are nearly distinct, and doubling ends sooner.
INDUCED_ALPHABET = 1024


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is."""
    rises = np.ones(len(text), np.int8)
    rises[:-1] = np.sign(text[1:].astype(np.int64) - text[:-1])
    # Equal characters take the type of the next place where they change.
    told = np.flatnonzero(rises)
    return np.repeat(rises[told] > 0, np.diff(np.append(-1, told)))


def _induced(text: np.ndarray, kinds: np.ndarray, leftmost: np.ndarray, letters: int) -> np.ndarray:
    """The suffixes that ``leftmost``, in its given order, implies, in order.

    ``kinds`` is 1 for suffixes of type S and 0 for type L; those that are
    neither are left out.
    """
    count = np.bincount(text[kinds < 2], minlength=letters)
    seeds = leftmost[::-1]
    # Seeds whose own order isn't asked for need room as well.
    count += np.bincount(text[seeds[kinds[seeds] == 2]], minlength=letters)
    ends = np.cumsum(count)
    heads, order = ends - count, np.full(int(ends[-1]), -1, np.int32)

    def place(found: np.ndarray, letter: np.ndarray, at: np.ndarray, step: int) -> None:
        """Put suffixes next to each other from ``at[letter]`` on, in their order."""
        turn = np.argsort(letter, kind="stable")
        own = np.bincount(letter, minlength=letters)
        nth = np.arange(len(letter)) - np.repeat(np.cumsum(own) - own, own)
        letter = letter[turn]
        order[at[letter] + step * nth] = found[turn]
        at += step * own

    # Seeds stand at the right end of their letter's part.
    last = ends - 1
    place(seeds, text[seeds], last, -1)
    seeded, filled = last + 1, heads.copy()
    for up in (True, False):
        if not up:
            filled = ends - 1
        step = 1 if up else -1
        for letter in np.flatnonzero(count)[::step]:
            done = heads[letter] if up else ends[letter] - 1
            while True:
                now = filled[letter]
                if now != done:
                    part = order[done:now] if up else order[now + 1 : done + 1][::-1]
                    done = now
                elif (up and seeded[letter] < ends[letter]) or (not up and larger[letter] > heads[letter]):
                    part = order[seeded[letter] : ends[letter]] if up else order[heads[letter] : larger[letter]][::-1]
                    done = None
                else:
                    break
                before = part[part > 0] - 1
                before = before[kinds[before] == (0 if up else 1)]
                if len(before):
                    place(before, text[before], filled, step)
                if done is None:
                    break
        if up:
            larger = filled.copy()
            # Seeds are found anew from above, all but the end of the text.
            order[ranges(seeded[1:], ends[1:] - seeded[1:])] = -1
    return order[order >= 0]


def _doubled(order: np.ndarray, new: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Leftmost places ordered by ``depth`` characters at least.

    ``order`` has their numbers, sorted by the substring up to the next place,
    and ``new`` where that substring differs from the one before. Only groups
    that are still equal and too short are sorted further, each time by as many
    ranks as one number holds.
    """
    order, place, width = order.copy(), np.arange(len(order)), 1
    bits = len(order).bit_length()
    rank = np.empty(len(order), np.int64)
    own = order
    while True:
        rank[own] = np.maximum.accumulate(np.where(new, place, 0))
        equal = ~new
        equal[:-1] |= ~new[1:]
        place = place[equal]
        own = order[place]
        short = starts[own + width] - starts[own] < depth
        place, own = place[short], own[short]
        if not len(own):
            return order
        key = rank[own]
        for step in range(1, 63 // bits):
            # What lies beyond the end never decides: the end is unlike all else.
            key = (key << bits) | rank.take(own + step * width, mode="clip")
        turn = np.argsort(key)
        own, key = own[turn], key[turn]
        order[place] = own
        new = np.ones(len(own), bool)
        new[1:] = key[1:] != key[:-1]
        width *= 63 // bits


def suffix_array(text: np.ndarray, letters: int, depth: int | None = None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text``, or at least the ``wanted`` ones, in order.

    ``text`` holds whole numbers below ``letters`` and ends with a 0 that
    stands nowhere else. With ``depth``, suffixes that share that many
    characters may come in any order.
    """
    depth = depth or len(text)
    if len(text) < 3:
        return np.arange(len(text))[::-1]
    kinds = smaller_types(text).view(np.int8)
    starts = np.flatnonzero(kinds[1:] > kinds[:-1]) + 1
    order = _induced(text, kinds, starts, letters)
    number = np.full(len(text), -1, np.int32)
    number[starts] = np.arange(len(starts))
    order = number[order]
    order = order[order >= 0]
    # Equal substrings, from one leftmost place to the next, get equal names.
    length = np.append(np.diff(starts), 0) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    at = np.flatnonzero(same)
    size = length[a[at]]
    if len(at):
        equal = text[ranges(starts[a[at]], size)] == text[ranges(starts[b[at]], size)]
        same[at] = np.logical_and.reduceat(equal, np.cumsum(size) - size)
    new = np.append(True, ~same)
    names = int(new.sum())
    if names < len(starts) and names > INDUCED_ALPHABET:
        order = _doubled(order, new, starts, depth)
    elif names < len(starts):
        reduced = np.empty(len(starts), np.int64)
        reduced[order] = np.cumsum(new) - 1
        # Each name covers two characters at least, besides the one it shares.
        order = suffix_array(reduced, names, -(-depth // 2) + 1)
    if wanted is not None:
        # A suffix follows from the next leftmost place after it.
        bounds = np.append(0, starts)
        asked = np.logical_or.reduceat(wanted, bounds)
        # The end of the text follows from nothing, and must be a seed.
        asked[-2] = True
        kinds = np.where(np.repeat(asked, np.diff(np.append(bounds, len(text)))), kinds, np.int8(2))
        order = order[asked[order]]
    return _induced(text, kinds, starts[order], letters)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place of ``order``, the bytes that its suffix shares with the
    one before it, up to ``most``; computed by position in the text.

    ``text`` are bytes, and reaches ``most + 8`` beyond the places in ``order``.
    """
    words = np.ndarray(len(text) - 7, np.dtype("<u8"), text, strides=(1,))
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    left = np.flatnonzero(before >= 0)
    shared = np.zeros(len(text), np.int64)
    for at in range(0, most, 8):
        differ = words[left + at] ^ words[before[left] + at]
        equal = differ == 0
        end = left[~equal]
        low = differ[~equal]
        # The bits below the lowest one set, eight for each equal byte.
        shared[end] = at + (np.bitwise_count(~low & (low - np.uint64(1))) >> 3)
        left = left[equal]
    shared[left] = most
    return np.minimum(shared, most)[order]
