"""SuperMinHash signatures of many sets at once."""

from __future__ import annotations

import numpy as np

from quarry.llm.hashing import mix

_U = np.uint64


def signatures(owner: np.ndarray, elements: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """A ``size``-slot signature for each of ``n_sets`` sets, as an array of doubles.

    ``elements`` are 64-bit hashes and ``owner`` the set of each. Every element
    owns a random permutation of the slots and offers the value ``rank + r`` (``r`` in
    [0, 1)) to the slot at each rank; a slot keeps the smallest offer. Two
    sets agree in a slot with the probability of their Jaccard similarity, and
    as the ranks of one element never repeat, the estimate varies less than
    with independent hashes. The permutations are drawn rank by rank (Fisher-Yates)
    for all elements together, and a set leaves the loop as soon as no later
    rank can lower any of its slots. Slots of empty sets are infinite.
    """
    slots = np.full(n_sets * size, np.inf)
    seed, owner, swaps = elements.astype(np.uint64), owner.astype(np.int64), []
    for rank in range(size):
        draw = mix(seed + _U((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = rank + ((draw & _U(0xFFFFFFFF)) * _U(size - rank) >> _U(32)).astype(np.int64)
        swaps.append(place)
        slot = place.copy()
        for earlier in range(rank - 1, -1, -1):
            slot[slot == swaps[earlier]] = earlier
        np.minimum.at(slots, owner * size + slot, rank + (draw >> _U(32)).astype(np.float64) * 2.0**-32)
        highest = slots.reshape(n_sets, size).max(axis=1, initial=0)
        going = (highest > rank + 1)[owner]
        if not going.any():
            break
        if not going.all():
            seed, owner, swaps = seed[going], owner[going], [s[going] for s in swaps]
    return slots.reshape(n_sets, size)
