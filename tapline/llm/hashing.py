"""XXH64 of many short substrings at once."""

from __future__ import annotations

import numpy as np

#: Substrings from this length on are hashed in another way, which is not done here.
LONG = 32
#: So many fit into a processor's cache.
AT_ONCE = 1 << 13
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                                             0x27D4EB2F165667C5))


def rotated(x: np.ndarray, by: int) -> np.ndarray:
    return x << np.uint64(by) | x >> np.uint64(64 - by)


def short_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XXH64 of the substrings of under ``LONG`` bytes, 0 for others.

    ``data`` holds bytes, eight of them after the last substring.
    """
    out = np.zeros(len(start), np.uint64)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from every place on
    size = np.minimum(length, LONG).astype(np.uint8)
    order = np.argsort(size, kind="stable")
    cuts = np.searchsorted(size[order], np.arange(LONG + 1, dtype=np.uint8))
    for n, i in ((n, i) for n in range(LONG) for i in range(cuts[n], cuts[n + 1], AT_ONCE)):
        at = order[i:min(i + AT_ONCE, cuts[n + 1])]
        first, left = start[at], n
        h = np.full(len(at), int(P5) + n, np.uint64)
        while left >= 8:
            h = rotated(h ^ rotated(eights[first + (n - left)] * P2, 31) * P1, 27) * P1 + P4
            left -= 8
        rest = eights[first + (n - left)] if left else h
        if left >= 4:
            h = rotated(h ^ (rest & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
            rest, left = rest >> np.uint64(32), left - 4
        for _ in range(left):
            h = rotated(h ^ (rest & np.uint64(0xFF)) * P5, 11) * P1
            rest = rest >> np.uint64(8)
        h = (h ^ h >> np.uint64(33)) * P2
        h = (h ^ h >> np.uint64(29)) * P3
        out[at] = h ^ h >> np.uint64(32)
    return out
