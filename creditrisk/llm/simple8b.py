"""Simple-8b: packs unsigned integers into 64-bit words, as many to a word as their size allows.

The top four bits of a word are its selector. Selectors 1 to 14 say how many numbers share the
other 60 bits evenly, from sixty of one bit to one of sixty bits. Selector 0 is an escape: the
word holds the place of a larger number in the list of those that are stored whole.

Numbers are coded in blocks of ``BLOCK``, and no word crosses a block. A buffer is an array of
little-endian 64-bit words: the counts of numbers and of escaped ones, the offset of each
block's first word, the escaped numbers, then the packed words. So any run of blocks can be
decoded by itself, all of its words at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, *(60 // COUNTS[1:])])
_LIMITS = np.uint64(1) << WIDTHS[1:].astype(np.uint64)
_PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(numbers: np.ndarray) -> np.ndarray:
    """The selector that packs the most numbers into one word, for a word beginning at each of them."""
    size, at = len(numbers), np.arange(len(numbers))
    needed = np.searchsorted(_LIMITS, numbers, "right") + 1  # the narrowest selector that holds the number
    to_end = np.minimum(size - at, BLOCK - at % BLOCK)
    best = np.zeros(size, np.int64)
    for selector in range(len(COUNTS) - 1, 0, -1):
        wider = np.where(needed > selector, at, size)
        run = np.minimum(np.minimum.accumulate(wider[::-1])[::-1] - at, to_end)
        best[run >= COUNTS[selector]] = selector
    return best


def encode(numbers: np.ndarray) -> bytes:
    """A buffer that holds ``numbers``, any unsigned 64-bit integers."""
    numbers = np.asarray(numbers).astype(np.uint64)
    best = _selectors(numbers)
    following = (np.arange(len(numbers)) + COUNTS[best]).tolist()
    starts, at = [], 0
    while at < len(numbers):
        starts.append(at)
        at = following[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen[chosen > 0]):
        own = np.flatnonzero(chosen == selector)
        for i in range(COUNTS[selector]):
            words[own] |= numbers[starts[own] + i] << np.uint64(i * WIDTHS[selector])
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    head = np.array([len(numbers), len(escaped), *np.searchsorted(starts, np.arange(0, len(numbers), BLOCK))], np.uint64)
    return np.concatenate([head, numbers[starts[escaped]], words]).astype("<u8").tobytes()


def decode(buffer: bytes, first_block: int = 0, blocks: int | None = None) -> np.ndarray:
    """The numbers of ``blocks`` blocks from ``first_block`` on, by default all."""
    whole = np.frombuffer(buffer, "<u8")
    size, n_escaped = int(whole[0]), int(whole[1])
    n_blocks = -(-size // BLOCK)
    offsets = [*whole[2 : 2 + n_blocks].tolist(), len(whole) - 2 - n_blocks - n_escaped]
    escaped, packed = whole[2 + n_blocks : 2 + n_blocks + n_escaped], whole[2 + n_blocks + n_escaped :]
    last = n_blocks if blocks is None else min(first_block + blocks, n_blocks)
    words = packed[offsets[min(first_block, n_blocks)] : offsets[last]]
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    out = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    starts = ends - COUNTS[selectors]
    for selector in np.unique(selectors):
        own = selectors == selector
        if selector == 0:
            out[starts[own]] = escaped[words[own].astype(np.int64)]
            continue
        payload, width = words[own] & _PAYLOAD, int(WIDTHS[selector])
        for i in range(COUNTS[selector]):
            out[starts[own] + i] = (payload >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    return out
