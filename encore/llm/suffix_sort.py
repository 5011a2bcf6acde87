"""Suffix arrays in two stages, with numpy.

Only suffixes smaller than their successor (the suffix one byte on) are sorted
directly.  Every other suffix is its first byte followed by a smaller suffix,
so one scan over the buckets of first bytes, from the least, puts each in its
place.
"""

from __future__ import annotations

import numpy as np

from encore.llm.text_arrays import BASE, mix


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them; the last one counts as such."""
    differs = np.flatnonzero(data[1:] != data[:-1])
    rises = np.ones(len(data), bool)
    if len(differs):
        # Within a run of one byte, what follows the run decides.
        at = np.searchsorted(differs, np.arange(len(data)))
        inside = at < len(differs)
        end = differs[at[inside]]
        rises[inside] = data[end] < data[end + 1]
    return rises


def _blocks(data: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """Spans of 8, 16, 32 and more bytes, each with a number for the bytes from every place on.

    Past the end come zeros.  For 8 bytes the number keeps their order; longer
    spans have hashes.
    """
    most = 8
    while 2 * most <= depth:
        most *= 2
    padded = np.concatenate([data, np.zeros(depth + most + 8, np.uint8)])
    block = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(np.uint64)
    out = [(8, block)]
    while out[-1][0] < most:
        span = out[-1][0]
        block = mix(block[:-span] * BASE + block[span:])
        out.append((2 * span, block))
    return out


def _sorted_directly(blocks: list[tuple[int, np.ndarray]], places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the ``depth`` bytes from there on.

    Suffixes that are still tied skip all bytes that their whole group shares.
    """
    words = blocks[0][1]
    order = places[np.argsort(words[places], kind="stable")]
    first = words[order]
    new = np.ones(len(order), bool)
    new[1:] = first[1:] != first[:-1]
    tied, shared = np.arange(len(order)), np.full(len(order), 8)
    while True:
        alone = new[tied]
        alone[:-1] &= new[tied[1:]]
        tied, shared = tied[~alone], shared[~alone]
        if not len(tied):
            return order
        own, start = order[tied], np.flatnonzero(new[tied])
        size = np.diff(start, append=len(tied))
        for span, block in reversed(blocks):
            number = block[own + shared]
            same = np.logical_and.reduceat(number == np.repeat(number[start], size), start)
            shared += np.repeat(np.where(same & (shared[start] + span <= depth), span, 0), size)
        going = shared + 8 <= depth
        tied, own, shared, group = tied[going], own[going], shared[going], np.repeat(start, size)[going]
        key = words[own + shared]
        by = np.lexsort((key, group))
        order[tied], key = own[by], key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
        shared += 8


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``data`` in the order of the ``depth`` bytes that follow; ties in any order."""
    rises, whole = _smaller_than_next(data), -(-depth // 8) * 8
    direct = _sorted_directly(_blocks(data, whole), np.flatnonzero(rises), whole)
    direct = np.split(direct, np.searchsorted(data[direct], np.arange(1, 256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        bucket, start = waiting[byte], 0
        while start < len(bucket):  # a run of one byte adds to the bucket being read
            before = bucket[start][bucket[start] > 0] - 1
            before = before[data[before] == byte]
            if len(before):
                bucket.append(before)
            start += 1
        own = np.concatenate([*bucket, direct[byte]])
        out.append(own)
        before = own[own > 0] - 1
        before = before[data[before] > byte]
        if len(before):
            first = data[before]
            by = np.argsort(first, kind="stable")
            before, first = before[by], first[by]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(before, cuts):
                waiting[data[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each place of ``order`` has in common with the one before it, up to ``depth``."""
    blocks, shared = _blocks(data, depth + 8), np.zeros(len(order), np.int64)
    here, before, own = order[1:], order[:-1], shared[1:]
    for span, block in reversed(blocks):
        own += span * ((own + span <= depth) & (block[here + own] == block[before + own]))
    differ = blocks[0][1][here + own] ^ blocks[0][1][before + own]
    own += np.sum([differ >> np.uint64(64 - 8 * k) == 0 for k in range(1, 8)], axis=0)
    return np.minimum(shared, depth)
