"""CRC-32 of many byte stretches at once.

The checksum is linear: every byte contributes a value that depends only on the byte
and on how far it stands from the end, and these values are XORed.  They are looked up
in a table for distances below ``BLOCK``; longer stretches are cut into blocks whose
checksums are folded one after another.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
SLAB_BLOCKS = 1 << 17
ONES = np.uint32(0xFFFFFFFF)


def _shifted(register: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The register after one more zero byte."""
    return register >> np.uint32(8) ^ table[register & np.uint32(255)]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Contribution of every byte at every distance from the end, and of the start value for every length."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> np.uint32(1) ^ np.uint32(0xEDB88320) * (table & np.uint32(1))
    places, starts = [table], [np.array([ONES])]
    for _ in range(BLOCK):
        places.append(_shifted(places[-1], table))
        starts.append(_shifted(starts[-1], table))
    return np.stack(places[:BLOCK]), np.concatenate(starts)


PLACES, STARTS = _tables()


def _block_sums(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XOR of the contributions of the bytes of every block of 1 to ``BLOCK`` bytes."""
    sums = np.empty(len(start), dtype=np.uint32)
    for at in range(0, len(start), SLAB_BLOCKS):
        some, sizes = start[at : at + SLAB_BLOCKS], size[at : at + SLAB_BLOCKS]
        first = np.cumsum(sizes) - sizes
        offset = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        value = data[np.repeat(some, sizes) + offset]
        from_end = np.repeat(sizes, sizes) - 1 - offset
        sums[at : at + SLAB_BLOCKS] = np.bitwise_xor.reduceat(PLACES[from_end, value], first)
    return sums


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of data[start[k]:end[k]] for every k; stretches may overlap but are not empty."""
    if not len(start):
        return np.zeros(0, dtype=np.uint32)
    blocks = (end - start + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    head = end - start - (blocks - 1) * BLOCK
    number = np.arange(int(blocks.sum())) - np.repeat(first, blocks)
    size = np.where(number == 0, np.repeat(head, blocks), BLOCK)
    begin = np.repeat(start, blocks) + np.where(number == 0, 0, np.repeat(head, blocks) + (number - 1) * BLOCK)
    sums = _block_sums(data, begin, size)
    register = STARTS[head] ^ sums[first]
    longer, k = np.flatnonzero(blocks > 1), 1
    while len(longer):
        old = register[longer]
        moved = sums[first[longer] + k]
        for byte in range(4):
            moved = moved ^ PLACES[BLOCK - 1 - byte, old >> np.uint32(8 * byte) & np.uint32(255)]
        register[longer] = moved
        k += 1
        longer = longer[blocks[longer] > k]
    return register ^ ONES
