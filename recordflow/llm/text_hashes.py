"""Hashes of words and substrings over Arrow batches of texts, with numpy.

The bytes of many texts are hashed at once: running sums of byte codes times
powers of an odd base give the hash of any stretch of bytes in constant time.
Equal stretches have equal hashes wherever they stand; different ones differ
but for chance collisions of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = (1 << 20) - 1
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A-Z in lower case; 0 for every other ASCII byte that is neither letter nor digit.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)],
                      dtype=np.uint8)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mixed_bits((np.arange(256, dtype=np.uint64) + np.uint64(1)) * BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(size, BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers, at least, of the base and of its inverse."""
    return _powers(1 << max(16, int(size - 1).bit_length()))


class Block(NamedTuple):
    """Bytes of the texts ``first``, ``first + 1``, ... of a batch; text i
    spans ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in blocks of about ``most`` bytes; a longer text is a block
    of its own.  Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, chars = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(chars, np.uint8) if chars is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums that ``stretch_hashes`` takes differences of."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes) + 1)[0][:len(codes)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every stretch from a start to an end."""
    return mixed_bits((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


class Words(NamedTuple):
    """Words of a block: text they stand in, first byte, byte after the last,
    and hash of the lower-case word."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray


def words(block: Block) -> Words:
    """Words: runs of letters, digits and non-ASCII characters."""
    low = WORD_BYTES[block.data]
    inside = low != 0
    edge = np.zeros(len(low) + 1, bool)
    edge[block.offsets] = True
    before, after = np.zeros(len(low), bool), np.zeros(len(low), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    text = np.searchsorted(block.offsets, start, "right") - 1
    sums = running_sums(CODES[low])
    return Words(text, start, end, stretch_hashes(sums, start, end), sums)


def window_hashes(hashes: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, and the text each stands in.
    A text of fewer words has one window with all of them; one without words
    has none.  Windows are in text order; window j of a text starts at its
    word j."""
    count = np.bincount(text, minlength=n_texts)
    begin = np.concatenate([[0], np.cumsum(count)])[:-1]
    windows = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    owner = np.repeat(np.arange(n_texts), windows)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + begin[owner]
    end = np.minimum(start + size, (begin + count)[owner])
    return stretch_hashes(running_sums(hashes), start, end), owner
