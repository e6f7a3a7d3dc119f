"""Hashes of words and of runs of words, for whole batches of texts at once.

Words are ``[^\\x20\\x09-\\x0D]+``, unchanged.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE, _STEP, _MIX = 0xD6E8FEB86659FD93, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes hashed in one go; a longer text is still hashed whole.
_BLOCK = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(_MIX)
    return values ^ values >> np.uint64(29)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, base, np.uint64))) for base in (_BASE, inverse))


def _hash_block(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    size = max(_BLOCK, 1 << int(len(data)).bit_length())
    powers, inverses = _powers(size)
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)])
    border = np.flatnonzero(np.diff(_SPACE[data]))  # the last byte before each change
    starts, ends = border[::2], border[1::2]
    hashes = mixed((total[ends] - total[starts]) * inverses[starts])
    stops = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.searchsorted(starts, stops)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words in a row, and where each text's words end."""
    hashes, stops, block, size, total = [], [], [], 0, 0
    for at, text in enumerate(texts):
        block.append((text or "").encode())
        size += len(block[-1]) + 1
        if size >= _BLOCK // 2 or at == len(texts) - 1:
            found, ends = _hash_block(block)
            hashes.append(found)
            stops.append(ends + total)
            total, block, size = total + len(found), [], 0
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(stops)


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values, by the place it starts at."""
    runs = len(hashes) - size + 1
    if runs <= 0:
        return np.zeros(0, np.uint64)
    result, have, block, width = np.zeros(runs, np.uint64), 0, hashes, 1
    while True:
        factor = np.uint64(pow(_STEP, width, 1 << 64))
        if size & width:
            result = result * factor + block[have:have + runs]
            have += width
        if have == size:
            return mixed(result)
        block, width = block[:-width] * factor + block[width:], 2 * width


def places_in_texts(stops: np.ndarray) -> np.ndarray:
    """For all words in a row, the place in their own text."""
    lengths = np.diff(np.append(0, stops))
    return np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - lengths, lengths)


def whole_windows(stops: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie in one text."""
    lengths = np.diff(np.append(0, stops))
    left = np.repeat(stops, lengths) - np.arange(stops[-1] if len(stops) else 0)
    return left[:max(0, len(left) - size + 1)] >= size
