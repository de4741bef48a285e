"""Elias-Fano sequences over numpy arrays, for vectorised search in memory-mapped files."""

from __future__ import annotations

import numpy as np


def _padding(width: int) -> int:
    """Empty rows after the low parts, so that 8 bytes can be read from the start of each."""
    return -(-8 // width) if width else 0


def encode(values: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Sorted numbers below ``2 ** bits``: low bytes as they are, high parts in unary with a directory."""
    n = len(values)
    low_bytes = max(0, -(-(bits - max(n, 1).bit_length() + 1) // 8))
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64) if low_bytes < 8 else np.zeros(n, np.int64)
    unary = np.zeros(-(-(n + (1 << max(0, bits - 8 * low_bytes)) + 1) // 64) * 64, np.uint8)
    unary[high + np.arange(n)] = 1
    upper = np.packbits(unary)
    zeros = 64 - unary.reshape(-1, 64).sum(axis=1, dtype=np.int64)
    lows = np.zeros((n + _padding(low_bytes), low_bytes), np.uint8)
    for b in range(low_bytes):
        lows[:n, b] = values >> np.uint64(8 * b) & np.uint64(255)
    return {"upper": upper, "zeros": np.concatenate(([0], np.cumsum(zeros))).astype(np.int64), "lows": lows}


# Per byte: how many zeros it holds, and where its first, second and further zeros are.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_ZEROS = (8 - _BITS.sum(axis=1)).astype(np.uint8)
_PLACES = np.argsort(_BITS, axis=1, kind="stable").astype(np.uint8)


def _ones_before_zero(part: dict[str, np.ndarray], k: np.ndarray) -> np.ndarray:
    """Number of elements before the k-th zero (from 0) of the unary part."""
    word = np.searchsorted(part["zeros"], k, side="right") - 1
    left, row = k - part["zeros"][word], np.arange(len(k))
    window = part["upper"].reshape(-1, 8)[word]
    upto = np.cumsum(_ZEROS[window], axis=1, dtype=np.uint8)
    byte = (upto <= left[:, None]).sum(axis=1)
    found = window[row, byte]
    return 64 * word + 8 * byte + _PLACES[found, left - upto[row, byte] + _ZEROS[found]] - k


def _lows(part: dict[str, np.ndarray]) -> np.ndarray:
    """The low parts as overlapping 8-byte numbers, of which only the first ``width`` bytes count."""
    lows = part["lows"]
    width = lows.shape[1]
    return np.lib.stride_tricks.as_strided(lows.reshape(-1)[:8].view("<u8"), (len(lows) - _padding(width),), (width,))


def find(part: dict[str, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted number, or -1: a successor search within the numbers of equal high part."""
    width = part["lows"].shape[1]
    high = (wanted >> np.uint64(8 * width)).astype(np.int64)
    start = np.where(high > 0, _ones_before_zero(part, np.maximum(high - 1, 0)), 0)
    stop = _ones_before_zero(part, high)
    if not width:
        return np.where(start < stop, start, -1)
    lows, mask = _lows(part), np.uint64((1 << 8 * width) - 1)
    found, todo = np.full(len(wanted), -1), np.flatnonzero(start < stop)
    start, stop, target = start[todo], stop[todo], wanted[todo] & mask
    while len(todo):
        middle = (start + stop) >> 1
        value = lows[middle] & mask
        less, hit = value < target, value == target
        found[todo[hit]] = middle[hit]
        start, stop = np.where(less, middle + 1, start), np.where(less, stop, middle)
        on = np.flatnonzero(~hit & (start < stop))
        todo, start, stop, target = todo[on], start[on], stop[on], target[on]
    return found
