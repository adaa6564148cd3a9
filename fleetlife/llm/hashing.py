"""XXH64 of many byte ranges at once."""

from __future__ import annotations

import numpy as np

#: The five primes of the XXH64 definition.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _mix(state, lane: np.ndarray) -> np.ndarray:
    return _turn(state + lane * P2, 31) * P1


def xxh64_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """The XXH64 of ``data[start:end]`` for each range of a byte array. Ranges of one length are hashed together."""
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
        two = padded[:-1] | padded[1:] << np.uint64(8)
        four = two[:-2] | two[2:] << np.uint64(16)
        eight = four[:-4] | four[4:] << np.uint64(32)
        lengths = ends - starts
        order = np.argsort(lengths.astype(np.uint16) if lengths.size and lengths.max() < 65536 else lengths, kind="stable")
        out = np.empty(starts.size, np.uint64)
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if not group.size:
                continue
            at, length = starts[group], int(lengths[group[0]])
            end = at + length
            h = np.full(group.size, seed + P5)
            if length >= 32:
                lanes = [np.full(group.size, v) for v in (seed + P1 + P2, seed + P2, seed, seed - P1)]
                for _ in range(length // 32):
                    lanes = [_mix(v, eight[at + 8 * k]) for k, v in enumerate(lanes)]
                    at = at + 32
                h = sum((_turn(v, r) for v, r in zip(lanes[1:], (7, 12, 18))), _turn(lanes[0], 1))
                for v in lanes:
                    h = (h ^ _mix(np.uint64(0), v)) * P1 + P4
            h = h + np.uint64(length)
            for _ in range(length % 32 // 8):
                h = _turn(h ^ _mix(np.uint64(0), eight[at]), 27) * P1 + P4
                at = at + 8
            if length % 8 >= 4:
                h = _turn(h ^ four[at] * P1, 23) * P2 + P3
                at = at + 4
            for k in range(length % 4):
                h = _turn(h ^ padded[end - length % 4 + k] * P5, 11) * P1
            h = (h ^ h >> np.uint64(33)) * P2
            h = (h ^ h >> np.uint64(29)) * P3
            out[group] = h ^ h >> np.uint64(32)
        return out
