"""Word shingles of whole texts as 64-bit hashes, computed with numpy over many texts at once.

Words are the runs of bytes other than ASCII white space, with A-Z lower-cased.
A text's set holds its distinct runs of ``width`` words; a shorter text counts as
one run; a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are hashed in groups of about this many bytes, which bounds the working arrays.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same on every machine."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = constants(256, 1)
    values[65:91] = values[97:123]
    values[_WHITE] = 0
    return values


_VALUES = _byte_values()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word of ``data``, from one prefix sum over its bytes."""
    codes = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], ~_WHITE[codes], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(codes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[codes] * power[:len(codes)])))
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def text_groups(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in groups of about ``GROUP_BYTES``; null counts as empty."""
    group, size = [], 0
    for text in texts:
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if group and size + len(data) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield group


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words."""
    factors = constants(width + 1, 2)
    for group in text_groups(texts):
        starts, words = word_hashes(b"\n".join(group))
        offsets = np.cumsum([0] + [len(data) + 1 for data in group])
        bounds = np.searchsorted(starts, offsets)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(width):
            runs += words[k:k + n] * factors[k]
        runs = mix(runs)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= width:
                yield np.unique(runs[first:last - width + 1])
            elif last > first:
                short = np.sum(words[first:last] * factors[:last - first], dtype=np.uint64, keepdims=True)
                yield mix(short + factors[width:] * np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)
