"""Words, lines and their hashes for many texts at once, on UTF-8 bytes with numpy.

The functions work on the buffer of an Arrow string column, so no Python object
is made for each word.  Hashes have 64 bits: two different words of a corpus
share one with a chance of about n * n / 2**65 for n distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEWLINE = 0x0A
_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWER_BITS = 16


def _mask(values) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


#: Bytes that separate words: the blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = _mask(_SPACES)
#: Separators for words without punctuation: every ASCII character but letters and digits.
NON_ALNUM = _mask(b for b in range(128) if not chr(b).isalnum())


def _powers() -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(1 << _POWER_BITS, _BASE, np.uint64))


_POWERS = _powers()


def byte_codes(zero: np.ndarray, fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; 0 for the bytes in ``zero``.

    ``fold_case`` gives A-Z the codes of a-z.
    """
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return np.where(zero, np.uint64(0), codes)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def segment_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray,
                   limit: int = 1 << 20) -> np.ndarray:
    """Hash of the bytes from each start to the next; bytes with code 0 don't count."""
    out = np.empty(len(starts), np.uint64)
    bounds = np.append(starts, len(data))
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, "right")) - 1)
        lo, hi = bounds[i], bounds[j]
        at = bounds[i:j] - lo
        within = np.arange(hi - lo, dtype=np.int32) - np.repeat(at, np.diff(bounds[i:j + 1])).astype(np.int32)
        value = codes[data[lo:hi]] * _POWERS[within & ((1 << _POWER_BITS) - 1)]
        out[i:j] = np.add.reduceat(value, at)
        i = j
    return mix(out)


@dataclass
class Words:
    """The words of many texts in order: text index, byte span and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.text)


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE,
          fold_case: bool = False) -> Words:
    """Cut texts at ``separators`` and hash each word."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    begins, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end,
                 segment_hashes(data, start, byte_codes(separators, fold_case)))


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, start and hash of each line; a line ends at a line feed or the text's end.

    An empty last line is left out.
    """
    first = np.zeros(len(data), bool)
    first[1:] = data[:-1] == NEWLINE
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    start = np.flatnonzero(first)
    zero = _mask([NEWLINE])
    return np.searchsorted(offsets, start, "right") - 1, start, segment_hashes(data, start, byte_codes(zero, False))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value per byte (or per word, with offsets in words) over each text."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x100000001B3) + hashes[k:k + n]
    return mix(out)
