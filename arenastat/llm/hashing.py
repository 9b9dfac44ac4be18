"""Word and substring hashes over whole Arrow text columns, with numpy.

A text column is one run of UTF-8 bytes plus offsets, so a whole batch of texts is hashed
at once.  The hash of a substring joins two polynomials over random byte codes modulo the prime
2**31 - 1, read off prefix sums: equal substrings hash alike wherever they stand, and no
pattern of bytes makes different ones collide more often than chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """n fixed pseudo-random 64-bit numbers, the same on every executor."""
    return mix((np.arange(1, n + 1, dtype=U) + U(salt * 1_000_003)) * U(_BASE))


_PRIME = U(2**31 - 1)
_CODES = [seeds(256, salt) % _PRIME for salt in (0, 1)]
_FOLDED = [codes.copy() for codes in _CODES]
for _codes in _FOLDED:
    _codes[65:91] = _codes[97:123]  # A-Z count as a-z
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(_SEPARATORS)] = False
_IS_LETTER = np.array([c > 127 or chr(c).isalnum() for c in range(256)])


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, for x below 2**63."""
    for _ in range(2):
        x = (x & _PRIME) + (x >> U(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


class PrimePowers:
    """Powers of two bases, and of their inverses, modulo the prime; grown on demand."""

    bases = (0x2A4F9C31, 0x5D1B3E87)
    up = down = [np.ones(1, np.uint32)] * 2

    @classmethod
    def grow(cls, n: int) -> None:
        if len(cls.up[0]) < n:
            size = max(n, 1 << 20)
            cls.up = [cls._powers(base, size) for base in cls.bases]
            cls.down = [cls._powers(pow(base, -1, int(_PRIME)), size) for base in cls.bases]

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        out, known = np.ones(size, np.uint32), 1
        while known < size:
            more = min(known, size - known)
            out[known : known + more] = _reduce(out[:more] * U(pow(base, known, int(_PRIME))))
            known += more
        return out


class Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, U)
    down = np.ones(1, U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 20)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, U)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))
        return cls.up[:n], cls.down[:n]


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text or binary column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if large else np.int32
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = 1 << 18, texts: int = 1000) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``texts`` whole texts and ``limit`` bytes; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), first + texts)
        yield first, end
        first = end


def prefix_sums(data: np.ndarray, folded: bool = False) -> np.ndarray:
    """Sums, a row for each base, from which ``substring_hash`` reads any substring's hash."""
    PrimePowers.grow(len(data) + 1)
    out = np.zeros((2, len(data) + 1), np.uint32)
    for sums, codes, up in zip(out, _FOLDED if folded else _CODES, PrimePowers.up):
        sums[1:] = _reduce(np.cumsum(_reduce(codes[data] * up[: len(data)])))
    return out


def substring_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end)."""
    high, low = (_reduce((x[end] + _PRIME - x[start]) * down[start]) for x, down in zip(sums, PrimePowers.down))
    return mix(high << U(31) | low)


@dataclass
class Words:
    """The words of a batch of texts: text index, byte range and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, whole) for the ``size`` words from each word on; whole: all in one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, U), np.zeros(0, bool)
        out = self.hash[:n].copy()
        for i in range(1, size):
            out ^= out >> U(29)
            out *= U(_BASE)
            out += self.hash[i : n + i]
        return mix(out), self.text[:n] == self.text[size - 1 :]


def words(data: np.ndarray, offsets: np.ndarray, folded: bool = False, letters: bool = False) -> Words:
    """Words are runs of bytes other than space and the controls 9 to 13.

    folded: A-Z count as a-z in the hashes.  letters: ASCII punctuation separates words too.
    """
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, U))
    inside = (_IS_LETTER if letters else _IS_WORD)[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, substring_hash(prefix_sums(data, folded), start, end))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling the covered width."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[: len(out) - step], out[step:])
        covered += step
    return out
