"""Polynomial substring hashes modulo 2^64, computed in a single pass over the sequence (Karp and Rabin, 1987)."""

from functools import lru_cache

import numpy as np

# The base must be odd to be invertible modulo 2^64. This value is 2^64 divided by the golden ratio.
BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 1 << 20


class PrefixHashes:
    """Prefix hashes of a sequence of unsigned integers. Substring hashes derive from the difference of two prefixes."""

    def __init__(self, symbols: np.ndarray, base: int = BASE):
        self.base = base
        self.powers = _get_powers(base, len(symbols) + 1)
        self.prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.powers[1:], out=self.prefixes[1:])

    def rolling(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of `length` symbols."""
        hashes = self.prefixes[length:] - self.prefixes[:-length]
        hashes *= _get_powers(pow(self.base, -1, 1 << 64), len(hashes))
        return hashes

    def agree(
        self,
        left_starts: np.ndarray,
        right_starts: np.ndarray,
        length: np.ndarray | int,
    ) -> np.ndarray:
        """Return whether the substrings of `length` symbols at each pair of start offsets have equal hashes."""
        left, right = (
            self.prefixes[start + length] - self.prefixes[start]
            for start in (left_starts, right_starts)
        )
        return left * self.powers[right_starts] == right * self.powers[left_starts]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that any of the 64 output bits can be used on its own."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(BASE)
    return hashes ^ (hashes >> 32)


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _get_cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else _compute_powers(base, count)
    )


@lru_cache(maxsize=2)
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _POWER_CACHE_SIZE)


def _compute_powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)
