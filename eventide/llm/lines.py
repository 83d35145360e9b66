"""Lines and words as the corpus operators see them."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

WHITE_SPACE = " \t\n\v\f\r"


def hashes(values: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each value, the same in every process."""
    if not values:
        return np.empty(0, np.uint64)
    array = np.empty(len(values), dtype=object)
    array[:] = values
    return hash_array(array, categorize=False)


def line_key(line: str) -> str:
    """A line without surrounding white space, with A-Z in lower case."""
    return line.strip(WHITE_SPACE).encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words(text: str | None) -> list[bytes]:
    """The text's words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of the whole sequence where it is shorter."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    size = min(size, n)
    total = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += word_hashes[i : n - size + 1 + i]
        total ^= total >> np.uint64(31)
    return total * np.uint64(0xBF58476D1CE4E5B9)
