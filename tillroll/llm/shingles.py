"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np

_draws = np.random.default_rng(11)
_BYTES = _draws.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their sums and ranges behave like random ones."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = bytes(byte in b"\t\n\v\f\r " for byte in range(256))
# Powers for texts of usual length; longer ones make their own.
_USUAL = 2**16
_UP, _DOWN = _powers(_USUAL), _powers(_USUAL, _INVERSE)


def _hashes(values: np.ndarray, starts: np.ndarray | slice,
            ends: np.ndarray | slice) -> np.ndarray:
    """The hash of each run of ``values``, a polynomial in their places in the run.

    It is the difference of two running sums, moved back to the start of the run,
    so the cost does not grow with the length of the runs.
    """
    n = len(values)
    up, down = (_UP, _DOWN) if n <= _USUAL else (_powers(n), _powers(n, _INVERSE))
    sums = np.zeros(n + 1, np.uint64)
    np.add.accumulate(values * up[:n], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts] * _BASE


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word, with A-Z in lower case; words end at ASCII white space."""
    letters = b" " + text.encode("utf-8", "surrogatepass").lower() + b" "
    space = np.frombuffer(letters.translate(_SPACE), np.bool_)
    edges = np.flatnonzero(space[1:] != space[:-1])
    # A byte is always in range, so there is nothing to check or clip.
    values = _BYTES.take(np.frombuffer(letters, np.uint8, offset=1), mode="clip")
    return mixed(_hashes(values, edges[::2], edges[1::2]))


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, in order.

    A text with fewer words has one shingle, of all its words, and a text
    without words has none.
    """
    return run_hashes(word_hashes(text), size)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """``shingle_hashes`` of a text whose word hashes are known."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    return mixed(_hashes(words, slice(n), slice(size, size + n)) + np.uint64(size))


def joint_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range of ``values``, by their order and number."""
    return mixed(_hashes(values, starts, ends) + (ends - starts).astype(np.uint64))
