"""64-bit hashes of all words of a text, worked out on whole arrays."""

from __future__ import annotations

import numpy as np

from orderflow.llm.contamination import WORD_BYTES

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < length:
        for name, factor in (("up", BASE), ("down", INVERSE)):
            steps = np.full(2 * length, factor)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_words(text: bytes, letters_of: bytes = WORD_BYTES) -> np.ndarray:
    """A hash for each word of a text, in order; ``letters_of`` maps bytes to letters, and to spaces between words."""
    letters = np.frombuffer(bytes(text).translate(letters_of), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letters != 32, [False]))))
    up, down = _power(len(letters) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(LETTERS[letters] * up[: len(letters)], dtype=np.uint64)))
    return mix((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]])


def shingles(text: bytes, words: int) -> np.ndarray:
    """A hash for each run of so many words; a shorter text is one run."""
    hashes = hash_words(text)
    words = min(words, len(hashes))
    if not words:
        return hashes
    found = np.zeros(len(hashes) - words + 1, np.uint64)
    for place in range(words):
        found = mix(found + hashes[place: place + len(found)])
    return found
