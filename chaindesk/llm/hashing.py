"""64-bit hashes of words and n-grams, deterministic across machines and runs."""

from collections.abc import Sequence

import numpy as np
import xxhash

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_byte_strings(byte_strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per n-gram of word hashes, or an empty array if there are fewer than ``n`` words."""
    count = max(0, len(word_hashes) - n + 1)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = (hashes ^ (hashes >> 32)) * _GOLDEN_GAMMA + word_hashes[
            offset : offset + count
        ]
    return hashes
