"""HyperMinHash sketches (Yu and Weber, 2017): MinHash values stored as 16-bit floating-point numbers.

The leading bits of a hash select one of 256 buckets. Each register encodes its bucket's minimum hash as the position
of the first set bit in the remaining bits, plus the ten mantissa bits after it. The register of an empty bucket is 0.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from chaindesk.llm.hashing import mix64

_BUCKET_BITS, _MANTISSA_BITS = 8, 10
NUM_REGISTERS = 1 << _BUCKET_BITS
# Number of hash bits that a float64 represents exactly.
_FRACTION_BITS = 53
# The probability of underestimating by this many standard errors is about one in ten million.
_STANDARD_ERRORS = 5.5

# For each bucket, the order in which to probe other buckets for a register when it is empty.
_DENSIFICATION_ORDER = (
    mix64(np.arange(NUM_REGISTERS**2, dtype=np.uint64))
    .reshape(NUM_REGISTERS, -1)
    .argsort()
    .astype(np.uint8)
)


def build_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted array of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = rows * NUM_REGISTERS + (hashes >> (64 - _BUCKET_BITS)).astype(
        np.int64
    )
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))

    fraction = np.maximum(
        (hashes[min_indices] << _BUCKET_BITS) >> (64 - _FRACTION_BITS), 1
    )
    significand, bit_length = np.frexp(fraction.astype(np.float64))
    leading_zeros = _FRACTION_BITS - bit_length
    mantissa = np.ldexp(2 * significand - 1, _MANTISSA_BITS).astype(np.int64)

    registers = np.zeros(len(hash_sets) * NUM_REGISTERS, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(len(hash_sets), NUM_REGISTERS)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH key per band of ``band_size`` registers in each sketch. Keys are seeded with the band index."""
    bands = _densify(registers).reshape(len(registers), -1, band_size)
    keys = mix64(np.arange(bands.shape[1], dtype=np.uint64))
    for offset in range(band_size):
        keys = mix64(keys + bands[:, :, offset])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket and fill empty ones from other buckets, so short texts do not all collide."""
    tagged = registers | np.arange(NUM_REGISTERS, dtype=np.uint64) << 16
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for attempt in range(NUM_REGISTERS):
        if not len(rows):
            break
        source_buckets = _DENSIFICATION_ORDER[buckets, attempt]
        found = registers[rows, source_buckets] != 0
        tagged[rows[found], buckets[found]] = tagged[rows[found], source_buckets[found]]
        rows, buckets = rows[~found], buckets[~found]
    return tagged


def min_shared_bands(
    similarity: float, band_size: int, false_negative_rate: float
) -> int:
    """Return a lower bound on the bands shared by two sets of this similarity, at the given false negative rate."""
    num_bands = NUM_REGISTERS // band_size
    match_prob = similarity**band_size
    cdf = accumulate(
        math.comb(num_bands, n) * match_prob**n * (1 - match_prob) ** (num_bands - n)
        for n in range(num_bands)
    )
    return sum(prob <= false_negative_rate for prob in cdf)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions from mantissa truncation for disjoint sets of these sizes."""
    distinct_sizes, inverse = np.unique(other_sizes, return_inverse=True)
    rate = size / NUM_REGISTERS
    other_rate = distinct_sizes / NUM_REGISTERS
    lower_bounds = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    survival_prob = np.exp(-np.outer(rate + other_rate, lower_bounds))
    mean_cell_width = (survival_prob - survival_prob**2) @ np.ldexp(
        lower_bounds, -_MANTISSA_BITS
    )
    return (NUM_REGISTERS * rate * other_rate / (rate + other_rate) * mean_cell_width)[
        inverse
    ]


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates of a non-empty set against others, and the register count for each."""
    occupied = registers != 0
    num_matching = np.count_nonzero((other_registers == registers) & occupied, axis=1)
    num_occupied = np.count_nonzero((other_registers != 0) | occupied, axis=1)
    return (
        num_matching - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def may_reach_similarity(
    estimates: np.ndarray, num_occupied: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each true similarity could reach the threshold, allowing for estimation error."""
    return (
        estimates
        >= threshold
        - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 1 / num_occupied
    )
