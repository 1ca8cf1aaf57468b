"""Deterministic pseudo-random numbers.

Each value is a hash of a seed, a salt and the row key. Unlike ``rand()``, it is independent of
partitioning and row order, and is stable across task retries.
"""

import numpy as np

DEFAULT_SEED = 42


def draw(seed: int, salt: str, *keys: str) -> str:
    """Return SQL for a uniformly distributed random 64-bit integer."""
    return f"xxhash64({int(seed)}L, '{salt}', {', '.join(keys)})"


def random_int_sql(upper_bound: str | int, seed: int, salt: str, *keys: str) -> str:
    """Return SQL for a random integer in [0, ``upper_bound``)."""
    return f"pmod({draw(seed, salt, *keys)}, {upper_bound})"


def random_fraction_sql(seed: int, salt: str, *keys: str) -> str:
    """Return SQL for a random double in [0, 1)."""
    return f"(shiftrightunsigned({draw(seed, salt, *keys)}, 11) / {1 << 53}D)"


def random_uint64_array(*keys) -> np.ndarray:
    """Generate random uint64 values inside a task, one per element of the NumPy-broadcast integer ``keys``."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        # The SplitMix64 step of Steele, Lea and Flood (2014).
        state = state ^ np.asarray(key).astype(np.uint64)
        state += np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        state ^= state >> np.uint64(31)
    return state
