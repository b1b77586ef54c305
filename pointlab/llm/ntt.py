"""Exact pattern matching by convolution, using number-theoretic transforms (NTTs).

A block matches at an offset if its sum of squared differences from the window is zero there. That sum
expands to two sums of squares minus twice a cross-correlation, which the NTT computes for all offsets
at once. All arithmetic is on integers modulo a prime, so there is no rounding error.

Sequences are stored as matrix columns, so each butterfly operation is vectorised across them.
"""

import numpy as np

# Primes of the form c * 2^k + 1, each with a primitive root. They are small enough that sums accumulated over
# all NTT stages can be multiplied once more without overflowing 64 bits, so the sums need no reduction.
PRIMES = ((469_762_049, 3), (167_772_161, 3), (754_974_721, 11))
MAX_SIZE = 1 << 24


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of where each block matches its window, with one row per offset and one column per block.

    Symbols must be in [0, 2^30), and the window length must be a power of two. A sum is exactly
    zero if it is zero modulo primes whose product exceeds it. Blocks with no match modulo one prime
    are skipped for the remaining primes.
    """
    matches = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    remaining_bound = (
        len(blocks) * int(max(blocks.max(initial=0), windows.max(initial=0))) ** 2
    )
    candidates = np.arange(blocks.shape[1])
    for prime, root in PRIMES:
        if not remaining_bound or not len(candidates):
            break
        is_zero = squared_differences(blocks, windows, prime, root) == 0
        matches[:, candidates] &= is_zero
        has_zero = is_zero.any(axis=0)
        candidates = candidates[has_zero]
        blocks = blocks[:, has_zero]
        windows = windows[:, has_zero]
        remaining_bound //= prime
    return matches


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, root: int
) -> np.ndarray:
    """Return the sum of squared differences between each block and its window at every offset, modulo `prime`."""
    block_size = len(blocks)
    window_size = len(windows)
    if window_size > MAX_SIZE:
        raise ValueError(
            f"The primes allow no transform of more than {MAX_SIZE} symbols."
        )
    root_of_unity = pow(root, (prime - 1) // window_size, prime)
    twiddles = _powers(root_of_unity, window_size // 2, prime)
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:block_size] = blocks[::-1]
    spectrum = _reduce_mod(
        transform(reversed_blocks, twiddles, prime)
        * transform(windows, twiddles, prime),
        prime,
    )
    # A second forward transform gives the convolution in reverse order, scaled by `window_size`.
    correlation = transform(spectrum, twiddles, prime)[
        -np.arange(block_size - 1, window_size)
    ]

    prefix_sums = np.zeros((window_size + 1, windows.shape[1]), np.int64)
    np.cumsum(_reduce_mod(windows * windows, prime), axis=0, out=prefix_sums[1:])
    sum_squares = (
        prefix_sums[block_size:]
        - prefix_sums[:-block_size]
        + _reduce_mod(blocks * blocks, prime).sum(axis=0)
    )
    return _reduce_mod(
        sum_squares - correlation * (2 * pow(window_size, -1, prime)), prime
    )


def transform(values: np.ndarray, twiddles: np.ndarray, prime: int) -> np.ndarray:
    """Compute the NTT of each length-n column. `twiddles` holds the first n / 2 powers of an n-th root of unity."""
    size = len(values)
    stage = values.reshape(1, -1)
    while len(stage) < size:
        stage_size, half = len(stage), stage.shape[1] // 2
        even, odd = stage[:, :half], stage[:, half:]
        if stage_size > 1:
            odd = _reduce_mod(odd * twiddles[:: size // (2 * stage_size), None], prime)
        stage = np.empty((2 * stage_size, half), np.int64)
        np.add(even, odd, out=stage[:stage_size])
        np.subtract(even, odd, out=stage[stage_size:])
    return _reduce_mod(stage, prime)


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    """Return the first `count` powers of `base` modulo `prime`, as residues centred on zero."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return np.where(powers > prime // 2, powers - prime, powers)


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce `values` modulo `prime` in place. In NumPy, division by a constant is several times faster than `%`."""
    multiples = values // prime
    multiples *= prime
    values -= multiples
    return values
