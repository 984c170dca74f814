"""Join keys that guarantee a match between 64-bit fingerprints within a small Hamming distance.

The binary Golay code is perfect: each 23-bit word is within distance 3 of exactly one of its 4,096 codewords, the
word's *nearest codeword*. One or six codewords are within distance 4, and they include the nearest codeword of every
word one bit away. List decoding a segment to those codewords therefore tolerates one bit error.

A fingerprint is split into two such segments and two plain 9-bit segments. Every distribution of differing bits has a
*layout* that matches error-free segments exactly, decodes those with one error, and skips the rest. At distance 3 there
are ten layouts with keys of 30 bits or more, so unrelated fingerprints rarely collide even among billions.
"""

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np

CODE_BITS, CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
DECODING_RADIUS, MOST_NEARBY = 4, 6
SEGMENT_BITS = (CODE_BITS, CODE_BITS, 9, 9)
# Beyond this distance, every segment can have more errors than it tolerates.
MAX_DISTANCE = 5

# Segment match modes, from strictest to most tolerant.
EXACT, DECODED, SKIPPED = range(3)


def _syndromes(segments: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, CODE_BITS)):
        segments = segments ^ (segments >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return segments


def _error_patterns() -> np.ndarray:
    """Build a table of each syndrome's error patterns of up to four bits, sorted by weight and padded with -1."""
    positions = (
        bits
        for weight in range(DECODING_RADIUS + 1)
        for bits in combinations(range(CODE_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in positions])
    table = np.full((1 << CHECK_BITS, MOST_NEARBY), -1)
    counts = [0] * (1 << CHECK_BITS)
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


ERROR_PATTERNS = _error_patterns()


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within distance 4 of each segment, nearest first, padded with -1."""
    errors = ERROR_PATTERNS[_syndromes(segments)]
    return np.where(errors >= 0, (segments[:, None] ^ errors) >> CHECK_BITS, -1)


def layouts(distance: int) -> list[tuple[int, ...]]:
    """Return the strictest layout for each distribution of errors over segments, dropping any subsumed by another."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE}")

    def get_match_mode(n_errors: int, bits: int) -> int:
        return (
            EXACT
            if n_errors == 0
            else DECODED if (n_errors, bits) == (1, CODE_BITS) else SKIPPED
        )

    splits = (
        errors
        for errors in product(range(distance + 1), repeat=len(SEGMENT_BITS))
        if sum(errors) == distance
    )
    candidates = {tuple(map(get_match_mode, errors, SEGMENT_BITS)) for errors in splits}
    return sorted(
        a
        for a in candidates
        if not any(tuple(map(max, a, b)) == b for b in candidates - {a})
    )


def join_keys(
    fingerprints: np.ndarray, key_layouts: list[tuple[int, ...]], nearest_only: bool
) -> Iterator[tuple]:
    """Yield parallel arrays of join keys and their fingerprints for each layout.

    For two fingerprints within the layouts' distance, a key of one equals a nearest-codeword key of the other. The
    match is symmetric, so only keys greater than or equal to a fingerprint's own nearest-codeword key are emitted.
    """
    for layout_idx, layout in enumerate(key_layouts):
        source_idx = np.arange(len(fingerprints))
        keys = nearest_keys = np.full(len(fingerprints), layout_idx)
        shift = 0
        for bits, mode in zip(SEGMENT_BITS, layout):
            segments = fingerprints >> shift & (1 << bits) - 1
            shift += bits
            if mode == SKIPPED:
                continue
            values, width = (
                (segments[:, None], bits)
                if mode == EXACT
                else (nearby_codewords(segments), 12)
            )
            row, col = np.nonzero(
                values[source_idx, : 1 if nearest_only else None] >= 0
            )
            source_idx = source_idx[row]
            keys = keys[row] << width | values[source_idx, col]
            nearest_keys = nearest_keys << width | values[:, 0]
        emit_mask = keys >= nearest_keys[source_idx]
        yield keys[emit_mask], fingerprints[source_idx[emit_mask]]
