"""Fingerprint sliding windows by winnowing, so identical windows always share a hash and adjacent ones usually do.

A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed, shorter length (Schleimer, Wilkerson
and Aiken, 2003). It depends only on the window's content, so a window with a unique anchor cannot have duplicates, and
grouping by anchor colocates all copies of a window. Hash collisions cause false positives but never false negatives.
"""

from itertools import pairwise

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
# Process long sequences in chunks of this many windows so the arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 15


def _doubling_steps(width: int) -> list[int]:
    """Return the offsets at which to combine pairs of values to grow a sliding window from 1 to ``width``."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a signed 64-bit hash for each sliding window of ``width`` symbols."""
    hashes = symbols.astype(np.uint64)
    for power, step in enumerate(_doubling_steps(width)):
        hashes = (
            hashes[:-step] * np.uint64(pow(MULTIPLIER, 1 << power, 1 << 64))
            + hashes[step:]
        )
    return hashes.view(np.int64)


def anchored_pieces(
    symbols: np.ndarray, window: int, anchor_length: int
) -> tuple[list[int], list[int], list[int]]:
    """Split a sequence into overlapping pieces and return their anchors, starts and ends.

    Each window belongs to exactly one piece and shares its anchor. A piece is shorter than two windows. If a window
    occurs twice, so does its anchor, even when the occurrences overlap.
    """
    anchors, starts, ends = [], [], []
    for offset in range(0, len(symbols) - window + 1, CHUNK_SIZE):
        hashes = min_hashes = window_hashes(
            symbols[offset : offset + CHUNK_SIZE + window - 1], anchor_length
        )
        for step in _doubling_steps(window - anchor_length + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        boundaries = [
            0,
            *_find_piece_boundaries(hashes, min_hashes).tolist(),
            len(min_hashes),
        ]
        piece_starts = [
            piece_start
            for start, end in pairwise(boundaries)
            for piece_start in range(start, end, window)
        ]
        anchors += min_hashes[piece_starts].tolist()
        starts += [offset + piece_start for piece_start in piece_starts]
        ends += [
            offset + next_start + window - 1
            for next_start in (*piece_starts[1:], len(min_hashes))
        ]
    return anchors, starts, ends


def _find_piece_boundaries(hashes: np.ndarray, min_hashes: np.ndarray) -> np.ndarray:
    """Return the window indices where the anchor changes or, once per run, moves to a second occurrence of itself."""
    same_anchor = min_hashes[1:] == min_hashes[:-1]
    changes = np.flatnonzero(~same_anchor)
    recurrences = np.flatnonzero(
        same_anchor & (hashes[: len(same_anchor)] == min_hashes[1:])
    )
    if len(recurrences):
        _, first_of_run = np.unique(
            np.searchsorted(changes, recurrences), return_index=True
        )
        changes = np.union1d(changes, recurrences[first_of_run])
    return changes + 1
