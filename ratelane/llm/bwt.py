"""Burrows-Wheeler transforms (BWTs) of small string collections, merged by interleave refinement.

After round h of the merge (Holt and McMillan, 2014), the suffixes of all shards are interleaved by their first h
bytes and form blocks that share that prefix. A boundary that first appears in round h + 1 marks a longest common prefix
(LCP) of exactly h bytes (Egidi and Manzini, 2017). Only blocks that gained a boundary can produce another (Beller et
al., 2013), so each round revisits just those. The merge reads only the BWTs and never compares suffixes directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Byte b maps to symbol b + 1; symbol 0 is the string terminator.
SYMBOLS = 257
SYMBOL_BITS = 9
SYMBOLS_PER_KEY = 63 // SYMBOL_BITS


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, depth = len(symbols), SYMBOLS_PER_KEY
    padded = np.concatenate([symbols + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= SYMBOL_BITS
        keys |= padded[offset : offset + size]
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    slots = tied = np.arange(size)
    while len(slots):
        sort_idx = np.argsort(keys)
        order[slots] = tied = tied[sort_idx]
        is_start = _run_starts(keys[sort_idx])
        rank[tied] = np.maximum.accumulate(slots * is_start) + 1
        still_tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + depth, size)]
        depth *= 2
    return order


class Shard:
    """The BWT of a string collection, with a suffix array that maps each row to its text offset."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.array([len(string) + 1 for string in strings])
        self.ends = np.cumsum(self.lengths)
        symbols = (
            np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(np.int16) + 1
        )
        symbols[self.ends - 1] = 0
        self.suffixes = suffix_array(symbols)
        self.transform = symbols[self.suffixes - 1]

        # A bit vector over (symbol, row) with cumulative popcounts answers rank queries in constant time.
        self._stride = len(symbols) + 1
        bit_idx = self.transform.astype(np.int64) * self._stride + np.arange(
            len(symbols)
        )
        self._bits = np.zeros(SYMBOLS * self._stride // 64 + 1, np.uint64)
        np.add.at(self._bits, bit_idx >> 6, (1 << (bit_idx & 63)).view(np.uint64))
        self._totals = np.cumsum(np.bitwise_count(self._bits), dtype=np.int32)

    def prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: return the row boundaries after a symbol is prepended to their suffixes."""
        bit_idx = symbols * self._stride + rows
        word_idx = bit_idx >> 6
        return self._totals[word_idx] - np.bitwise_count(
            self._bits[word_idx] >> (bit_idx & 63).view(np.uint64)
        )

    def symbols_before(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each row in each range, return the range index packed with the row's BWT symbol in the low bits."""
        sizes = high - low
        range_idx = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(range_idx)) + (high - np.cumsum(sizes))[range_idx]
        return range_idx << SYMBOL_BITS | self.transform[rows]


@dataclass(frozen=True)
class Interleave:
    """The merged order of several shards, as blocks of suffixes that share their first ``depth`` bytes.

    ``rows_before[s, b]`` rows of shard s precede boundary b, and the suffixes on either side of that boundary share
    ``common_prefix[b]`` bytes. The first and the last boundary enclose all rows.
    """

    rows_before: np.ndarray
    common_prefix: np.ndarray


def merge(shards: Sequence[Shard], depth: int) -> Interleave:
    """Refine the interleave of the shards one byte at a time, up to ``depth`` bytes."""
    size = sum(len(shard.transform) for shard in shards)
    common_prefix = np.full(size + 1, depth, np.int32)
    common_prefix[0] = 0
    rows_before = np.zeros((len(shards), size + 1), np.int32)
    low, high = _blocks_by_first_symbol(shards)
    for prefix_length in range(depth):
        boundaries = high.sum(axis=0)
        new_idx = np.flatnonzero(common_prefix[boundaries] == depth)
        if not len(new_idx):
            break
        low = low.take(new_idx, axis=1)
        high = high.take(new_idx, axis=1)
        boundaries = boundaries[new_idx]
        common_prefix[boundaries] = prefix_length
        for shard_rows_before, rows in zip(rows_before, high):
            shard_rows_before[boundaries] = rows
        low, high = _extend_left(shards, low, high)
    all_boundaries = np.flatnonzero(common_prefix < depth)
    return Interleave(
        rows_before.take(all_boundaries, axis=1), common_prefix[all_boundaries]
    )


def _blocks_by_first_symbol(shards: Sequence[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by first symbol. Each terminator gets its own block so that matches never span two strings."""
    counts = np.array(
        [np.bincount(shard.transform, minlength=SYMBOLS) for shard in shards]
    )
    sizes = np.hstack(
        [
            np.repeat(np.eye(len(shards), dtype=np.int64), counts[:, 0], axis=1),
            counts[:, 1:],
        ]
    )
    sizes = sizes[:, sizes.any(axis=0)]
    high = np.cumsum(sizes, axis=1)
    return high - sizes, high


def _extend_left(
    shards: Sequence[Shard], low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocks obtained by prepending one byte to the prefix of each given block."""
    pairs = np.concatenate(
        [shard.symbols_before(*rows) for shard, *rows in zip(shards, low, high)]
    )
    pairs.sort()
    mask = (1 << SYMBOL_BITS) - 1
    pairs = pairs[_run_starts(pairs) & (pairs & mask > 0)]
    blocks = pairs >> SYMBOL_BITS
    symbols = pairs & mask

    def apply_lf_mapping(bounds: np.ndarray) -> np.ndarray:
        return np.array(
            [
                shard.prepend(symbols, rows[blocks])
                for shard, rows in zip(shards, bounds)
            ],
            np.int64,
        )

    return apply_lf_mapping(low), apply_lf_mapping(high)


def repeated_ranges(
    strings: Sequence[bytes], counts: Sequence[int], length: int, n_shards: int
) -> np.ndarray:
    """Return (string index, start, end) rows for the ranges covered by duplicate substrings of ``length`` bytes.

    ``counts`` gives the number of occurrences of each string.
    """
    n_shards = min(n_shards, len(strings))
    shards = [Shard(strings[shard_idx::n_shards]) for shard_idx in range(n_shards)]
    interleave = merge(shards, length)
    occurrences = 0
    for shard_idx, (shard, rows) in enumerate(zip(shards, interleave.rows_before)):
        weights = np.repeat(counts[shard_idx::n_shards], shard.lengths)[shard.suffixes]
        occurrences = occurrences + np.diff(np.append(0, np.cumsum(weights))[rows])

    ranges = []
    for shard_idx, (shard, rows) in enumerate(zip(shards, interleave.rows_before)):
        is_duplicate = np.empty(len(shard.suffixes), bool)
        is_duplicate[shard.suffixes] = np.repeat(occurrences > 1, np.diff(rows))
        is_duplicate &= np.arange(len(is_duplicate)) + length < np.repeat(
            shard.ends, shard.lengths
        )
        start, stop = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        string_idx = np.searchsorted(shard.ends, start, side="right")
        offset = (shard.ends - shard.lengths)[string_idx]
        ranges.append(
            np.column_stack(
                [
                    string_idx * n_shards + shard_idx,
                    start - offset,
                    stop - offset + length - 1,
                ]
            )
        )
    return np.concatenate(ranges)
