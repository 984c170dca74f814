"""Order MinHash fingerprints that approximate edit similarity (Marcais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer (k consecutive words) is tagged with its occurrence number so that repeats stay distinct. Each fingerprint
slot selects the first few tagged k-mers under a random permutation and hashes them in text order. Two texts match in a
slot only if they contain those k-mers in the same relative order.

The permutations are rotations of a single hash order, so each text is hashed and sorted once rather than once per slot.
Everything is a column expression, so no shuffle or Python UDF is needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelane.llm.expressions import count_below, let, words

KMER_WORDS = 2
TUPLE_SIZE = 2
SLOTS = 64
HEX_DIGITS = 8


def fingerprint(
    text: Column | str,
    kmer_words: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
    slots: int = SLOTS,
) -> Column:
    """Compute a fingerprint of ``slots`` integers that depends only on the text's full word sequence.

    A text shorter than ``kmer_words`` is treated as one k-mer, and a text with fewer than ``tuple_size`` k-mers uses
    them all. Null and empty texts have the same fingerprint. The result is a column expression, so rows and other
    columns are unaffected.
    """
    if min(kmer_words, tuple_size, slots) < 1:
        raise ValueError("kmer_words, tuple_size and slots must be at least 1")

    def build_sketch(kmers: Column) -> Column:
        by_kmer = F.sort_array(F.transform(kmers, _pack_hash_and_position))
        ranked = F.sort_array(let(by_kmer, _hash_with_occurrence))
        return let(
            ranked,
            lambda hash_ring: _compute_slots(kmers, hash_ring, tuple_size, slots),
        )

    return let(
        let(words(text), lambda tokens: _kmer_hashes(tokens, kmer_words)), build_sketch
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots, from 0 to 1, in which two fingerprints match."""
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def as_hex(slots: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    digits = F.transform(
        slots,
        lambda slot: F.right(
            F.lpad(F.hex(slot), 2 * HEX_DIGITS, "0"), F.lit(HEX_DIGITS)
        ),
    )
    return F.lower(F.array_join(digits, ""))


def _kmer_hashes(tokens: Column, k: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
    return F.transform(
        starts,
        lambda start: F.hash(*(F.get(tokens, start + offset) for offset in range(k))),
    )


def _pack_hash_and_position(hashed: Column, position: Column) -> Column:
    """Pack a 32-bit hash and a position into one long, which sorts much faster than a struct."""
    return F.shiftleft(hashed.cast("long"), 32).bitwiseOR(position)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(0xFFFFFFFF)


def _hash_with_occurrence(by_kmer: Column) -> Column:
    """Rehash each k-mer with its occurrence number.

    Entries must be sorted by k-mer and position, so the occurrence number is the offset from the k-mer's first entry.
    """

    def rehash(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(-1 << 32)
        occurrence = F.when(
            F.get(by_kmer, index - 1) >= kmer, index - count_below(by_kmer, kmer)
        ).otherwise(0)
        return _pack_hash_and_position(
            F.hash(kmer, occurrence), _unpack_position(entry)
        )

    return F.transform(by_kmer, rehash)


def _compute_slots(
    kmers: Column, hash_ring: Column, tuple_size: int, slots: int
) -> Column:
    """Compute each slot s from the consecutive entries starting at fraction s / slots of the hash ring."""
    size = F.size(hash_ring)

    def hash_tuple(start: Column) -> Column:
        indices = F.sequence(start, start + F.least(size, F.lit(tuple_size)) - 1)
        positions = F.sort_array(
            F.transform(
                indices,
                lambda i: _unpack_position(F.get(hash_ring, i % size)).cast("int"),
            )
        )
        return F.hash(F.transform(positions, lambda position: F.get(kmers, position)))

    def find_start_index(slot: Column) -> Column:
        return count_below(
            hash_ring,
            F.shiftleft(slot.cast("long") * ((1 << 32) // slots) - (1 << 31), 32),
        )

    return F.transform(
        F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), find_start_index),
        hash_tuple,
    )
