"""Column expressions shared by the corpus operators. None of them uses a Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split text into words, treating null as empty."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def words_with_whitespace(text: Column | str) -> Column:
    """Split text into words, keeping each word's trailing whitespace and the first word's leading whitespace."""
    return F.regexp_extract_all(
        null_to_empty(text), F.lit(rf"\G{SPACE}*+{WORD}{SPACE}*"), 0
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes documents even when their ids are null or duplicated."""
    # Cast to the type the key has once materialized. A type mismatch would add another shuffle to the join.
    return F.struct(id_col, F.xxhash64(null_to_empty(text_col))).cast(
        "struct<id: long, text_hash: long>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often lambdas in the body reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def advance(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            acc
        )

    top_bit = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)
