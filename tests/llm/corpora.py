"""Small synthetic text corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.sources.scratch import create_local_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "data",
    "start",
    "label",
    "before",
    "id",
    "size",
    "_own_0",
    "_key_0",
    "_record_0",
    "odd.name",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "ΟΔΥΣΣΕΥΣ İß ǅ é\x1c\x85 😀\0x",
    "a\vb\fc  d\n",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. For a given seed, shorter texts are prefixes of longer ones."""
    rng = random.Random(str(seed))
    syllables = [
        "an",
        "ber",
        "cé",
        "do",
        "el",
        "fü",
        "gi",
        "ho",
        "ka",
        "lun",
        "mi",
        "nor",
        "pa",
        "ros",
        "ti",
    ]
    separators = [" "] * 30 + [", ", ", ", ". ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    )
    return "".join(words).strip()


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def find_true_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the start and exclusive end of each maximal run of true flags."""
    boundaries = [
        index
        for index, pair in enumerate(zip([False, *flags], [*flags, False]))
        if pair[0] != pair[1]
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
