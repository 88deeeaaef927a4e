"""Small corpora for testing the text operators. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardcast.runtime import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor block copies digest entry fingerprint ids keep_id kept node others page rank
    rejected_id row salt score shard size slot spans start words
""".split()


def prose(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a string of ``n_words`` random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


# Null and blank text, a duplicate row, a duplicate ID, null IDs, special characters, very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, prose(30, 9004)),
    (9004, prose(30, 9004)),
    (9005, prose(25, 1)),
    (9005, prose(25, 2)),
    (None, prose(30, 9004)),
    (None, prose(40, 3)),
    (-7, "Ünï\u00a0cödé İ ǅ 漢字かな 🙂🙂 a\x00b\u2028c\u0085d  it's\n\n x"),
    (2**62, prose(250_000, 4)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must ignore without failing."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
