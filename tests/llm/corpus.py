"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id row_key size count key group profile node root score kept start length offset rank lane host path "
    "n_words n_links component_id fingerprint ids toxic label draw _fields _row_key _starts"
).split()


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from plain texts with sequential ids starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def brute_force_components(
    ids: list, is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the lowest non-null id in its connected component."""
    neighbors = [
        {b for b in range(len(ids)) if a != b and is_linked(a, b)}
        for a in range(len(ids))
    ]
    result = []
    for start in range(len(ids)):
        visited, frontier = {start}, {start}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - visited
        ):
            visited |= frontier
        result.append(
            (
                len(neighbors[start]),
                min((ids[n] for n in visited if ids[n] is not None), default=None),
            )
        )
    return result


def generate_prose(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic prose as a word list, with frequent short words, capitalization and punctuation."""
    syllables = "ka lo mi ne su ta ri po da ve".split()
    words = []
    for _ in range(count):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3])))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choice([""] * 8 + [",", "."]))
    return words
