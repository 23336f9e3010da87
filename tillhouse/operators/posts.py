"""Shared parsing, validation and upsert logic for posted changes to the manually maintained tables.

Each kind of post has a function that parses it into *changes*, with a ``reason`` on those that
are rejected, and one that merges the accepted changes into the table. Merges are aggregations
over ``version``, so they are insensitive to row order, duplicate rows and hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.columns import first_matching_label
from tillhouse.functions.payload import as_text
from tillhouse.functions.text import strip_whitespace
from tillhouse.operators.documents import observe_row_counts, with_parsed_payload
from tillhouse.operators.grouping import union_by_name


def parse_posts(
    posts: DataFrame, routes: Sequence[str], schema: StructType
) -> DataFrame:
    """Filter posts to ``routes``, adding ``version`` and the parsed payload as ``doc`` (null if malformed)."""
    documents = observe_row_counts(
        with_parsed_payload(posts.filter(col("route").isin(*routes)), schema),
        "posts",
        isnull("doc"),
    )
    return _with_version(documents.withColumn("entry_no", lit(None).cast("int")))


def parse_bulk_posts(posts: DataFrame, route: str, schema: StructType) -> DataFrame:
    """Explode bulk loads into one row per ``entry``, serialized as its ``payload``. A malformed load yields one row."""
    bulk_posts = parse_posts(posts, [route], schema).drop("entry_no")
    return _with_version(
        bulk_posts.select("*", posexplode_outer("doc.rows").alias("entry_no", "entry"))
        .filter(isnotnull("entry_no") | isnull("doc"))
        .withColumn(
            "payload", when(isnull("doc"), col("payload")).otherwise(to_json("entry"))
        )
    )


def _with_version(changes: DataFrame) -> DataFrame:
    version = struct("received_at", "post_id", "entry_no")
    return changes.withColumns({"version": version, "updated_at": col("received_at")})


def trimmed_field(field: str) -> Column:
    """Return a form field with surrounding whitespace stripped, or '' if it is missing."""
    return strip_whitespace(as_text(col("doc")[field]))


def with_rejection_reason(changes: DataFrame, **reject_conditions: Column) -> DataFrame:
    """Set ``reason`` to the name of the first failed check (null if accepted), and drop ``doc`` and ``entry``."""
    return changes.withColumn(
        "reason", first_matching_label({"bad_json": isnull("doc")} | reject_conditions)
    ).drop("doc", "entry")


def filter_accepted(changes: DataFrame) -> DataFrame:
    """Return the changes that passed validation."""
    return changes.filter(isnull("reason"))


def rejects(changes: DataFrame) -> DataFrame:
    """Return the distinct rejected changes. ``entry_no`` is the position within a bulk load."""
    columns = ["post_id", "entry_no", "route", "reason", "payload", "received_at"]
    return changes.filter(isnotnull("reason")).select(*columns).distinct()


def merge(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    first_wins: Column | None = None,
) -> DataFrame:
    """Upsert accepted changes. The last write wins, except for keys that match ``first_wins``.

    Each output row carries the ``version`` that wrote it. An existing row without one is treated as older than every post.
    """
    columns = list(dict.fromkeys([*target.columns, "version"]))
    versioned_row = struct(
        "version", *(column for column in columns if column not in (*keys, "version"))
    )
    winning_row = (
        F.max(versioned_row)
        if first_wins is None
        else when(first_wins, F.min(versioned_row)).otherwise(F.max(versioned_row))
    )
    return (
        union_by_name(target, filter_accepted(changes).select(columns))
        .groupBy(*keys)
        .agg(winning_row.alias("winner"))
        .select(
            [column if column in keys else f"winner.{column}" for column in columns]
        )
    )
