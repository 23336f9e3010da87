"""Text cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    format_string,
    java_method,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    trim,
    when,
)


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return null_if_empty(trim(text))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace. Null becomes an empty string."""
    # The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
    return regexp_replace(empty_if_null(text), r"\A\s+|(?<!\s)\s+\z", "")


def normalize_item_name(name: Column | str) -> Column:
    """Normalize an item name to the lookup key used for aliases, costs and recipes."""
    return lower(trim(name))


def format_ranked_list(label_col: str, value_col: str) -> Column:
    """Aggregate top-k rows into a 'label (value), ...' string ordered by ``rank``."""
    entry = struct("rank", format_string("%s (%d)", label_col, value_col).alias("text"))
    return array_join(sort_array(collect_list(entry))["text"], ", ")


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase ``text`` and strip its accents, regardless of Unicode normalization form.

    Decomposition uses ICU, which Spark bundles for its collations. A collation is not suitable here because it
    also equates letters that are not accented variants of each other, such as 'ø' and 'o'.
    """
    lowered = lower(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lowered, lit(False)
    )
    return when(lowered.isNotNull(), regexp_replace(decomposed, "[\u0300-\u036f]", ""))
