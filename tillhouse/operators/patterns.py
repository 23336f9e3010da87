"""Classify text with wildcard rules, where the longest matching pattern wins.

A pattern must match the whole text. Matching is case-insensitive but accent-sensitive. ``%`` matches
any sequence of characters, ``_`` matches a single character, and a backslash escapes. Ties between
patterns of equal length are broken by code point order.

To avoid testing every text against every rule, each rule has an *anchor*, its longest literal
substring, and is evaluated only on texts that contain a prefix of that anchor.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    collect_list,
    explode,
    flatten,
    format_string,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    right,
    rlike,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import make_struct
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.lookups import select_rules
from tillhouse.sources.files import reliable_checkpoint

# Up to this many rules are inlined in the query plan to avoid a shuffle; larger rule sets are matched with a join.
MAX_INLINE_RULES = 1_000
_FAMILY_LENGTH = 3
_GRAM_LENGTH = 5
_FAMILIES = "array<struct<start string, rules array<struct<rank int, anchor string, regex string>>>>"
_RULES = "array<struct<pattern string, label string>>"


def with_best_matching_rule(
    rows: DataFrame, text: str, rules: DataFrame, kind: str
) -> DataFrame:
    """Add ``rule``, a struct of the best matching ``pattern`` and its ``label``, or null if no rule matches."""
    compiled_rules = select_rules(rules, kind, "pattern", "label").withColumns(
        _anchor_and_regex()
    )
    collected_rules = compiled_rules.limit(MAX_INLINE_RULES + 1).collect()
    if len(collected_rules) <= MAX_INLINE_RULES:
        return _match_inline(rows, text, collected_rules)
    return _match_by_join(rows, text, compiled_rules)


def best_rule_agg() -> Column:
    """Build an aggregate that picks the ``rule`` with the longest pattern in each group. ``rule`` must not be null."""
    return min_by("rule", struct(-F.length("rule.pattern"), "rule.pattern"))


@cache
def _anchor_and_regex() -> dict[str, Column]:
    """Derive a pattern's ``anchor`` and ``regex``. The regex is null when a substring check on the anchor is sufficient."""
    pattern = lower("pattern")
    literals = split(pattern, r"(?s)\\.?|[%_]")
    anchor = array_max(
        transform(
            literals, lambda literal: make_struct(size=F.length(literal), run=literal)
        )
    )["run"]

    def token_to_regex(token: Column) -> Column:
        escaped_char = format_string(r"\x{%x}", F.ascii(right(token, lit(1))))
        return when(token == "%", ".*").when(token == "_", ".").otherwise(escaped_char)

    regex_parts = transform(
        regexp_extract_all(pattern, lit(r"(?s)\\.|."), 0), token_to_regex
    )
    regex = format_string(r"(?s)\A%s\z", array_join(regex_parts, ""))
    return {
        "anchor": anchor,
        "regex": when(pattern != format_string("%%%s%%", anchor), regex),
    }


def _matches(lower_text: Column, anchor: Column, regex: Column) -> Column:
    return lower_text.contains(anchor) & (regex.isNull() | rlike(lower_text, regex))


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value, ensure_ascii=False)), schema)


def _match_inline(rows: DataFrame, text: str, rules: Sequence[Row]) -> DataFrame:
    """Match against inlined rules, grouped by anchor prefix so that one substring check can prune a whole group."""
    ranked_rules = sorted(rules, key=lambda rule: (-len(rule.pattern), rule.pattern))
    rules_by_prefix = defaultdict(list)
    for rank, rule in enumerate(ranked_rules):
        rules_by_prefix[rule.anchor[:_FAMILY_LENGTH]].append(
            {"rank": rank, "anchor": rule.anchor, "regex": rule.regex}
        )
    prefix_groups = _json_literal(
        [
            {"start": prefix, "rules": members}
            for prefix, members in rules_by_prefix.items()
        ],
        _FAMILIES,
    )
    rules_by_rank = _json_literal(
        [{"pattern": rule.pattern, "label": rule.label} for rule in ranked_rules],
        _RULES,
    )

    def find_best_rank(lower_text: Column) -> Column:
        candidates = flatten(
            F.filter(prefix_groups, lambda group: lower_text.contains(group["start"]))[
                "rules"
            ]
        )
        matching_rules = F.filter(
            candidates, lambda rule: _matches(lower_text, rule["anchor"], rule["regex"])
        )
        return when(lower_text.isNotNull(), array_min(matching_rules["rank"]))

    # Wrapping the match in a generator evaluates it once per row, even if a later filter uses its result.
    with_rank = rows.withColumn(
        "_rank", explode(transform(array(lower(text)), find_best_rank))
    )
    return with_rank.withColumn("rule", get(rules_by_rank, "_rank")).drop("_rank")


def _match_by_join(rows: DataFrame, text: str, rules: DataFrame) -> DataFrame:
    """Match rules by joining the character n-grams of each distinct text to the anchor prefixes.

    N-grams are generated only for the prefix lengths in use, and a skew-aware join handles frequent ones.
    """
    lower_text = col("lowered")
    anchor_prefix = substring("anchor", 1, _GRAM_LENGTH).alias("gram")
    prefix_groups = reliable_checkpoint(
        rules.groupBy(anchor_prefix).agg(
            collect_list(struct(*rules.columns)).alias("family")
        )
    )
    prefix_lengths = lit(
        [
            length
            for (length,) in prefix_groups.select(F.length("gram")).distinct().collect()
        ]
    )
    positions = sequence(lit(1), greatest(F.length(lower_text), lit(1)))
    ngrams = transform(
        prefix_lengths,
        lambda length: transform(
            positions, lambda start: lower_text.substr(start, length)
        ),
    )
    text_ngrams = (
        rows.select(text)
        .distinct()
        .withColumn("lowered", lower(text))
        .withColumn("gram", explode(array_distinct(flatten(ngrams))))
    )
    best_matches = (
        skew_aware_join(
            text_ngrams, prefix_groups, ["gram"], spread_by=text, how="inner"
        )
        .select(text, "lowered", inline("family"))
        .filter(_matches(lower_text, col("anchor"), col("regex")))
        .withColumn("rule", struct("pattern", "label"))
        .groupBy(text)
        .agg(best_rule_agg().alias("rule"))
    )
    # AQE can split a skewed text key when joining to a checkpoint, but not when joining directly to an aggregate.
    return rows.join(reliable_checkpoint(best_matches), text, "left").select(
        *rows.columns, "rule"
    )
