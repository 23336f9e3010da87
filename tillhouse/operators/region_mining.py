"""Propose region rules for delivery addresses that no existing rule matches.

Each unmatched address votes for the most common estate it mentions. Each pass generates rules for
the estates with the most votes and reclassifies the remaining addresses, so a street inside an
accepted estate loses its votes before it can get a rule of its own.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import named
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.text import fold_case_and_accents, trim_to_null
from tillhouse.operators.enrichment import classify_regions
from tillhouse.operators.estate_names import extract_estate_names, name_key
from tillhouse.operators.filters import is_delivery
from tillhouse.operators.grouping import argmax_label, union_by_name
from tillhouse.operators.lookups import select_rules
from tillhouse.sources.files import reliable_checkpoint, empty_table

PROPOSAL_SCHEMA = "pass_no int, match_text string, maps_to string, addresses bigint, orders bigint, orders_left bigint"

# A pass accepts estates with at least the top vote count divided by this ratio, so the pass count grows logarithmically.
_PASS_VOTE_RATIO = 10
# Shorter names also occur inside other words, so their patterns include the surrounding characters.
_MIN_STANDALONE_LETTERS = 3


def _places(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate delivery orders by address and neighbourhood, in the schema ``estate_names`` expects.

    A customer with several spellings of an address counts as one household, as does an address with several customers.
    """
    aggs = named(orders=F.sum("orders"), customer_id=F.min("customer_id"))
    addresses = (
        orders.filter(is_delivery() & isnotnull("address_text"))
        .withColumn("orders", lit(1))
        .groupBy("address_text", trim_to_null("neighborhood").alias("neighborhood"))
        .agg(*aggs)
        .withColumns(
            {
                "plain": fold_case_and_accents("address_text"),
                "district": fold_case_and_accents("neighborhood"),
            }
        )
        .groupBy("address_text", "plain", "district")
        .agg(*aggs)
    )
    derived_columns = named(
        covered=isnotnull("region"),
        household=coalesce("customer_id", xxhash64("plain")),
    )
    return classify_regions(addresses, rules).select(
        "address_text", "plain", "district", "orders", *derived_columns
    )


def _coverage_stats(unmatched: DataFrame) -> tuple[int, int]:
    """Return the number of unmatched orders and the highest vote count of any estate."""
    votes = unmatched.groupBy("estate").agg(F.sum("orders").alias("orders"))
    return votes.agg(
        sum_or_zero("orders"),
        zeroifnull(F.max(when(isnotnull("estate"), col("orders")))),
    ).first()


def _estate_pattern() -> Column:
    """Build a LIKE pattern for the estate name as spelled in the address (``written``)."""
    boundary_regex = format_string(r"(?s)(\A|\PL)\Q%s\E(\PL|\z)", "written")
    char_before, char_after = (
        regexp_replace(
            get(regexp_extract_all("address_text", boundary_regex, group_index), 0),
            r"[%_\\]",
            r"\\$0",
        )
        for group_index in (1, 2)
    )
    prefix = when(char_before == "", "").otherwise(concat(lit("%"), char_before))
    suffix = when(char_after == "", "").otherwise(concat(char_after, lit("%")))
    bounded_pattern = when(
        length("written") < _MIN_STANDALONE_LETTERS, concat(prefix, "written", suffix)
    )
    return lower(bounded_pattern.otherwise(format_string("%%%s%%", "written")))


def _build_estate_rules(
    unmatched: DataFrame, known_regions: DataFrame, min_votes: int
) -> DataFrame:
    """Build a rule for every spelling of each estate with at least ``min_votes``.

    Rules map to the known region name if there is one, otherwise to the most common spelling.
    """
    votes = unmatched.dropna(subset="estate")
    spellings = votes.groupBy("estate", "written").agg(F.sum("orders").alias("orders"))
    accepted_estates = (
        union_by_name(spellings, known_regions)
        .groupBy("estate")
        .agg(
            *named(
                votes=F.sum("orders"),
                maps_to=coalesce(
                    F.min("known_name"), argmax_label("written", "orders")
                ),
            )
        )
        .filter(col("votes") >= min_votes)
    )
    patterns = votes.select("estate", _estate_pattern().alias("match_text")).distinct()
    return (
        patterns.join(accepted_estates, "estate")
        .select(lit("region").alias("kind"), "match_text", "maps_to")
        .distinct()
    )


def propose_region_rules(
    orders: DataFrame, rules: DataFrame, min_orders: int = 3, until_pct: int = 2
) -> DataFrame:
    """Propose rules iteratively, until at most ``until_pct`` percent of deliveries with an address are unmatched.

    Returns one row per proposed pattern, with the ``addresses`` and ``orders`` it matched and the
    ``orders_left`` after its pass. Mining also stops when no estate has ``min_orders`` votes.
    """
    addresses = reliable_checkpoint(_places(orders, rules))
    (total_orders,) = addresses.agg(sum_or_zero("orders")).first()
    region_names = select_rules(rules, "region", "pattern", "known_name")
    known_regions = reliable_checkpoint(
        region_names.select(
            name_key(fold_case_and_accents("known_name")).alias("estate"), "known_name"
        )
    )
    unmatched = reliable_checkpoint(extract_estate_names(addresses, known_regions))
    orders_left, max_votes = _coverage_stats(unmatched)

    pass_results = [empty_table(orders.sparkSession, PROPOSAL_SCHEMA)]
    for pass_no in count(1):
        if (
            max_votes < max(min_orders, 1)
            or 100 * orders_left <= until_pct * total_orders
        ):
            break
        proposed_rules = _build_estate_rules(
            unmatched, known_regions, max(min_orders, max_votes // _PASS_VOTE_RATIO)
        )
        classified = reliable_checkpoint(classify_regions(unmatched, proposed_rules))
        unmatched = classified.filter(isnull("region")).select(*unmatched.columns)
        previous_orders_left = orders_left
        orders_left, max_votes = _coverage_stats(unmatched)
        if orders_left == previous_orders_left:
            break
        match_counts = (
            classified.dropna(subset="region")
            .groupBy(*named(match_text="region_pattern", maps_to="region"))
            .agg(*named(addresses=F.count("*"), orders=F.sum("orders")))
        )
        pass_results.append(
            match_counts.withColumns(
                {"pass_no": lit(pass_no), "orders_left": lit(orders_left)}
            )
        )
    return union_by_name(*pass_results)
