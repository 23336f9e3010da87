"""Build the full recipe book from the manually entered recipes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, max_by, min_by
from pyspark.sql.functions import col

from tillhouse.functions.columns import named, explode_structs, make_struct
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.lookups import select_rules, with_rule_mapping


class Line(NamedTuple):
    """A recipe line: an ingredient and its quantity per unit sold."""

    ingredient: str
    quantity: Decimal
    uom: str


def _put(recipes: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert recipe lines in ``turn`` order. An existing line takes the new quantity but keeps its unit."""
    return (
        union_by_name(recipes.withColumn("turn", lit(0)), updates)
        .groupBy("product", "ingredient")
        .agg(*named(quantity=max_by("quantity", "turn"), uom=min_by("uom", "turn")))
    )


def _copy_recipes_by_rule(recipes: DataFrame, rules: DataFrame, kind: str) -> DataFrame:
    """For each rule of ``kind``, copy the recipe lines of its ``maps_to`` product to its ``match_text`` product."""
    matched_lines = recipes.join(
        select_rules(rules, kind, "receiver", "product"), "product"
    )
    return matched_lines.select(
        *named(product="receiver", turn=lit(1)), "ingredient", "quantity", "uom"
    )


def compose_combos(
    recipes: DataFrame, rules: DataFrame, sides: Sequence[Line]
) -> DataFrame:
    """Build each combo's recipe by upserting its base dish, then the standard ``sides``, then its drink."""
    quantity_type = recipes.schema["quantity"].dataType
    extra_structs = (
        make_struct(
            ingredient=lit(name),
            quantity=lit(quantity).cast(quantity_type),
            uom=lit(uom),
            turn=lit(sequence_no),
        )
        for sequence_no, (name, quantity, uom) in enumerate(
            [*sides, (col("drink"), 1, "un")], start=2
        )
    )
    combos = with_rule_mapping(
        select_rules(rules, "combo_base", "product", "base"),
        rules,
        "combo_drink",
        "product",
        "drink",
    )
    extra_lines = combos.select("product", explode_structs(extra_structs)).filter(
        isnotnull("ingredient")
    )
    return _put(
        recipes,
        union_by_name(_copy_recipes_by_rule(recipes, rules, "combo_base"), extra_lines),
    )


def mirror_recipes(recipes: DataFrame, rules: DataFrame) -> DataFrame:
    """Copy recipes to the products that mirror them. Mirror rules are not applied transitively."""
    return _put(recipes, _copy_recipes_by_rule(recipes, rules, "mirror"))


def recipe_book(
    recipes: DataFrame, rules: DataFrame, sides: Sequence[Line]
) -> DataFrame:
    """Return all entered and derived recipes. Combos are composed first, because they can also be mirrored."""
    return mirror_recipes(compose_combos(recipes, rules, sides), rules)
