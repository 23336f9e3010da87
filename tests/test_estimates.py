"""Tests that compare approximate aggregates with exact values and evaluate models on holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    RULES,
    time_ago,
    collect_by_key,
    to_money,
    make_order,
    collect_dicts,
    make_rule,
    table,
)
from tests.duck import run_sql
from tillhouse import Warehouse, expected_sql
from tillhouse.catalog import JOBS
from tillhouse.operators import (
    customers,
    demand_model,
    enrichment,
    region_mining,
    region_model,
)
from tillhouse.plans.defaults import CLOCK


def past_orders(source):
    return run_sql(expected_sql.build_statement("past_orders"), source).to_pylist()


def test_approx_percentiles_are_within_one_percent_rank_error(spark, sample):
    minutes_by_group = defaultdict(list)
    for row in past_orders(sample):
        if row["is_measurable"]:
            for key in (
                (row["store_id"], row["local_date"].replace(day=1)),
                (row["store_id"], None),
                (None, None),
            ):
                minutes_by_group[key].append(row["minutes"])
    result = JOBS["approx_service_time_percentiles"](spark, sample)
    actual = collect_by_key(
        result, "store_id month_start", "orders median_minutes p90_minutes"
    )
    assert actual.keys() == minutes_by_group.keys()
    for key, (count, *estimates) in actual.items():
        values = sorted(minutes_by_group[key])
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_customer_counts_are_within_tolerance_for_every_subtotal(spark, sample):
    customer_ids_by_group = defaultdict(list)
    for row in past_orders(sample):
        if row["is_valid"] and row["customer_id"] is not None:
            for brand in {row["brand"], None}:
                for month in (row["local_date"].replace(day=1), None):
                    customer_ids_by_group[brand, month].append(row["customer_id"])
    actual = collect_by_key(
        JOBS["approx_active_customers"](spark, sample),
        "brand month_start",
        "orders customers",
    )
    assert actual.keys() == customer_ids_by_group.keys()
    for key, (order_count, estimate) in actual.items():
        exact = len(set(customer_ids_by_group[key]))
        assert order_count == len(customer_ids_by_group[key]) and abs(
            estimate - exact
        ) <= max(0.05 * exact, 2)


def test_customer_sketch_is_accurate_at_high_cardinality(spark):
    columns = {
        "customer_id": col("id") % 300_000,
        "status": lit("closed"),
        "created_at": lit(time_ago(days=1)),
    }
    orders = spark.range(900_000).withColumns(columns | {"brand": lit("Grill")})
    for row in collect_dicts(customers.approx_active_customers(orders, CLOCK)):
        assert abs(row["customers"] - 300_000) < 0.03 * 300_000


def test_demand_model_beats_median_baseline_without_holdout_leakage(spark, sample):
    orders = Warehouse(spark, sample)["food_orders"]
    forecast = collect_by_key(
        demand_model.holdout_forecast(orders, CLOCK),
        "store_id forecast_date",
        "actual baseline predicted",
    )
    assert {day for _, day in forecast} == {date(2024, 7, day) for day in range(8, 15)}
    model_error = sum(
        abs(predicted - actual) for actual, _, predicted in forecast.values()
    )
    assert model_error < sum(
        abs(baseline - actual) for actual, baseline, _ in forecast.values()
    )

    train_only_forecast = demand_model.holdout_forecast(
        orders.filter(orders.created_at < CLOCK.midnight(date(2024, 7, 8))), CLOCK
    )
    assert collect_by_key(
        train_only_forecast, "store_id forecast_date", "predicted"
    ) == {key: values[2] for key, values in forecast.items()}


def test_demand_model_handles_sparse_history():
    for days_back in ([12], [12, 20], [12, 19, 26]):
        orders = table(
            "food_orders",
            [
                make_order(created_at=None),
                *(make_order(created_at=time_ago(days=n)) for n in days_back),
            ],
        )
        predictions = [
            row["predicted"]
            for row in collect_dicts(demand_model.holdout_forecast(orders, CLOCK))
        ]
        assert len(predictions) == 7 and all(0 <= value <= 3 for value in predictions)


def test_region_suggestions_beat_per_store_majority_baseline(spark, sample):
    tables = Warehouse(spark, sample)
    geocoded_orders = (
        tables["food_orders"]
        .filter("order_type = 'delivery'")
        .dropna(subset=["created_at", "lat", "lng"])
    )
    classified = enrichment.classify_regions(geocoded_orders, tables["lookup_rules"])
    deliveries = collect_by_key(classified, "order_id", "store_id region created_at")
    train_counts = defaultdict(Counter)
    orders_to_predict = {}
    for order_id, (store, region, created_at) in deliveries.items():
        if region and created_at < datetime(2024, 6, 18, tzinfo=UTC):
            train_counts[store][region] += 1
        else:
            orders_to_predict[order_id] = store, region
    suggestions = collect_by_key(
        JOBS["region_suggestion_model"](spark, sample), "order_id", "suggested_region"
    )
    assert (
        suggestions.keys() == orders_to_predict.keys()
        and None not in suggestions.values()
    )

    holdout = {
        order_id: (store, region)
        for order_id, (store, region) in orders_to_predict.items()
        if region
    }
    model_correct = sum(
        suggestions[order_id] == region for order_id, (_, region) in holdout.items()
    )
    baseline_correct = sum(
        region == max(train_counts[store], key=train_counts[store].get, default=None)
        for store, region in holdout.values()
    )
    assert model_correct >= max(baseline_correct, 0.7 * len(holdout))


def test_point_far_from_training_data_falls_back_to_store_region():
    def make_delivery(order_id, store_id, lat, address=None):
        delivery_fields = {
            "lat": to_money(lat),
            "lng": to_money(0),
            "address_text": address,
            "order_type": "delivery",
        }
        return make_order(
            order_id=order_id,
            store_id=store_id,
            created_at=time_ago(days=50),
            **delivery_fields,
        )

    labeled = [
        make_delivery(1, 1, 10, "Oak Park"),
        make_delivery(2, 2, 20, "Elm"),
        make_delivery(3, 2, 20, "Elm"),
    ]
    unlabeled = [
        make_delivery(4, 2, 10.0001),
        make_delivery(5, 1, -80),
        make_delivery(6, 9, -80),
        make_delivery(7, 1, None),
    ]
    rules = table("lookup_rules", [*RULES, make_rule("region", "elm", "Elm")])
    suggestions = region_model.suggest_regions(
        table("food_orders", labeled + unlabeled), rules, time_ago(days=30)
    )
    assert collect_by_key(suggestions, "order_id", "suggested_region") == {
        4: "Oak Park",
        5: "Oak Park",
        6: "Elm",
    }


def test_rule_mining_recovers_seeded_regions_and_counts_match_reclassification():
    rng = random.Random(8)
    seeded_regions = [
        *(
            ("Vila Açaí", "East Side", 200),
            ("VILA ACAI", "East Side", 20),
            ("Pine Hollow", "West Side", 60),
        ),
        *(
            ("Lone Farmstead", "West Side", 4),
            ("Óak Párk", "East Side", 5),
            ("Oak Park", "East Side", 50),
        ),
        *(("Rare Cottage", "East Side", 1), ("", None, 2)),
    ]
    rows = [
        make_order(
            order_type="delivery",
            neighborhood=district,
            address_text=f"{region} {rng.randint(1, 40)} {rng.choice(['', 'green gate'])} {district or ''}",
        )
        for region, district, count in seeded_regions
        for _ in range(count)
    ]
    orders = table("food_orders", [*rows, make_order(order_type="delivery")])
    rules = table("lookup_rules", RULES)
    proposals = collect_dicts(
        region_mining.propose_region_rules(orders, rules, until_pct=0)
    )
    assert {
        row["match_text"]: (row["pass_no"], row["maps_to"], row["orders"])
        for row in proposals
    } == {
        "%vila açaí%": (1, "Vila Açaí", 200),
        "%vila acai%": (1, "Vila Açaí", 20),
        "%pine hollow%": (1, "Pine Hollow", 60),
        "%lone farmstead%": (2, "Lone Farmstead", 4),
        "%óak párk%": (2, "Oak Park", 5),
    }
    extended_rules = table(
        "lookup_rules",
        RULES
        + [make_rule("region", row["match_text"], row["maps_to"]) for row in proposals],
    )
    unmatched = enrichment.classify_regions(orders, extended_rules).filter(
        "region IS NULL AND address_text IS NOT NULL"
    )
    assert unmatched.count() == min(row["orders_left"] for row in proposals) == 3


def test_rule_mining_handles_varied_name_formats_and_ignores_single_households_and_notes():
    # All names are fictional.
    regions = {
        "Brookvale": "Brookvale",
        "Ox Bay": "Ox Bay",
        "Court of Larks": "Court of Larks",
        "Mt. Amber": "Mt. Amber",
        "Mill Green,": "Mill Green",
        "Garden Roses": "Garden Roses",
        "Garden Tulips": "Garden Tulips",
    }
    notes = ["", "green gate", "ring twice", "house 4", "house 9 green gate"]
    addresses = [
        (f"{name} {note}", name[:2], None) for name in regions for note in notes
    ]
    addresses += [
        ("Garden Tulps 3", "East", None),
        ("Quince Lane ring twice", "West", 1),
        ("Quince Lane 2", "West", 1),
    ]
    rows = [
        make_order(
            order_type="delivery",
            address_text=address,
            neighborhood=district,
            customer_id=customer_id,
        )
        for address, district, customer_id in addresses * 4
    ]
    orders = table("food_orders", rows)
    rules = table("lookup_rules", RULES)
    proposals = region_mining.propose_region_rules(orders, rules, until_pct=0)
    expected = {f"%{name.lower()}%": name for name in regions.values()} | {
        "%garden tulps%": "Garden Tulips"
    }
    assert collect_by_key(proposals, "match_text", "maps_to") == expected


@pytest.mark.parametrize(
    "districts", [("East", "East", "North"), ("East", "West", "North")]
)
def test_rule_mining_does_not_truncate_or_merge_long_names(districts):
    # All names are fictional.
    prefix = "Our Lady of the Seven Hills"
    names = [
        f"{prefix} Lower Meadow",
        f"{prefix} Upper Orchard",
        "Old King Harold Memorial Park View Garden Court Estate",
    ]
    rows = [
        make_order(
            order_type="delivery",
            address_text=f"{name} {house_number}",
            neighborhood=district,
            customer_id=None,
        )
        for name, district in zip(names, districts)
        for house_number in range(1, 7)
    ]
    orders = table("food_orders", rows)
    rules = table("lookup_rules", RULES)
    proposals = region_mining.propose_region_rules(orders, rules, until_pct=0)
    assert collect_by_key(proposals, "match_text", "maps_to") == {
        f"%{name.lower()}%": name for name in names
    }


def test_rule_mining_uses_support_to_resolve_short_words_and_rare_names():
    # All names are fictional.
    household_counts = {
        "Ox": 6,
        "Box Hill": 6,
        "Elm Row": 12,
        "Eln Row": 1,
        "Sun Bay": 5,
        "Sun Way": 4,
    }
    household_counts |= {"Garden Roses": 6, "Garden Tulips": 6, "Garden Quince": 1}
    rows = [
        make_order(
            order_type="delivery",
            address_text=f"{name} {house_number}",
            neighborhood=name[0],
            customer_id=None,
        )
        for name, count in household_counts.items()
        for house_number in [*range(count)] * 3
    ]
    orders = table("food_orders", rows)
    rules = table("lookup_rules", RULES)
    proposals = region_mining.propose_region_rules(orders, rules, until_pct=0)
    canonical_names = [
        "Box Hill",
        "Elm Row",
        "Sun Bay",
        "Sun Way",
        "Garden Roses",
        "Garden Tulips",
    ]
    expected = {f"%{name.lower()}%": name for name in canonical_names} | {
        "ox %": "Ox",
        "%eln row%": "Elm Row",
    }
    assert collect_by_key(proposals, "match_text", "maps_to") == expected
