"""Tests for API posts that update manually maintained tables. All posts, including the malformed ones, are synthetic."""

import random
from datetime import UTC, date, datetime

from tests.builders import (
    time_ago,
    row_multiset,
    collect_by_key,
    to_money,
    make_post,
    make_recipe,
    make_rule,
    make_setting,
    make_supplier,
    table,
)
from tillhouse import Warehouse
from tillhouse.operators import posts, recipes, settings
from tillhouse.operators.lookups import excluded_products
from tillhouse.plans import maintenance
from tillhouse.plans.defaults import CLOCK


def test_settings_are_validated_before_rounding_and_rejects_are_published(
    spark, source, target
):
    invalid_posts = {
        "bad_json": make_post("stock", '{"name": "Flour", "amo'),
        "blank_name": make_post("stock", {"name": " \t", "amount": 1}),
        "unreadable_amount": make_post("stock", {"name": "Flour", "amount": "12,50"}),
        "negative_amount": make_post(
            "product_cost", {"name": "Pie", "amount": -0.001}, minute=9
        ),
        "fee_too_high": make_post("channel_fee", {"name": "app", "amount": 60.001}),
        "unknown_setting": make_post("pnl_config", {"name": "rent", "amount": 1}),
    }
    valid_posts = [
        make_post("product_cost", {"name": " PIE\n", "amount": "2.675"}, minute=2),
        make_post("product_cost", {"name": "pie", "amount": 9}, minute=1),
        make_post("stock", {"name": "Flour", "amount": -1.2345}),
        make_post("channel_fee", {"name": "App", "amount": 60}),
    ]
    existing_settings = [
        make_setting("product_cost", "pie", 1, time_ago(days=0)),
        make_setting("exclusion", "soup"),
    ]
    folder = source(
        shop_settings=existing_settings,
        api_posts=[*invalid_posts.values(), *valid_posts] * 2,
    )
    merged_df = maintenance.settings_upsert(spark, folder, target)
    assert collect_by_key(merged_df, "subject", "amount") == {
        "pie": to_money(2.68),
        "Flour": to_money(-1.235),
        "App": 60,
        "soup": None,
    }
    rejects = collect_by_key(
        Warehouse(spark, target)["rejected_settings"], "reason", "post_id"
    )
    assert rejects == {reason: row["post_id"] for reason, row in invalid_posts.items()}


def test_rule_import_keeps_last_entry_except_for_brand_rules():
    entries = [
        make_rule(kind, "%a%", name)
        for kind in ("brand", "region")
        for name in ("first", "second")
    ]
    import_post = make_post(
        "rule_import",
        {"rows": [*entries, make_rule("brand", "%b%", "new"), {"kind": "alias"}]},
    )
    supplier_post = make_post(
        "ingredient_supplier", {"name": " Flour ", "supplier_name": "Mill\t"}
    )
    changes_df = settings.rule_changes(
        table("api_posts", [import_post, supplier_post, make_post("rule_import", None)])
    )
    merged_df = settings.merge_rules(
        table("lookup_rules", [make_rule("brand", "%b%", "stored")]), changes_df
    )
    assert collect_by_key(merged_df, "kind match_text", "maps_to") == {
        ("brand", "%a%"): "first",
        ("brand", "%b%"): "stored",
        ("region", "%a%"): "second",
        ("ingredient_supplier", "Flour"): "Mill",
    }
    assert collect_by_key(posts.rejects(changes_df), "reason", "entry_no") == {
        "missing_field": 5,
        "bad_json": None,
    }


def test_goal_month_is_derived_from_local_post_time():
    late_evening_post = make_post(
        "goal",
        {"name": " ", "amount": 5},
        received_at=datetime(2024, 7, 1, 2, tzinfo=UTC),
    )
    changes_df = settings.goal_changes(
        table("api_posts", [late_evening_post, make_post("goal", {"amount": 0})]), CLOCK
    )
    merged_df = settings.merge_goals(table("revenue_goals"), changes_df)
    assert collect_by_key(merged_df, "goal_month brand", "goal") == {
        (date(2024, 6, 1), "all"): 5
    }


def test_excluded_at_is_first_exclusion_after_last_restore():
    steps = [
        ("exclude", "Pie"),
        ("restore", "PIE"),
        ("exclude", "pie"),
        ("exclude", "pie"),
        ("restore", "Soup"),
    ]
    steps.append(("exclude", "Tea"))
    requests = [
        make_post(route, {"name": name}, minute)
        for minute, (route, name) in enumerate(steps)
    ]
    existing_df = table(
        "shop_settings",
        [
            make_setting("exclusion", name, updated_at=time_ago(days=1))
            for name in ("soup", "tea")
        ],
    )
    merged_df = settings.merge_exclusions(
        existing_df, settings.exclusion_changes(table("api_posts", requests))
    )
    excluded = collect_by_key(excluded_products(merged_df), "product", "excluded_at")
    assert excluded == {"pie": requests[2]["received_at"], "tea": time_ago(days=1)}


def test_supplier_patch_updates_only_valid_fields_and_never_inserts():
    edits = [
        make_post(
            "supplier",
            {"name": "Mill", "term_days": "7.5", "category": "dry"},
            minute=1,
        ),
        make_post(
            "supplier",
            {"name": " Mill ", "term_days": "soon", "monthly_budget": -1},
            minute=2,
        ),
        make_post("supplier", {"name": "MILL", "term_days": 1}, minute=3),
    ]
    changes_df = settings.supplier_changes(table("api_posts", edits))
    patched_df = settings.patch_suppliers(
        table("food_suppliers", [make_supplier("Mill")]), changes_df
    )
    assert collect_by_key(
        patched_df,
        "supplier_name",
        "delivery_days term_days monthly_budget category updated_at",
    ) == {"Mill": ("all", 8, -1, "dry", edits[1]["received_at"])}


def test_ledger_merge_matches_sequential_replay_and_is_idempotent(
    spark, source, target
):
    rng = random.Random(5)
    expected_ledger = {
        ("stored", n): (rng.choice([None, *"abcdefgh"]), to_money(1))
        for n in range(1, 15)
    }
    existing_invoices = [
        {
            "invoice_id": n,
            "supplier_name": "Mill",
            "invoice_no": invoice_no,
            "amount": amount,
        }
        for (_, n), (invoice_no, amount) in expected_ledger.items()
    ]
    invoice_posts = []
    for minute in range(60):
        if rng.random() < 0.4:
            invoice_id = rng.randint(1, 18)
            invoice_posts.append(
                make_post("invoice_delete", {"invoice_id": invoice_id}, minute)
            )
            expected_ledger.pop(("stored", invoice_id), None)
            continue
        invoice_no = rng.choice([None, *"abcdefghij"])
        invoice_posts.append(
            make_post(
                "invoice",
                {
                    "supplier_name": "Mill",
                    "invoice_no": invoice_no,
                    "amount": minute + 2,
                },
                minute,
            )
        )
        matched_keys = [
            key
            for key, (existing_no, _) in expected_ledger.items()
            if invoice_no and existing_no == invoice_no
        ]
        expected_ledger |= dict.fromkeys(
            matched_keys or [("posted", invoice_posts[-1]["post_id"])],
            (invoice_no, to_money(minute + 2)),
        )

    folder = source(
        invoices=existing_invoices, api_posts=invoice_posts[::-1] + invoice_posts[:20]
    )
    merged_df = maintenance.invoice_ledger_merge(spark, folder, target)
    assert (
        collect_by_key(merged_df, "origin origin_id", "invoice_no amount")
        == expected_ledger
    )
    before = row_multiset(Warehouse(spark, target)["invoices"])
    maintenance.invoice_ledger_merge(spark, folder, target)
    assert row_multiset(Warehouse(spark, target)["invoices"]) == before


def test_combo_sides_override_quantities_and_mirror_rules_are_not_transitive():
    base_recipes = [
        make_recipe("burger", "Fries", 0.3),
        make_recipe("burger", "Bun", 1, "un"),
        make_recipe("twin", "Fries", 9, "un"),
    ]
    rules = [
        make_rule("combo_base", "combo", "burger"),
        make_rule("combo_drink", "combo", "Cola"),
        make_rule("mirror", "twin", "combo"),
        make_rule("mirror", "triplet", "twin"),
    ]
    sides = [recipes.Line("Fries", to_money(0.1), "kg")]
    recipes_df = recipes.recipe_book(
        table("recipes", base_recipes), table("lookup_rules", rules), sides
    )
    assert collect_by_key(
        recipes_df.filter("product <> 'burger'"), "product ingredient", "quantity uom"
    ) == {
        **{
            (product, ingredient): (1, "un")
            for product in ("combo", "twin")
            for ingredient in ("Bun", "Cola")
        },
        ("combo", "Fries"): (to_money(0.1), "kg"),
        ("twin", "Fries"): (to_money(0.1), "un"),
        ("triplet", "Fries"): (9, "un"),
    }
