"""Tests for cost sheets, cost history, recipe costing and customer matching, using hand-computed synthetic cases."""

import random
from datetime import UTC, date, datetime, timedelta

from pyspark.sql.functions import col, floor

from tests.builders import (
    time_ago,
    row_multiset,
    make_df,
    make_item,
    collect_by_key,
    to_money,
    collect_single_row,
    make_order,
    make_post,
    make_recipe,
    make_rule,
    make_setting,
)
from tillhouse import Warehouse
from tillhouse.operators import joins
from tillhouse.operators.timeline import with_last_preceding_value
from tillhouse.plans import customers, finance, maintenance, menu
from tillhouse.plans.housekeeping import stream_metrics
from tillhouse.streaming.sheets import cost_sheet_intake

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


def test_cost_sheet_intake_reports_outcome_for_every_record(
    spark, source, target, tmp_path
):
    source_dir = source(
        shop_settings=[
            make_setting("product_cost", "pie", 1),
            make_setting("product_cost", "unset"),
        ]
    )
    lines = [
        "pie,2.675",
        '" Big, ""hot""\npie ",-3',
        "soup,12,50",
        "soup",
        ",4",
        "soup,",
        "soup,1e3",
    ]
    lines += ["pie,0", "unset,.5"]
    (sheets_dir := tmp_path / "2020-01-01" / "sheets").mkdir(parents=True)
    (sheets_dir / "costs 2024-07-01.csv").write_text(
        "\ufeffname,amount\r\npie,7\r\n#1,99999999999\r\n", newline=""
    )
    (sheets_dir / "2024-06-01.csv").write_text("\n".join(["name,amount", *lines]))
    (sheets_dir / "2024-06-01_more.csv").write_text("name,amount\nnull,5\n")
    (sheets_dir / "notes.csv").write_text("name,amount\ntea,1\n")
    for _ in range(2):
        records = cost_sheet_intake(spark, source_dir, target, sheets=str(sheets_dir))
        assert collect_by_key(
            records, "sheet_date record_no", "outcome product cost old_cost"
        ) == {
            (JUNE, 1): ("updated", "pie", to_money(2.68), 1),
            (JUNE, 2): ("inserted", ' Big, "hot"\npie ', -3, None),
            **dict.fromkeys([(JUNE, 3), (JUNE, 4)], ("malformed", None, None, None)),
            (JUNE, 5): ("no_name", None, None, None),
            **dict.fromkeys(
                [(JUNE, 6), (JUNE, 7), (JULY, 2)], ("bad_amount", None, None, None)
            ),
            (JUNE, 8): ("updated", "pie", 0, to_money(2.68)),
            (JUNE, 9): ("updated", "unset", to_money(0.5), None),
            (JUNE, 10): ("inserted", "null", 5, None),
            (JULY, 1): ("updated", "pie", 7, 0),
            (None, 1): ("undated", None, None, None),
        }
    tables = Warehouse(spark, target)
    rejected = collect_by_key(tables["rejected_sheet_records"], "record", "reason")
    assert rejected.keys() == {*lines[2:7], "#1,99999999999", "tea,1"}
    assert collect_by_key(tables["shop_settings"], "subject", "amount")["pie"] == 7
    assert collect_single_row(tables["cost_import_report"]) == {"costed_products": 4}
    assert collect_by_key(stream_metrics(spark, target), "job", "seen rejected") == {
        "cost_sheets": (13, 7)
    }


def test_stale_or_duplicate_sheet_does_not_overwrite_newer_costs(
    spark, source, target, tmp_path
):
    source_dir = source(
        api_posts=[make_post("product_cost", {"name": "pie", "amount": 9})]
    )
    sheets_dir = tmp_path / "sheets"
    maintenance.settings_upsert(spark, source_dir, target)
    sheets_dir.mkdir()
    assert cost_sheet_intake(
        spark, source_dir, target, sheets=str(sheets_dir)
    ).isEmpty()
    for filename in ("2024-07-01.csv", "copy of 2024-07-01.csv"):
        (sheets_dir / filename).write_text("name,amount\npie,2\ntea,3\n")
        records = cost_sheet_intake(spark, source_dir, target, sheets=str(sheets_dir))
        assert collect_by_key(
            Warehouse(spark, target)["shop_settings"], "subject", "amount"
        ) == {"pie": 9, "tea": 3}
    assert collect_by_key(records, "record_no", "outcome") == {
        1: "superseded",
        2: "inserted",
        3: "superseded",
        4: "updated",
    }


def test_last_preceding_value_is_independent_of_block_size():
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 1, 1, 2]), position, rng.choice([None, None, position]))
        for position in range(200)
    ]
    expected, latest_by_key = {}, {}
    for key, position, value in rows:
        expected[position] = latest_by_key.get(key)
        latest_by_key[key] = expected[position] if value is None else value
    df, position = make_df("key int, at int, value int", rows), col("at")
    for block_size in (1, 7, 1_000):
        result = with_last_preceding_value(
            df, "key", floor(position / block_size), [position], col("value"), "latest"
        )
        assert collect_by_key(result, "at", "latest") == expected


def test_sales_use_point_in_time_costs(spark, source, target):
    changed_at = datetime(2024, 7, 5, 15, 30, tzinfo=UTC)
    posts = [
        make_post(
            "product_cost", {"name": " Pie", "amount": 99}, received_at=changed_at
        ),
        make_post(
            "cost_import",
            {"rows": [{"name": "pie", "amount": n} for n in (98, 3)]},
            received_at=changed_at,
        ),
        make_post(
            "product_cost", {"name": "soup", "amount": 5}, received_at=changed_at
        ),
        make_post(
            "product_cost", {"name": "pie", "amount": 50}, received_at=time_ago(days=-1)
        ),
    ]
    order_times = [
        datetime(2024, 7, 1, 2, tzinfo=UTC),
        changed_at - timedelta(microseconds=1),
        changed_at,
        time_ago(days=1),
    ]
    source_dir = source(
        api_posts=posts * 2,
        shop_settings=[make_setting("product_cost", "pie", 1.005, time_ago(days=0))],
        lookup_rules=[make_rule("alias", "tart", "pie")],
        food_orders=[
            make_order(order_id=n, created_at=created_at)
            for n, created_at in enumerate(order_times)
        ],
        order_items=[
            *(make_item(n, "Tart") for n in range(4)),
            make_item(1, "Soup", 2),
            make_item(2, "Soup", 4),
            make_item(3, None, None),
        ],
    )
    monthly_cogs = finance.cost_history_restatement(spark, source_dir, target)
    assert collect_by_key(
        monthly_cogs, "month_start product", "units cogs_then uncosted_units cogs_now"
    ) == {
        (JUNE, "pie"): (1, to_money(1.01), 0, 3),
        (JULY, "pie"): (3, to_money(7.01), 0, 9),
        (JULY, "soup"): (6, 20, 2, 30),
        (JULY, None): (0, 0, 0, 0),
    }
    history = collect_by_key(
        Warehouse(spark, target)["cost_history"].filter("product = 'pie'"),
        "cost",
        "valid_from valid_until",
    )
    assert history == {
        to_money(1.005): (None, changed_at),
        3: (changed_at, time_ago(days=-1)),
        50: (time_ago(days=-1), None),
    }


def test_recipe_cost_is_null_unless_all_ingredients_are_costed(spark, source, target):
    costs = [
        make_setting("ingredient_cost", *cost)
        for cost in [("Flour", 2.5), ("Egg", 0.333), ("Water", 0)]
    ]
    recipes = {
        "pie": {"Flour": 0.2, "Egg": 2},
        "flan": {"Egg": 1, "Sugar": 1},
        "ice": {"Water": 1},
    }
    source_dir = source(
        recipes=[
            make_recipe(product, *line)
            for product, ingredients in recipes.items()
            for line in ingredients.items()
        ],
        shop_settings=[make_setting("product_cost", "pie", 1), *costs],
        food_orders=[
            make_order(order_id=1),
            make_order(order_id=2, created_at=time_ago(days=91)),
        ],
        order_items=[
            make_item(1, "Pie", 11),
            make_item(1, "pie ", -1),
            make_item(2, "Pie", 50),
            make_item(1, "Flan", 2),
        ],
    )
    report = finance.recipe_costing(spark, source_dir, target)
    assert collect_by_key(
        report,
        "product",
        "recipe_lines uncosted_lines recipe_cost entered_cost units cogs_gap",
    ) == {
        "pie": (2, 0, to_money(1.17), 1, 10, to_money(1.7)),
        "flan": (2, 1, None, None, 2, None),
        "ice": (1, 0, None, None, 0, None),
    }
    assert collect_by_key(
        Warehouse(spark, target)["recipe_cost_sheet"], "name", "amount"
    ) == {"pie": to_money(1.17)}


def test_customers_are_linked_by_normalized_phone_number(
    spark, source, target, monkeypatch
):
    phones = {
        1: "(00) 0000-1234",
        2: "0000001234 ",
        3: "00.0000.1234",
        4: "00000000",
        5: "00000000",
    }
    phones |= {6: "1234", 7: "1234", 8: None}
    diners = [
        {"customer_id": n, "store_id": n % 2, "phone": phone}
        for n, phone in phones.items()
    ]
    order_ages = [(1, 40), (1, 50), (2, 30), (4, 40), (4, 50)]
    orders = [
        make_order(customer_id=n, created_at=time_ago(days=days))
        for n, days in order_ages
    ]
    source_dir = source(
        diners=diners,
        food_orders=[
            *orders,
            make_order(customer_id=5),
            make_order(customer_id=3, status="canceled"),
        ],
    )
    linked_customers = customers.cross_store_customers(spark, source_dir, target)
    assert collect_by_key(
        linked_customers,
        "customer_id",
        "person_id person_stores person_orders person_spend active_elsewhere",
    ) == {
        **{n: (1, 2, 3, 30, n == 1) for n in (1, 2, 3)},
        4: (4, 1, 2, 20, False),
        5: (5, 1, 1, 10, False),
        **{n: (n, 1, 0, 0, False) for n in (6, 7, 8)},
    }
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert row_multiset(
        customers.cross_store_customers(spark, source_dir)
    ) == row_multiset(linked_customers)


def test_product_pairs_handle_large_basket_of_infrequent_items(spark, source):
    base_baskets = {
        1: ["Pie", "pie", "Tea"],
        2: ["Pie", "Tea", "Soup"],
        3: ["Pie"],
        4: ["Soup", *map(str, range(20_000))],
    }
    side_dishes = [f"side {n}" for n in range(150)]
    baskets = base_baskets | {5: side_dishes, 6: side_dishes}
    items = [make_item(n, name) for n, names in baskets.items() for name in names]
    source_dir = source(
        food_orders=[make_order(order_id=n) for n in baskets], order_items=items
    )
    report = menu.products_bought_together(spark, source_dir, min_orders=2)
    pairs = collect_by_key(report, "product partner", "together confidence lift")
    assert (pairs.pop(("pie", "tea")), pairs.pop(("tea", "pie"))) == (
        (2, 2 / 3, 2),
        (2, 1, 2),
    )
    assert pairs == {
        (product, partner): (2, 1, 3)
        for product in side_dishes
        for partner in side_dishes
        if product != partner
    }


def test_purchases_are_reconciled_with_ingredient_usage(spark, source):
    invoice = {
        "invoice_id": 1,
        "supplier_name": "Mill",
        "issued_on": date(2024, 7, 3),
        "amount": to_money(12),
    }
    source_dir = source(
        recipes=[
            make_recipe("pie", "Flour", 0.25),
            make_recipe("pie", "Salt", 0.01),
            make_recipe("pie", "Egg", 1, "un"),
        ],
        lookup_rules=[
            make_rule("ingredient_supplier", name, "Mill") for name in ("Flour", "Salt")
        ],
        shop_settings=[
            make_setting("ingredient_cost", "Flour", 4),
            make_setting("ingredient_cost", "Egg", 0.5),
        ],
        food_orders=[make_order(order_id=1), make_order(order_id=2, status="canceled")],
        order_items=[make_item(1, "Pie", 10), make_item(2, "Pie", 99)],
        invoices=[invoice, invoice | {"invoice_id": 2, "issued_on": JUNE}],
    )
    report = finance.purchases_vs_usage(spark, source_dir)
    assert collect_by_key(
        report,
        "month_start supplier_name",
        "used_cost uncosted invoice_count invoiced gap",
    ) == {
        (JULY, "Mill"): (10, 1, 1, 12, 2),
        (JULY, None): (5, 0, 0, 0, -5),
        (JUNE, "Mill"): (0, 0, 1, 12, 12),
    }
