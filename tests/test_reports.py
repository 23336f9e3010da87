"""Tests for reports on small datasets, checked against hand-calculated values."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    NOW,
    time_ago,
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
    make_supplier,
    table,
)
from tillhouse import Clock, Scope, Warehouse
from tillhouse.operators import (
    chat,
    customers,
    delivery,
    finance,
    forecast,
    menu,
    operations,
    payables,
    sales,
    stock,
)
from tillhouse.operators.filters import measurable_orders
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.sales import sales_overview_report

LAST_30_DAYS = CLOCK.last_dates(30)


def make_orders_df(*rows):
    return table("food_orders", rows)


def make_settings_df(*rows):
    return table("shop_settings", rows)


def test_order_with_null_status_is_neither_valid_nor_cancelled():
    future_order = make_order(1_000, created_at=NOW + timedelta(microseconds=1))
    orders_df = make_orders_df(
        make_order(10),
        make_order(30, created_at=NOW),
        make_order(50, status="canceled"),
        make_order(status=None),
        future_order,
    )
    kpis = collect_by_key(
        sales.sales_kpis(orders_df, LAST_30_DAYS, 30),
        "all_orders",
        "orders revenue ticket canceled cancel_pct",
    )
    assert kpis == {4: (2, 40, 20, 1, 25)}


def test_commission_and_net_are_rounded_separately():
    orders_df = make_orders_df(
        make_order(10.05, channel="app"), make_order(1, channel="App"), make_order(2)
    )
    channels_df = sales.channel_net(
        orders_df,
        make_settings_df(make_setting("channel_fee", "app", 10)),
        LAST_30_DAYS,
    )
    assert collect_by_key(channels_df, "channel", "commission net unconfigured") == {
        "app": (to_money(1.01), to_money(9.05), 1),
        "App": (0, 1, 1),
        None: (0, 2, 1),
    }


def test_sales_overview_applies_scope_to_all_published_tables(spark, source, target):
    orders = [
        make_order(order_id=1, brand="O'Grill"),
        make_order(7, brand="O'Grill", created_at=time_ago(days=1)),
        make_order(),
    ]
    folder = source(
        food_orders=orders,
        order_items=[make_item(row["order_id"], "Pie") for row in orders],
    )
    sales_overview_report(
        spark,
        folder,
        target,
        scope=Scope(brand="O'Grill"),
        days=1,
        compare_with="yesterday",
    )
    warehouse = Warehouse(spark, target)
    for section in sales.SECTIONS:
        assert (
            sum(
                collect_by_key(
                    warehouse[f"sales_overview_{section}"], "label", "revenue"
                ).values()
            )
            == 10
        )
    assert (
        collect_single_row(warehouse["sales_kpis"])["revenue_per_day"]
        == collect_single_row(warehouse["channel_net"])["gross"]
        == 10
    )
    assert collect_single_row(warehouse["top_products"])["qty"] == 1
    assert collect_by_key(warehouse["period_comparison"], "brand", "other_revenue") == {
        None: 7,
        "O'Grill": 7,
    }


def test_cancelled_order_sets_first_order_date_but_not_cohort():
    order_history = [
        (time_ago(days=90), "canceled"),
        (time_ago(days=60), "closed"),
        (time_ago(days=1), "closed"),
    ]
    repeat_customer_orders = [
        make_order(customer_id=1, created_at=ts, status=status)
        for ts, status in order_history
    ]
    orders_df = make_orders_df(*repeat_customer_orders, make_order(customer_id=2))
    assert collect_by_key(
        customers.profiles(orders_df, CLOCK), "customer_id", "orders first_at"
    )[1] == (2, time_ago(days=90))
    may, july = date(2024, 5, 1), date(2024, 7, 1)
    assert collect_by_key(
        customers.cohort_retention(orders_df, CLOCK), "cohort month_offset", "pct"
    ) == {
        **{(may, 0): 100, (may, 1): 0, (may, 2): 100},
        **{(july, 0): 100, (july, 1): None, (july, 2): None},
    }


def test_overall_reorder_interval_includes_orders_after_the_eighth():
    orders_df = make_orders_df(
        *(
            make_order(customer_id=1, created_at=time_ago(days=n))
            for n in (40, 40, 39, 38, 37, 36, 35, 34, 0)
        )
    )
    cycles = collect_by_key(
        customers.reorder_cycles(orders_df, CLOCK),
        "order_no",
        "mean_days overall_mean_days",
    )
    assert cycles == {2: (0, 5)} | dict.fromkeys(range(3, 9), (1, 5))


def timed(minutes):
    return make_order(
        minutes,
        created_at=time_ago(days=1),
        completed_at=time_ago(days=1, minutes=-minutes),
    )


def test_service_times_include_only_durations_from_one_minute_to_three_hours():
    assert set(
        collect_by_key(
            measurable_orders(make_orders_df(*map(timed, (-5, 0.5, 1, 180, 180.5)))),
            "total",
            "total",
        )
    ) == {1, 180}
    by_type_df = operations.service_time_by_type(
        make_orders_df(*map(timed, range(10, 90, 10))), LAST_30_DAYS
    )
    assert collect_by_key(by_type_df, "order_type", "median_minutes p90_minutes") == {
        None: (45, 73)
    }


def test_peak_starts_at_sixty_percent_of_busiest_hour():
    hours = [17] * 5 + [18] * 6 + [19] * 10 + [20] * 10
    profile_df = operations.weekday_profile(
        make_orders_df(*(make_order(created_at=time_ago(hours=21 - h)) for h in hours)),
        LAST_30_DAYS,
        CLOCK,
    )
    assert collect_by_key(profile_df, "dow", "peak_start peak_hour orders_per_day") == {
        3: (18, 19, 31)
    }


def test_menu_quadrants_split_at_medians_of_costed_products():
    qty_and_cost = {
        "a": (40, 2),
        "b": (30, 8),
        "c": (20, 4),
        "d": (10, 6),
        "e": (999, None),
    }
    product_rows = [
        (product, qty, 10 * qty) for product, (qty, _) in qty_and_cost.items()
    ]
    products_df = make_df(
        "product string, qty bigint, revenue decimal(22,2)", product_rows
    )
    costs = [
        make_setting("product_cost", product, cost)
        for product, (_, cost) in qty_and_cost.items()
    ]
    quadrants = collect_by_key(
        menu.menu_quadrants(products_df, make_settings_df(*costs)),
        "product",
        "quadrant",
    )
    assert quadrants == {
        "a": "star",
        "b": "plowhorse",
        "c": "puzzle",
        "d": "dog",
        "e": None,
    }
    assert collect_by_key(
        menu.menu_quadrants(products_df, make_settings_df(costs[0])),
        "product",
        "quadrant",
    ) == dict.fromkeys(qty_and_cost)


def test_stalled_and_declining_flags_respect_thresholds():
    order_age_days = {1: 20, 2: 1, 3: 10, 4: 9.99}
    orders_df = make_orders_df(
        *(
            make_order(order_id=n, created_at=time_ago(days=days))
            for n, days in order_age_days.items()
        )
    )
    items = [(1, "steady", 10), (2, "steady", 6), (1, "Falling", 10), (2, " FALL ", 5)]
    items += [(3, "idle", 8), (4, "almost idle", 8), (3, "rare", 7), (3, "hidden", 8)]
    flagged_df = menu.find_stalled_or_declining_products(
        orders_df,
        table("order_items", [make_item(*item) for item in items]),
        table(
            "lookup_rules",
            [
                make_rule("alias", "fall", "falling"),
                make_rule("alias", "not sold", "steady"),
            ],
        ),
        make_settings_df(make_setting("exclusion", "hidden")),
        CLOCK,
    )
    assert collect_by_key(flagged_df, "product", "flag drop_pct") == {
        "falling": ("declining", 50),
        "idle": ("stalled", None),
    }


@pytest.mark.parametrize(
    "term, found", [(" CÃO ", {1, 2}), ("%", {3}), ("  ", {1, 2, 3, 4})]
)
def test_search_is_literal_and_ignores_case_and_accents(term, found):
    products_df = make_df(
        "n int, display_name string",
        [(1, "Porção"), (2, "PORCÃO"), (3, "100%"), (4, None)],
    )
    assert (
        set(collect_by_key(menu.search_products(products_df, term), "n", "n")) == found
    )


def test_density_grid_cells_include_lower_bound():
    orders = (
        make_order(order_type="delivery", lat=to_money(lat), lng=to_money(0))
        for lat in (-0.002, -0.0001, 0, None)
    )
    grid_df = delivery.delivery_density(
        make_orders_df(*orders), LAST_30_DAYS, to_money(0.002)
    )
    assert collect_by_key(grid_df, "lat", "orders") == {
        to_money(-0.001): 2,
        to_money(0.001): 1,
    }


@pytest.mark.parametrize("scale", [1, 10_000_000], ids=["small", "billions"])
def test_pnl_extrapolates_cogs_for_uncosted_items(scale):
    common_fields = {
        "total": 100 * scale,
        "discount": 5 * scale,
        "channel": "app",
        "order_type": "delivery",
    }
    orders_df = make_orders_df(
        *(make_order(order_id=n, **common_fields) for n in range(10))
    )
    items_df = table(
        "order_items",
        [
            make_item(1, " Pie ", 21 * scale, 600 * scale),
            make_item(2, "Soup", 3, 300 * scale),
        ],
    )
    settings_df = make_settings_df(
        make_setting("product_cost", "pie", 10),
        make_setting("channel_fee", "app", 12),
        make_setting("pnl_config", "tax_pct", 6),
        make_setting("pnl_config", "delivery_cost", 7 * scale),
    )
    totals_df = finance.compute_pnl_totals(orders_df, items_df, settings_df)
    expected = dict(
        gross=1050,
        discounts=50,
        revenue=1000,
        commission=120,
        tax=60,
        cogs=315,
        delivery=70,
        profit=435,
    )
    assert collect_by_key(finance.pnl_statement(totals_df), "label", "amount") == {
        label: n * scale for label, n in expected.items()
    }
    assert collect_single_row(finance.summary(totals_df))[
        "margin_pct"
    ] == pytest.approx(43.5)


def test_site_filter_applies_to_revenue_but_not_goal():
    clock = Clock(datetime(2024, 7, 11, 20, tzinfo=UTC))
    orders_df = make_orders_df(
        *(
            make_order(10_000, site=name, brand=name, created_at=time_ago(days=12))
            for name in ("North", "South")
        )
    )
    goals_df = table(
        "revenue_goals",
        [{"goal_month": date(2024, 7, 1), "brand": "all", "goal": to_money(30_000)}],
    )
    pacing_df = finance.goal_pacing(orders_df, goals_df, clock, site="North")
    assert collect_by_key(
        pacing_df, "brand", "pace projection days_left needed_per_day on_pace"
    ) == {
        "all": (1_000, 31_000, 21, to_money(952.38), True),
        "North": (1_000, 31_000, 21, None, None),
        "South": (0, 0, 21, None, None),
    }


def test_payables_schedule_when_run_on_anchor_day():
    monday_clock = Clock(datetime(2026, 7, 13, 15, tzinfo=UTC))
    suppliers = [
        make_supplier("Mill"),
        make_supplier("Farm", "fri,wed", 21),
        make_supplier("Dairy", "someday", budget=200),
    ]
    schedule_df = payables.payables_schedule(
        table("food_suppliers", suppliers), monday_clock
    )
    assert collect_by_key(
        payables.payables_concentration(schedule_df), "due_date", "supplier_names clash"
    ) == {
        date(2026, 8, 5): ("Farm", False),
        date(2026, 8, 12): ("Dairy, Mill", True),
    }


def test_trend_factor_is_clamped_and_requires_minimum_history():
    expected = {
        (100, 19): 1.0,
        (100, 20): 1.5,
        (10, 100): 0.6,
        (0, 0): 1.0,
        (25, 20): 1.25,
    }
    trends_df = make_df("recent int, prior int", expected).select(
        "*", *forecast.trend_columns(col("recent"), col("prior"))
    )
    assert (
        collect_by_key(
            trends_df.withColumn("factor", col("trend_up") / col("trend_down")),
            "recent prior",
            "factor",
        )
        == expected
    )


def test_forecast_uses_weekday_quartiles():
    friday_counts = enumerate((10, 80, 20, 70, 30, 60, 40, 50))
    orders_df = make_orders_df(
        *(
            make_order(1, created_at=time_ago(days=5, weeks=week))
            for week, n in friday_counts
            for _ in range(n)
        )
    )
    metric_columns = "factor orders_low orders orders_high revenue"
    actual = collect_by_key(
        forecast.demand_forecast(orders_df, CLOCK), "forecast_date", metric_columns
    )
    assert actual == {date(2024, 7, 19): (1.0, 30, 45, 70, 45)}


def test_stock_plan_and_critical_stock_are_derived_from_units_sold():
    rules_df = table("lookup_rules")
    items_df = table("order_items", [make_item(1, "Pie", 280)])
    recipes_df = table(
        "recipes", [make_recipe("pie", "Flour", 0.021), make_recipe("pie", "Salt", 0.1)]
    )
    usage_df = stock.ingredient_usage(
        make_orders_df(make_order(order_id=1)), items_df, rules_df, recipes_df, CLOCK
    )
    stock_plan_df = stock.stock_plan(
        usage_df, rules_df, make_settings_df(make_setting("stock", "Flour", 0.5))
    )
    assert collect_by_key(stock_plan_df, "ingredient", "daily_use need buy") == {
        "Flour": (to_money(0.21), to_money(7.56), to_money(7.06)),
        "Salt": (1, 36, 36),
    }
    flagged = collect_by_key(
        stock.critical_stock(stock_plan_df), "state", "ingredient cover_days"
    )
    assert flagged == {
        "critical": ("Flour", pytest.approx(0.5 / 0.21)),
        "unknown": ("Salt", None),
    }


def test_routes_only_questions_addressed_to_assistant():
    # These chat messages and IDs are synthetic.
    def make_message(text, group="ops", mention="42@chat", from_me=False):
        content = {
            "extendedTextMessage": {
                "text": text,
                "contextInfo": {"mentionedJid": [mention]},
            }
        }
        return {
            "data": {
                "key": {"remoteJid": group, "fromMe": from_me},
                "contextInfo": {},
                "message": content,
            }
        }

    payloads = [
        make_message("Pedidos CANCELADOS semana passada"),
        {"body": make_message("x" * 20_000 + " MÊS PASSADO estoque")},
        make_message(None),
        *(
            make_message("meta", group="other"),
            make_message("meta", mention="7@chat"),
            make_message("meta", from_me=True),
            "{",
        ),
    ]
    posts_df = table(
        "api_posts",
        [make_post("chat", payload, post_id=n) for n, payload in enumerate(payloads)]
        * 2,
    )
    assert collect_by_key(
        chat.route_questions(posts_df, "ops", ["42"]), "post_id", "period intent"
    ) == {
        0: ("last_week", "cancellations"),
        1: ("last_month", "stock"),
        2: ("this_month", "help"),
    }
