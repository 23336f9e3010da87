"""Test reports on small inputs against hand-computed results, covering ties, nulls, boundary values and empty scopes."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from tests.builders import (
    NOW,
    RULES,
    time_ago,
    make_event,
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
)
from tillhouse import Warehouse
from tillhouse.catalog import JOBS
from tillhouse.plans.defaults import CHAT_GROUP_ID, CHAT_OWNER_IDS, CLOCK

ALIAS_RULES = [
    *RULES,
    make_rule("alias", "tart", "pie"),
    make_rule("alias", "flan", "tart"),
]


def local_datetime(month, day, hour=12, minute=0, second=0):
    return datetime(2024, month, day, hour, minute, second, tzinfo=ZoneInfo(CLOCK.zone))


def make_served_orders(count, service_minutes, hour, **columns):
    """Build ``count`` orders created yesterday at ``hour``, each completed after ``service_minutes``."""
    seconds = round(service_minutes * 60)
    completed_at = local_datetime(7, 16, hour, seconds // 60, seconds % 60)
    return [
        make_order(
            created_at=local_datetime(7, 16, hour), completed_at=completed_at, **columns
        )
        for _ in range(count)
    ]


def make_delivery_order(address, total=10, **columns):
    return make_order(total, order_type="delivery", address_text=address, **columns)


@pytest.fixture
def shop(spark, source):
    """Return a factory that builds a warehouse and returns a function for running jobs on it."""

    def build(**tables):
        folder = source(**tables)
        return lambda job_name, *args: JOBS[job_name](spark, folder, *args)

    return build


def test_summary_and_costs(shop):
    run = shop(
        food_orders=[
            make_delivery_order(
                "Oak Park 1",
                100,
                order_id=1,
                customer_id=1,
                channel="app",
                brand="Grill",
            ),
            make_delivery_order(
                "Elsewhere", 50, order_id=2, customer_id=1, created_at=time_ago(days=90)
            ),
            make_order(
                30,
                order_id=3,
                customer_id=2,
                created_at=time_ago(days=90, microseconds=1),
                brand="Gone",
            ),
            make_order(999, order_id=4, customer_id=3, status="canceled"),
        ],
        order_items=[
            make_item(1, " Tart", 2, 60),
            make_item(1, "Soup", 3, 40),
            make_item(2, "Pie", 1, 20),
            make_item(4, "Soup", 9),
        ],
        lookup_rules=ALIAS_RULES,
        shop_settings=[
            make_setting("product_cost", "pie", 10),
            make_setting("channel_fee", "app", 20),
            make_setting("pnl_config", "tax_pct", 10),
            make_setting("pnl_config", "delivery_cost", 5),
        ],
    )
    costs = collect_by_key(
        run("cogs_estimate"), "brand", "item_revenue mapped_revenue mapped_cogs cogs"
    )
    assert costs == {
        None: (120, 80, 30, 45),
        "Grill": (100, 60, 20, to_money(33.33)),
        "Gone": (0, 0, 0, 0),
    }
    # Profit is 150 revenue minus 20 commission, 15 tax, 45 COGS and 10 delivery cost.
    assert collect_single_row(run("executive_summary")) == {
        **{
            "ticket": 75,
            "orders_per_day": 1,
            "margin_pct": 40,
            "coverage_pct": pytest.approx(200 / 3),
        },
        **{
            "top_region": "Oak Park",
            "top_region_pct": 50,
            "top_product": "Pie",
            "top_qty": 3,
        },
        **{"customers": 2, "repeat_pct": 50, "mean_spend": 90},
    }
    assert collect_by_key(
        run("monthly_store_pnl"),
        "month_start",
        "orders revenue commission tax cogs delivery profit",
    ) == {
        date(2024, 7, 1): (1, 100, 20, 10, 0, 5, 65),
        date(2024, 4, 1): (2, 80, 0, 8, 10, 5, 57),
    }


def test_baselines_and_cancellations(shop):
    run = shop(
        food_orders=[
            *(
                make_order(created_at=ts)
                for ts in (
                    NOW,
                    time_ago(hours=1),
                    time_ago(hours=1, microseconds=1),
                    time_ago(microseconds=-1),
                )
            ),
            *(
                make_order(status="canceled", cancel_reason=reason)
                for reason in (" late ", "late", None, "  ")
            ),
            *(
                make_order(created_at=local_datetime(7, 10, *time))
                for time in [(20, 30, 59), (20, 31), (21, 30, 59), (21, 31)]
            ),
            make_order(created_at=local_datetime(5, 22), status=None),
            make_order(created_at=local_datetime(5, 15)),
        ]
    )
    metric_columns = "today_orders today_canceled last_hour samples typical typical_canceled typical_hour top_cancel_reason"
    busy = (3, 4, 2, 2, 1.5, 0, 2, "late")
    idle = (0, 0, 0, 0, 0, 0, 0, None)
    assert collect_by_key(
        run("order_volume_baselines"), "store_id", metric_columns
    ) == {None: busy, 1: busy, 2: idle}
    reasons = collect_by_key(run("cancellation_reasons"), "store_id reason", "orders")
    assert reasons == {
        (store, reason): 2 for store in (None, 1) for reason in ("late", "unknown")
    }
    assert collect_by_key(run("notification_feed"), "topic rank", "subject figure") == {
        ("alert", 1): ("cancellations", 4),
        ("daily_close", 1): ("revenue", 30),
        ("weekly_brief", 1): ("revenue", 40),
    }


def test_service_time_baseline_and_heartbeat(shop):
    def make_timed_order(service_minutes, status="closed", **offset):
        return make_order(
            status=status,
            created_at=time_ago(seconds=60 * service_minutes, **offset),
            completed_at=time_ago(**offset),
        )

    run = shop(
        food_orders=[
            *(
                make_timed_order(1),
                make_timed_order(180, hours=1),
                make_timed_order(180.5),
                make_timed_order(9, "confirmed"),
            ),
            *(
                make_timed_order(20, weeks=8, minutes=59),
                make_timed_order(70, weeks=1, minutes=60),
            ),
        ],
        feed_events=[
            make_event("polling", "{", received_at=time_ago(minutes=2, seconds=30)),
            make_event(
                "polling", "", received_at=time_ago(seconds=29), store_code="a1"
            ),
            make_event("pos_sale", "", received_at=time_ago(seconds=-1)),
        ],
    )
    service_times = collect_by_key(
        run("service_time_baseline"),
        "store_id",
        "samples median_minutes history_samples typical_minutes",
    )
    assert service_times == {
        None: (2, 90.5, 1, 20),
        1: (2, 90.5, 1, 20),
        2: (0, None, 0, None),
    }
    assert collect_by_key(run("feed_heartbeat"), "store_id", "silent_minutes") == {
        None: 0,
        1: 3,
        2: None,
    }


def test_periods_scopes_and_chat_answers(shop):
    def make_question(text, post_id):
        # The chat messages are synthetic.
        context = {
            "key": {"remoteJid": CHAT_GROUP_ID},
            "contextInfo": {"mentionedJid": [CHAT_OWNER_IDS[0]]},
        }
        return make_post(
            "chat",
            {"data": context | {"message": {"conversation": text}}},
            post_id=post_id,
        )

    run = shop(
        food_orders=[
            make_order(
                10.01,
                created_at=local_datetime(7, 17, 0),
                brand="Zunga",
                site="Zunga",
                channel="",
            ),
            make_order(20, created_at=local_datetime(7, 16, 23, 59, 59), brand="Zunga"),
            make_order(
                status="canceled",
                created_at=local_datetime(7, 14, 23),
                site="North",
                channel="App",
            ),
            make_order(status=None, created_at=local_datetime(6, 18, 0), channel="app"),
            make_order(5, created_at=local_datetime(4, 20, 23, 59), brand="Old"),
        ],
        shop_settings=[make_setting("exclusion", "bag")],
        food_suppliers=[make_supplier("Mill")],
        api_posts=[
            make_question("TICKET da semana", 1),
            make_question("cancelados semana passada", 2),
            make_question("oi", 3),
        ]
        * 2,
    )
    assert collect_by_key(
        run("sales_by_period"), "period", "orders ticket canceled"
    ) == {
        **{
            "today": (1, to_money(10.01), 0),
            "yesterday": (1, 20, 0),
            "this_week": (2, to_money(15.01), 0),
        },
        **{"last_week": (0, 0, 1), "last_month": (0, 0, 0), "date_range": (1, 5, 0)},
        **dict.fromkeys(
            ["this_month", "last_30_dates", "rolling_60_days"], (2, to_money(15.01), 1)
        ),
    }
    assert collect_by_key(
        run("sales_kpis_by_scope"),
        "brand site",
        "orders all_orders cancel_pct orders_per_day",
    ) == {
        (None, None): (2, 4, 25, to_money(0.1)),
        ("Zunga", None): (2, 2, 0, to_money(0.1)),
        (None, "North"): (0, 1, 100, 0),
        **dict.fromkeys([("Zunga", "Zunga"), (None, "Zunga")], (1, 1, 0, 0)),
    }
    assert set(collect_by_key(run("dimension_values"), "dimension label", "label")) == {
        *[
            ("brand", "Zunga"),
            ("brand", "Old"),
            ("site", "North"),
            ("excluded_product", "bag"),
            ("supplier", "Mill"),
        ],
        *[("channel", ""), ("channel", "App"), ("channel", "app")],
    }
    answers = collect_by_key(run("answer_questions"), "post_id metric", "figure")
    assert answers == {
        (1, "ticket"): to_money(15.01),
        (1, "orders"): 2,
        (2, "canceled"): 1,
        (3, "help"): None,
    }


def test_customer_reports(spark, shop, target):
    order_ages = {1: [30, 31], 2: [30.5, 61, 62, 63], 3: [91, 92], 4: [1], 5: [2]}
    customers = [
        (1, "One", "11111"),
        (2, None, "22222"),
        (3, "Three", "3333"),
        (4, "Four", None),
    ]
    run = shop(
        food_orders=[
            *(
                make_order(customer_id=customer_id, created_at=time_ago(days=days))
                for customer_id, ages in order_ages.items()
                for days in ages
            ),
            make_order(customer_id=4, created_at=time_ago(days=31), status="canceled"),
            make_order(500),
        ],
        diners=[
            {"customer_id": customer_id, "customer_name": name, "phone": phone}
            for customer_id, name, phone in customers
        ],
    )
    assert collect_by_key(
        run("customer_base_report", target), "label", "customers"
    ) == {
        **{"1": 2, "2-3": 2, "4-6": 1, "0-30": 3, "30-60": 1, "90+": 1},
        **{"2024-04-15": 1, "2024-05-13": 1, "2024-06-10": 2, "2024-07-15": 1},
    }
    published = Warehouse(spark, target)
    for get_report in (run, published.find):
        kpis = collect_by_key(
            get_report("customer_kpis"),
            "customers",
            "repeat_pct new_30d mean_spend lapsed lapsed_spend",
        )
        assert kpis == {5: (60, 1, 20, 2, 60)}
        assert collect_by_key(get_report("top_customers"), "rank", "customer_id") == {
            1: 2,
            2: 1,
            3: 3,
            4: 4,
        }
    assert collect_by_key(
        run("lapsed_customers"), "customer_id", "orders idle_days"
    ) == {2: (4, 30)}
    winback = collect_by_key(
        run("winback_digest"),
        "rank",
        "customer_name idle_days spend lapsed lapsed_spend",
    )
    assert winback == {1: (None, 30, 40, 2, 60), 2: ("Three", 91, 20, 2, 60)}


def test_retention_trend_skips_cohorts_with_zero_retention(shop):
    months_by_customer = {1: [1, 3], 2: [2, 3], 3: [2], 4: [2], 5: [6, 7], 6: [6]}
    orders = [
        make_order(
            customer_id=customer_id,
            created_at=local_datetime(month, 1, 0),
            brand="Grill" if customer_id == 2 else None,
        )
        for customer_id, active_months in months_by_customer.items()
        for month in active_months
    ]
    trend = collect_by_key(
        shop(food_orders=orders)("month1_retention_trend"),
        "brand",
        "first_cohort first_pct last_pct delta",
    )
    assert trend == {None: (date(2024, 2, 1), to_money(33.3), 50, to_money(16.7))}


def test_weekly_and_daily_reports(shop):
    run = shop(
        food_orders=[
            make_order(100, order_id=1, created_at=NOW, site="North"),
            make_order(100, created_at=time_ago(weeks=1), brand="Grill"),
            make_order(100, created_at=time_ago(weeks=1, seconds=-1)),
            make_order(200, created_at=local_datetime(7, 12, 23)),
            make_order(6, created_at=local_datetime(7, 7, 23)),
            make_order(created_at=time_ago(days=84)),
            make_order(created_at=time_ago(days=84, seconds=1)),
        ],
        order_items=[
            make_item(1, "b", 2),
            make_item(1, "B ", 2),
            make_item(1, None, 9),
            make_item(1, "c", None),
            make_item(1, "d", None),
        ],
    )
    heatmap = collect_by_key(run("demand_heatmap"), "dow local_hour", "orders")
    assert heatmap == {(day, hour): 0 for day in range(7) for hour in range(20, 24)} | {
        (3, 21): 3,
        (5, 23): 1,
        (0, 23): 1,
    }
    comparison = collect_by_key(
        run("weekend_vs_midweek"),
        "site",
        "weekend_per_day midweek_per_day ticket_gap_pct notable",
    )
    assert comparison == {None: (1, 1.5, 3, True), "North": (None, 1, None, False)}
    revenue_by_week = {
        date(2024, 4, 22): 10,
        date(2024, 7, 1): 6,
        date(2024, 7, 8): 400,
        date(2024, 7, 15): 100,
    }
    assert (
        collect_by_key(run("weekly_trend"), "week_start", "revenue") == revenue_by_week
    )
    week_to_date = collect_by_key(
        run("week_to_date"), "site", "orders prior_orders delta_pct"
    )
    assert week_to_date == {None: (1, 1, 0), "North": (1, 0, None)}
    assert collect_by_key(run("daily_close"), "orders", "typical delta_pct top3") == {
        1: (2, -50, "B  (2), b (2), c (0)")
    }
    assert collect_by_key(
        run("weekly_brief"), "section label", "revenue delta_pct"
    ) == {
        ("week", "last"): (400, pytest.approx(39_400 / 6)),
        ("week", "before"): (6, None),
        ("brand", "Grill"): (100, None),
        **dict.fromkeys(
            [("best_day", "2024-07-10"), ("worst_day", "2024-07-10")], (200, None)
        ),
    }


def test_service_times(spark, shop, target):
    run = shop(
        food_orders=[
            *make_served_orders(5, 24, hour=19),
            *make_served_orders(5, 27, hour=19),
            *make_served_orders(6, 18, hour=20),
            *make_served_orders(5, 20, hour=15),
            *make_served_orders(4, 1, hour=9, site="North"),
            *make_served_orders(2, 0.99, hour=9, site="North"),
            make_order(status="canceled", site="South"),
        ]
    )
    run("operations_report", target)
    for get_report in (run, Warehouse(spark, target).find):
        assert collect_by_key(
            get_report("service_time_by_hour"), "local_hour", "median_minutes"
        ) == {19: 26, 20: 18, 15: 20}
        peak = collect_by_key(
            get_report("peak_bottleneck"),
            "peak_minutes",
            "offpeak_minutes delta_pct bottleneck",
        )
        assert peak == {23: (20, 15, True)}
    coverage = collect_by_key(
        run("service_time_coverage"), "site", "orders measurable pct is_low"
    )
    assert coverage == {
        None: (27, 25, 93, False),
        "North": (6, 4, 67, True),
        "South": (0, 0, 0, True),
    }


def test_addresses_and_deliveries(spark, shop, target):
    coordinates = {"lat": to_money(0), "lng": to_money(0)}
    run = shop(
        food_orders=[
            make_delivery_order(
                "OAK PARK 1",
                30,
                order_id=1,
                neighborhood="North",
                created_at=time_ago(days=90),
                **coordinates,
            ),
            make_delivery_order(
                "x" * 70 + "a",
                15,
                neighborhood=" West ",
                customer_id=1,
                site="South",
                lat=to_money(1),
            ),
            make_delivery_order("x" * 70 + "b", 5, neighborhood=" "),
            make_delivery_order("", status="canceled", **coordinates),
            make_delivery_order("Elm", status=None),
            make_order(address_text="Counter"),
        ],
        recipes=[make_recipe("pie", "Flour", 1), make_recipe("pie", "Egg", 1)],
    )
    unmatched = collect_by_key(
        run("unmatched_addresses"), "rank", "address_prefix orders"
    )
    assert unmatched == {1: ("x" * 70, 2), 2: ("", 1), 3: ("Elm", 1)}
    areas = collect_by_key(
        run("delivery_area_report", target),
        "rank",
        "area customers share_pct all_orders with_neighborhood",
    )
    assert areas == {
        1: ("Oak Park", 0, 60, 3, 3),
        2: ("West", 1, 30, 3, 3),
        3: ("no address", 0, 10, 3, 3),
    }
    for get_report in (run, Warehouse(spark, target).find):
        assert collect_by_key(
            get_report("delivery_points"), "order_id", "lat total"
        ) == {1: (0, 30)}
    shares = collect_by_key(
        run("top_region_share"), "site", "top_region top_region_pct"
    )
    assert shares == {None: ("Oak Park", to_money(33.3)), "South": (None, 0)}
    assert collect_by_key(
        run("enrichment_profile"), "dimension label", "row_count"
    ) == {
        **{
            ("brand", None): 6,
            ("site", None): 5,
            ("site", "South"): 1,
            ("region", "Oak Park"): 1,
            ("region", None): 4,
        },
        **{
            ("neighborhood", label): 2 if label is None else 1
            for label in ("North", " West ", " ", None)
        },
        **{("catalog", "product_costs"): 0, ("catalog", "supplier_links"): 0},
        **{("catalog", "recipe_products"): 1, ("catalog", "recipe_lines"): 2},
    }


def test_products_and_ingredients(shop):
    line_items = [(" TART ", 14), ("Flan", 1), ("Pie\t", 1), (None, None), ("Bag", 0)]
    run = shop(
        food_orders=[make_order(order_id=1, created_at=time_ago(days=28))],
        order_items=[
            make_item(1, name, quantity, item_id=item_id)
            for item_id, (name, quantity) in enumerate(line_items)
        ],
        lookup_rules=[*ALIAS_RULES, make_rule("ingredient_supplier", "Flour", "Mill")],
        shop_settings=[
            make_setting("exclusion", "bag"),
            make_setting("product_cost", "pie", 0, time_ago(days=60)),
            make_setting("product_cost", "tea", 1, time_ago(days=60, seconds=1)),
            make_setting("stock", "Flour", 4),
            make_setting("ingredient_cost", "Flour", 20),
        ],
        recipes=[make_recipe("pie", "Flour", 0.5), make_recipe("pie", "Egg", 1, "un")],
        food_suppliers=[make_supplier("Mill", budget=100)],
    )
    products = collect_by_key(run("canonical_products"), "item_id", "product aliased")
    assert products == {
        0: ("pie", True),
        1: ("tart", True),
        2: ("pie\t", False),
        3: (None, False),
    }
    assert collect_by_key(run("cost_review"), "section rank", "display_name qty") == {
        **{
            ("uncosted", rank): line
            for rank, line in enumerate([("Pie\t", 1), ("Bag", 0), (None, 0)], 2)
        },
        **{("uncosted", 1): ("Flan", 1), ("stale", 1): (None, 1)},
    }
    needs = collect_by_key(
        run("ingredient_needs"), "ingredient", "need need_with_slack"
    )
    assert needs == {"Flour": (1.75, to_money(2.01)), "Egg": (3.5, 5)}
    assert list(collect_single_row(run("recipe_coverage")).values()) == [
        16,
        14,
        88,
        "Pie\t (1), Flan (1), Bag (0)",
    ]
    # Flour: 7 kg used in 28 days scales to 9 kg for 30 days with the safety margin; 4 kg are already in stock.
    purchases = collect_by_key(
        run("replenishment_run"),
        "supplier_name",
        "order_lines uncosted_lines amount over_budget",
    )
    assert purchases == {"Mill": (1, 0, 100, False), None: (1, 1, 0, None)}


def test_current_month_invoices_and_supplier_spend(shop):
    invoices = [
        ("Mill", date(2024, 7, 1)),
        ("Mill", date(2024, 7, 1)),
        ("MILL", date(2024, 7, 31)),
    ]
    invoices += [("Mill", date(2024, 6, 30)), ("Mill", None)]
    run = shop(
        invoices=[
            {
                "invoice_id": invoice_id,
                "supplier_name": name,
                "issued_on": issued_on,
                "amount": to_money(50),
            }
            for invoice_id, (name, issued_on) in enumerate(invoices)
        ],
        food_suppliers=[make_supplier("Mill", budget=100), make_supplier("Dairy")],
    )
    month_invoices = collect_by_key(
        run("month_invoices"), "invoice_id", "list_position month_total"
    )
    assert month_invoices == {2: (1, 150), 1: (2, 150), 0: (3, 150)}
    spend = collect_by_key(
        run("supplier_spend"), "supplier_name", "invoice_count spend over_budget"
    )
    assert spend == {
        "Mill": (2, 100, False),
        "MILL": (1, 50, None),
        "Dairy": (0, 0, False),
    }


def test_backtest_rounds_half_to_even_and_has_no_lookahead(shop):
    counts = {(6, 24): 2, (7, 1): 3, (7, 9): 1}
    orders = [
        make_order(created_at=local_datetime(*day))
        for day, count in counts.items()
        for _ in range(count)
    ]
    errors = collect_by_key(
        shop(food_orders=orders)("forecast_backtest"),
        "origin",
        "forecast_orders actual_orders abs_error",
    )
    assert errors == {date(2024, 6, 30): (2, 3, 1), date(2024, 7, 7): (2, 1, 3)}


def test_event_counts_and_running_totals(shop):
    created_at = local_datetime(7, 16, 23, 45).isoformat()
    first_event = make_event(
        "polling",
        {"id": 2, "total": 5, "created_at": created_at, "customer": {"id": 9}},
    )
    run = shop(
        food_orders=[make_order(order_id=1)],
        feed_events=[
            make_event(
                "polling", {"id": "2", "total": 8, "customer": {"id": 4}}, minute=1
            ),
            *(
                first_event,
                first_event,
                make_event("polling", "{"),
                make_event("backfill", {"id": 1}),
                make_event("pos_items", {"id_sale": 3}),
            ),
        ],
    )
    assert collect_by_key(
        run("ingest_audit"),
        "feed",
        "seen new_orders updated skipped item_lists rejected",
    ) == {
        "polling": (3, 1, 1, 0, 0, 1),
        "backfill": (1, 0, 0, 1, 0, 0),
        "pos_items": (1, 0, 0, 0, 1, 0),
    }
    assert collect_by_key(
        run("stream_customer_totals"), "source_customer_id", "orders spend"
    ) == {"9": (1, 8)}
    windows = [
        ("day", 0, 0),
        ("hour", 23, 0),
        *(("sliding", 23, minute) for minute in (0, 15, 30, 45)),
    ]
    counts = collect_by_key(
        run("stream_window_counts"), "window_kind window_start", "orders"
    )
    assert counts == {
        (kind, local_datetime(7, 16, hour, minute)): 1 for kind, hour, minute in windows
    }
