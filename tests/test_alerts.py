import random
from datetime import timedelta

from tests.builders import (
    NOW,
    make_event,
    make_df,
    collect_by_key,
    make_order,
    collect_dicts,
    table,
)
from tillhouse import Clock, Warehouse
from tillhouse.functions.columns import named
from tillhouse.operators import alert_ticks, alerts
from tillhouse.plans.defaults import CLOCK
from tillhouse.plans.monitoring import anomaly_alerts

MINUTE_MICROS = 60_000_000
BASELINE_METRICS = {
    **{
        "today_orders": 10,
        "typical": 10,
        "samples": 4,
        "today_canceled": 0,
        "typical_canceled": 0,
    },
    **{"last_hour": 3, "typical_hour": 3, "silent_minutes": 5},
    **{
        "median_micros": 20 * MINUTE_MICROS,
        "typical_micros": 20 * MINUTE_MICROS,
        "service_samples": 3,
        "history_samples": 4,
    },
}


def test_each_rule_fires_exactly_at_its_threshold():
    cases = [
        ({}, [], "ok"),
        ({"silent_minutes": 46, "last_hour": 0}, ["feed_down"], "critical"),
        ({"silent_minutes": 45, "last_hour": 0}, ["silence"], "critical"),
        ({"silent_minutes": None, "last_hour": 0}, ["silence"], "critical"),
        ({"silent_minutes": 46, "last_hour": 0, "typical_hour": 1.5}, [], "ok"),
        ({"today_orders": 5}, ["slow_day"], "warning"),
        ({"today_orders": 6}, [], "ok"),
        ({"today_orders": 5, "samples": 3}, [], "ok"),
        ({"today_orders": 14}, [], "ok"),
        ({"today_orders": 15}, ["strong_day"], "good"),
        (
            {"today_orders": 15, "today_canceled": 3},
            ["cancellations", "strong_day"],
            "warning",
        ),
        ({"today_canceled": 2}, [], "ok"),
        ({"today_canceled": 4, "typical_canceled": 1.5}, [], "ok"),
        ({"median_micros": 28 * MINUTE_MICROS}, ["slow_service"], "warning"),
        ({"median_micros": 28 * MINUTE_MICROS - 1}, [], "ok"),
        ({"median_micros": 28 * MINUTE_MICROS, "service_samples": 2}, [], "ok"),
    ]
    metrics = make_df(
        ", ".join(f"{name} double" for name in BASELINE_METRICS),
        [(BASELINE_METRICS | overrides).values() for overrides, *_ in cases],
    )
    rule_results = alerts.evaluate_rules()
    evaluated = metrics.select(
        *named(
            overall=alerts.overall_level(rule_results),
            **{rule: result.fired for rule, result in rule_results.items()},
        )
    )
    actual = [
        ([rule for rule in rule_results if row[rule]], row["overall"])
        for row in collect_dicts(evaluated)
    ]
    assert actual == [(fired, overall) for _, fired, overall in cases]


def test_published_cancellations_alert_includes_reason_unless_unknown(
    spark, source, target
):
    reasons = [(1, " late "), (1, "late"), (1, None), (2, ""), (2, " "), (2, "cold")]
    canceled = [
        make_order(status="canceled", store_id=store, cancel_reason=reason)
        for store, reason in reasons
    ]
    anomaly_alerts(spark, source(food_orders=canceled), target)
    assert collect_by_key(
        Warehouse(spark, target)["fired_alerts"], "store_id", "rule detail"
    ) == {
        1: ("cancellations", "late"),
        2: ("cancellations", None),
        None: ("cancellations", None),
    }


def test_tick_status_matches_batch_alerts_as_of_each_tick():
    rng = random.Random(6)
    midnight = CLOCK.midnight(CLOCK.today)
    ticks = [midnight + timedelta(minutes=10), NOW - timedelta(minutes=55), NOW]

    def random_time_near(tick, weeks_ago):
        # Many timestamps fall exactly on a tick or minute boundary, or one microsecond either side.
        offset = timedelta(
            minutes=rng.choice([0, 1, 5, -5, -59, -60, -61, -90]),
            microseconds=rng.choice([-1, 0, 1]),
        )
        return tick + offset - timedelta(weeks=weeks_ago)

    rows = []
    for _ in range(1_500):
        weeks_ago = rng.randint(0, 9)
        event_time = random_time_near(rng.choice(ticks), weeks_ago)
        service_time = timedelta(minutes=rng.randint(15, 30) * (1 if weeks_ago else 2))
        start = event_time if rng.random() < 0.5 else event_time - service_time
        status = rng.choice(["closed", "closed", "canceled", None])
        rows.append(
            make_order(
                created_at=start, completed_at=start + service_time, status=status
            )
        )
    orders = table("food_orders", rows)
    events = table(
        "feed_events",
        [make_event("polling", "", received_at=ticks[1] - timedelta(seconds=30))],
    )

    activity = alert_ticks.aggregate_order_activity(orders, midnight, CLOCK)
    heartbeats = alert_ticks.get_heartbeats(events, midnight)
    status = alert_ticks.status(
        alert_ticks.compute_tick_metrics(activity, heartbeats, midnight, CLOCK)
    )
    by_tick = collect_by_key(
        status, "tick", "today_orders last_hour silent_minutes fired_rules overall"
    )
    for tick in ticks:
        rules = {
            row["rule"]: row
            for row in collect_dicts(alerts.group_alerts(orders, events, Clock(tick)))
        }
        observed = (
            rules[rule]["observed"] for rule in ("slow_day", "silence", "feed_down")
        )
        fired = ",".join(sorted(rule for rule, row in rules.items() if row["fired"]))
        assert by_tick[tick] == (*observed, fired, rules["silence"]["overall"])
    assert "slow_service" in by_tick[NOW][3] and "feed_down" in by_tick[NOW][3]
