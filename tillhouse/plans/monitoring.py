"""Alerts, digests and answers to chat questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import NAMED_PERIODS, Clock, PeriodSpec
from tillhouse.operators import (
    alerts,
    chat,
    customers,
    digests,
    finance,
    menu,
    sales,
    stock,
)
from tillhouse.operators.filters import get_order_items, valid_orders
from tillhouse.plans.arguments import resolve_report_period
from tillhouse.plans.defaults import CHAT_GROUP_ID, CHAT_OWNER_IDS, CLOCK
from tillhouse.sources.event_log import read_log
from tillhouse.sources.files import reliable_checkpoint
from tillhouse.sources.warehouse import Warehouse


def order_volume_baselines(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK
) -> DataFrame:
    """Compare today's orders, cancellations and last-hour volume with the weekday baseline, overall and per store."""
    return alerts.order_volume_baselines(
        *Warehouse(spark, source).read("food_orders", "stores"), clock
    )


def feed_heartbeat(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, log: str | None = None
) -> DataFrame:
    """Return the minutes since the last event arrived, overall and per store, to detect a stopped collector."""
    tables = Warehouse(spark, source)
    events = tables["feed_events"] if log is None else read_log(spark, log)
    return alerts.feed_heartbeat(events, tables["stores"], clock)


def service_time_baseline(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK
) -> DataFrame:
    """Compare the last hour's service time with the same hour in previous weeks, overall and per store."""
    return alerts.service_time_baseline(
        *Warehouse(spark, source).read("food_orders", "stores"), clock
    )


def cancellation_reasons(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK, period: PeriodSpec = 30
) -> DataFrame:
    """Count a period's cancelled orders by reason, overall and per store."""
    return alerts.count_cancel_reasons(
        Warehouse(spark, source)["food_orders"],
        resolve_report_period(clock, period, min_days=1),
    )


def anomaly_alerts(
    spark: SparkSession, source: str, target: str | None = None, *, clock: Clock = CLOCK
) -> DataFrame:
    """Evaluate the six anomaly rules overall and per store, publish ``fired_alerts``, and return all results."""
    tables = Warehouse.for_job(spark, source, target)
    with tables.commit() as commit:
        inputs = tables.read("food_orders", "feed_events", "stores")
        commit.replace("alert_verdicts", alerts.anomaly_alerts(*inputs, clock))
        commit.replace(
            "fired_alerts",
            commit.written("alert_verdicts").filter("fired").drop("fired"),
        )
    return tables["alert_verdicts"].drop("detail")


def daily_close(spark: SparkSession, source: str, *, clock: Clock = CLOCK) -> DataFrame:
    """Build the end-of-day digest: today's sales versus the weekday baseline, and the three best sellers."""
    return digests.daily_close(
        *Warehouse(spark, source).read("food_orders", "order_items"), clock
    )


def weekly_brief(
    spark: SparkSession, source: str, *, clock: Clock = CLOCK
) -> DataFrame:
    """Build the Monday digest: the last full week versus the prior week, by brand, with its best and worst day."""
    return digests.weekly_brief(Warehouse(spark, source)["food_orders"], clock)


def notification_feed(
    spark: SparkSession, source: str, target: str | None = None, *, clock: Clock = CLOCK
) -> DataFrame:
    """Publish the notifications from alerts and digests as a single ``outbox`` table."""
    tables = Warehouse.for_job(spark, source, target)
    orders, items = tables.read("food_orders", "order_items")
    # This lookback window covers both menu reviews, so the largest table is scanned only once.
    recent_items = get_order_items(
        valid_orders(orders, clock.rolling(menu.WATCH_DAYS)), items
    )
    recent_items = reliable_checkpoint(
        recent_items.select("order_id", "item_name", "quantity", "total")
    )
    menu_tables = [recent_items, *tables.read("lookup_rules", "shop_settings")]
    outbox = digests.build_outbox(
        alerts=alerts.group_alerts(orders, tables["feed_events"], clock),
        periods=sales.sales_by_period(
            orders, {name: clock.period(name) for name in ("today", "last_week")}
        ),
        winback=customers.lapsed_customers(
            customers.profiles(orders, clock), tables["diners"], clock, k=5
        ),
        cost_review=menu.cost_review(orders, *menu_tables, clock),
        fading=menu.find_stalled_or_declining_products(orders, *menu_tables, clock),
    )
    tables.publish(outbox=outbox)
    return tables["outbox"]


def route_questions(
    spark: SparkSession,
    source: str,
    *,
    group_id: str = CHAT_GROUP_ID,
    owner_ids: Sequence[str] = CHAT_OWNER_IDS,
) -> DataFrame:
    """Return the chat messages addressed to the assistant, each labelled with its period and intent."""
    return chat.route_questions(
        Warehouse(spark, source)["api_posts"], group_id, owner_ids
    )


def answer_questions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock: Clock = CLOCK,
    group_id: str = CHAT_GROUP_ID,
    owner_ids: Sequence[str] = CHAT_OWNER_IDS,
) -> DataFrame:
    """Publish the metrics that match each chat question's intent and period."""
    tables = Warehouse.for_job(spark, source, target)
    orders, rules = tables.read("food_orders", "lookup_rules")
    usage = stock.ingredient_usage(
        orders, tables["order_items"], rules, tables["recipes"], clock
    )
    answers = chat.answer_questions(
        questions=chat.route_questions(tables["api_posts"], group_id, owner_ids),
        periods=sales.sales_by_period(
            orders, {name: clock.period(name) for name in NAMED_PERIODS}
        ),
        lapsed=customers.lapsed_summary(
            customers.profiles(orders, clock), tables["diners"], clock
        ),
        pacing=finance.group_pacing(orders, tables["revenue_goals"], clock),
        critical_stock=stock.critical_stock(
            stock.stock_plan(usage, rules, tables["shop_settings"])
        ),
    )
    tables.publish(chat_answers=answers)
    return tables["chat_answers"]
