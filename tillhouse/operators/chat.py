"""Classify the owners' group chat questions by intent and period, and answer them with metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_if,
    exists,
    lit,
    lower,
    size,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.functions import col

from tillhouse.functions.columns import (
    any_of,
    first_matching_label,
    named,
    explode_structs,
    make_struct,
)
from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.functions.payload import as_boolean, as_text
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.documents import parse_in_stages
from tillhouse.operators.grouping import merge_by_keys, union_by_name
from tillhouse.operators.posts import parse_posts, with_rejection_reason
from tillhouse.sources.files import staged
from tillhouse.sources.schemas import CHAT_POST

# Portuguese keywords, matched as substrings. Order matters: the first label with a match is used.
PERIOD_KEYWORDS = {
    "today": ["hoje"],
    "yesterday": ["ontem"],
    "last_week": ["semana passada"],
    "this_week": ["semana"],
    "last_month": ["mês passado", "mes passado"],
}
INTENT_KEYWORDS = {
    "winback": ["sumido", "resgate"],
    "goal": ["meta"],
    "ticket": ["ticket"],
    "cancellations": ["cancel"],
    "revenue": ["fatur", "vendeu", "venda", "quanto fez", "receita"],
    "orders": ["pedido"],
    "stock": ["estoque", "insumo", "posição"],
}

# The metrics that answer each intent. Only the sales intents depend on the period.
SALES_METRICS = {
    "revenue": ["revenue", "orders", "ticket"],
    "orders": ["orders", "revenue"],
    "ticket": ["ticket", "orders"],
    "cancellations": ["canceled"],
}
PERIOD_INDEPENDENT_METRICS = {
    "winback": ["lapsed", "lapsed_spend"],
    "goal": ["goal", "actual", "pct", "gap", "needed_per_day", "pace"],
    "stock": ["critical", "unknown"],
    "help": ["help"],
}
_ANY_PERIOD = "any"


def _match_keyword_label(keywords: Mapping[str, Sequence[str]], default: str) -> Column:
    text = col("text")
    return first_matching_label(
        {label: any_of(map(text.contains, words)) for label, words in keywords.items()},
        default,
    )


def _parse_messages(
    posts: DataFrame, group_id: str, owner_ids: Sequence[str]
) -> DataFrame:
    """Parse chat posts, flagging questions to the assistant with ``is_question`` and extracting their lowercased ``text``."""
    extended_message = col("chat.message.extendedTextMessage")
    outer_context = col("chat.contextInfo")
    has_outer_context = size(outer_context.try_cast("map<string, variant>")) > 0
    context = when(has_outer_context, outer_context).otherwise(
        extended_message["contextInfo"]
    )
    mentions = transform(
        try_variant_get(context, "$.mentionedJid", "array<variant>"), as_text
    )
    text = coalesce(
        null_if_empty(as_text(col("chat.message.conversation"))),
        as_text(extended_message["text"]),
    )
    is_question = (
        (as_text(col("chat.key.remoteJid")) == group_id)
        & ~as_boolean(col("chat.key.fromMe")).eqNullSafe(True)
        & exists(mentions, lambda mention: any_of(map(mention.contains, owner_ids)))
    )
    return with_rejection_reason(
        parse_posts(posts, ["chat"], CHAT_POST)
        .withColumn("chat", coalesce("doc.data", "doc.body.data"))
        .withColumn("is_question", is_question)
        .withColumn("text", when(col("is_question"), lower(text)))
        .drop("chat")
    )


def route_questions(
    posts: DataFrame, group_id: str, owner_ids: Sequence[str]
) -> DataFrame:
    """Return the period and intent of each incoming group message that mentions an owner id."""
    messages, _ = parse_in_stages(
        posts, partial(_parse_messages, group_id=group_id, owner_ids=owner_ids), staged
    )
    labels = named(
        period=_match_keyword_label(PERIOD_KEYWORDS, "this_month"),
        intent=_match_keyword_label(INTENT_KEYWORDS, "help"),
    )
    return messages.filter("is_question").select("post_id", *labels).distinct()


def _answers(
    df: DataFrame, metrics_by_intent: Mapping[str, Sequence[str]], period: Column
) -> DataFrame:
    """Unpivot the metric columns of ``df`` into one row per intent and metric."""
    structs = (
        make_struct(
            intent=lit(intent), metric=lit(metric), figure=col(metric).cast(MONEY_SUM)
        )
        for intent, metrics in metrics_by_intent.items()
        for metric in metrics
    )
    return df.select(period.alias("answered_period"), explode_structs(structs))


def answer_questions(
    questions: DataFrame,
    periods: DataFrame,
    lapsed: DataFrame,
    pacing: DataFrame,
    critical_stock: DataFrame,
) -> DataFrame:
    """Return one row per question and metric.

    Takes the sales per period, the one-row lapsed customer summary, the group's goal pacing and the critical stock.
    """
    stock_counts = critical_stock.agg(
        *(
            count_if(col("state") == state).alias(state)
            for state in ("critical", "unknown")
        )
    )
    current_metrics = merge_by_keys([lapsed, pacing, stock_counts]).withColumn(
        "help", lit(None)
    )
    answers = union_by_name(
        _answers(periods, SALES_METRICS, col("period")),
        _answers(current_metrics, PERIOD_INDEPENDENT_METRICS, lit(_ANY_PERIOD)),
    )
    period = when(col("intent").isin(*SALES_METRICS), col("period")).otherwise(
        _ANY_PERIOD
    )
    # Safe to broadcast: there are about sixty answers (periods x metrics), regardless of data volume.
    answered = questions.withColumn("answered_period", period).join(
        broadcast(answers), ["intent", "answered_period"]
    )
    return answered.select("post_id", "metric", "intent", "period", "figure")
