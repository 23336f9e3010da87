"""Parse potentially malformed JSON payloads without re-evaluating the parser for each row."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    translate,
    try_parse_json,
    when,
)
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.deep_json import normalize_json_column
from tillhouse.sources.schemas import UNNESTED_PATH

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Randomized so that a payload cannot collide with or spoof this field name.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
# Columns used by ``parse_in_stages`` to supply a normalized fallback payload and to flag the rows that need one.
_SIMPLIFIED, _REFUSED = "simplified", "refused"


def _wrap_with_sentinel(payload: Column | str) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), payload, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _has_balanced_brackets(payload: Column) -> Column:
    """Check that the payload opens an object and has balanced brackets, unlike an error page or truncated JSON."""
    without_strings = regexp_replace(payload, r'"(?:[^"\\]++|\\.)*+"', "")
    len_without_opening, len_without_closing = (
        length(translate(without_strings, brackets, "")) for brackets in ("{[", "]}")
    )
    return without_strings.rlike(r'\A\s*+\{[^"]*\}\s*+\z') & (
        len_without_opening == len_without_closing
    )


def with_parsed_payload(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``payload`` with ``schema`` into ``doc``, which is null unless the payload is one complete JSON object.

    ``from_json`` is the fastest parser, but cannot distinguish malformed JSON from a type mismatch in a nested
    field. The few payloads it marks as corrupt are reparsed as variants, where a mismatched field becomes null.
    Those that still fail may just be deeply nested or have duplicate keys, and are normalized for a final attempt.
    Payload validity therefore never depends on the schema.

    The parsers ignore trailing text after the first value. To detect it, the payload is wrapped in an
    array and must be followed immediately by a sentinel element.
    """
    wrapper_schema = f"struct<{_SENTINEL_KEY} array<{StructType([*schema]).add(_SENTINEL_KEY, 'boolean').simpleString()}>, misfit string>"
    doc = col("doc")
    elements = col("doc")[_SENTINEL_KEY]

    def parse_via_variant(payload: Column | str) -> Column:
        return try_parse_json(_wrap_with_sentinel(payload)).try_cast(wrapper_schema)

    parsed = df.withColumn(
        "doc",
        from_json(_wrap_with_sentinel("payload"), wrapper_schema, _STRICT_JSON_OPTIONS),
    ).withColumn(
        "doc", when(isnull("doc.misfit"), doc).otherwise(parse_via_variant("payload"))
    )
    if _SIMPLIFIED in df.columns:
        fallback_payload = col(_SIMPLIFIED)
        parsed = parsed.withColumn(
            _REFUSED,
            doc.isNull()
            & fallback_payload.isNull()
            & _has_balanced_brackets(col("payload")),
        )
    else:
        fallback_payload = normalize_json_column(
            when(doc.isNull(), col("payload")), UNNESTED_PATH
        )
    return (
        parsed.withColumn("doc", coalesce(doc, parse_via_variant(fallback_payload)))
        .withColumn(
            "doc",
            when(
                (size(elements) == 2) & get(elements, 1)[_SENTINEL_KEY],
                get(elements, 0),
            ),
        )
        .drop(_SIMPLIFIED)
    )


def parse_in_stages(
    df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    stage: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, Counter[str]]:
    """Stage ``parse(df)``, which must add a ``reason``, and count ``seen`` and ``rejected`` rows in the same pass.

    The first pass runs entirely in the JVM. Only payloads that fail to parse but may be valid are read back,
    normalized in Python and parsed again. The ``payload`` is retained only for rows with a ``reason``.
    """
    needs_retry = col(_REFUSED).eqNullSafe(True)
    is_rejected = isnotnull("reason")
    count_conditions = {
        "seen": ~needs_retry,
        "rejected": is_rejected & ~needs_retry,
        _REFUSED: needs_retry,
    }

    def parse_and_stage(
        raw_df: DataFrame, fallback_payload: Column
    ) -> tuple[DataFrame, Counter[str]]:
        parsed = parse(raw_df.withColumn(_SIMPLIFIED, fallback_payload))
        observation = Observation()
        observed = parsed.observe(
            observation,
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        return stage(
            observed.withColumn("payload", when(is_rejected, col("payload")))
        ), Counter(observation.get)

    first_pass, counts = parse_and_stage(df, lit(None).cast("string"))
    if not counts.pop(_REFUSED):
        return first_pass.drop(_REFUSED), counts
    fallback_payload = coalesce(
        normalize_json_column(col("payload"), UNNESTED_PATH), lit("")
    )
    retry_pass, retry_counts = parse_and_stage(
        first_pass.filter(needs_retry).select(*df.columns), fallback_payload
    )
    return (
        first_pass.filter(~needs_retry).union(retry_pass).drop(_REFUSED),
        counts + retry_counts,
    )


def observe_row_counts(
    parsed: DataFrame, metric_prefix: str, is_bad: Column
) -> DataFrame:
    """Report ``seen`` and ``rejected`` row counts to query listeners as the metric '<metric_prefix>-<id>'.

    The observation also blocks Catalyst's predicate pushdown. Without it, every downstream
    filter on a parsed column would get its own copies of the parsing expression.
    """
    metrics = count("*").alias("seen"), count_if(is_bad).alias("rejected")
    return parsed.observe(f"{metric_prefix}-{uuid.uuid4().hex}", *metrics)
