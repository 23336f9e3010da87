"""Test arithmetic, percentiles, numbering and pattern matching against plain Python reference implementations."""

import math
import random
import re
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    sha2,
    spark_partition_id,
)

from tests.builders import make_df, collect_by_key, collect_dicts, make_rule, table
from tillhouse.functions.numbers import MONEY_SUM, divide_half_even, divide_half_up
from tillhouse.functions.text import fold_case_and_accents, strip_whitespace
from tillhouse.operators import numbering, patterns
from tillhouse.operators.percentiles import exact_median, whole_minute_percentiles

MINUTE_MICROS = 60_000_000


def round_half_up(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


def test_divide_half_up_rounds_once_with_ties_away_from_zero():
    rng = random.Random(1)
    # The last pair's quotient is just under half a cent, which double rounding would round up.
    pairs = [(5, 10), (-5, 10), (1, 0), (0, 7), (10**17 - 1, 2 * 10**17)]
    pairs += [(rng.randint(-(10**12), 10**12), rng.randint(1, 400)) for _ in range(300)]
    df = make_df(
        "a decimal(22,2), b bigint",
        [(Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs],
    )
    for row in collect_dicts(df.withColumn("q", divide_half_up("a", "b", MONEY_SUM))):
        assert row["q"] == (
            Decimal(round_half_up(Fraction(row["a"]) * 100 / row["b"])).scaleb(-2)
            if row["b"]
            else None
        )


def test_divide_half_even_rounds_ties_to_even():
    df = make_df("n int", [(1,), (3,), (5,), (-1,), (6,)]).withColumn(
        "half", divide_half_even(col("n"), lit(2))
    )
    assert collect_by_key(df, "n", "half") == {1: 0, 3: 2, 5: 2, -1: 0, 6: 3}


def test_text_normalization():
    texts = make_df("text string", [("\t CÃO \n",), ("Cão  x",), (None,)])
    cleaned = texts.withColumn("clean", fold_case_and_accents(strip_whitespace("text")))
    assert collect_by_key(cleaned, "text", "clean") == {
        "\t CÃO \n": "cao",
        "Cão  x": "cao  x",
        None: "",
    }


@pytest.fixture(scope="module")
def service_times():
    rng = random.Random(2)
    groups = {
        size: [rng.randint(MINUTE_MICROS, 180 * MINUTE_MICROS) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 400)
    }
    groups[0] = [
        rng.choice([10, 10.5, 11.5]) * MINUTE_MICROS + rng.randint(-1, 1)
        for _ in range(50)
    ]
    groups[None] = [20 * MINUTE_MICROS] * 6
    return {group: sorted(map(int, times)) for group, times in groups.items()}


def make_service_times_df(service_times):
    rows = [
        (group, micros, 1) for group, times in service_times.items() for micros in times
    ]
    return make_df("grp int, service_micros bigint, weight bigint", rows)


def test_whole_minute_percentiles_interpolate_exactly(service_times):
    def percentile(times, quantile):
        position = quantile * (len(times) - 1)
        low = times[math.floor(position)]
        high = times[math.ceil(position)]
        return round_half_up((low + (high - low) * (position % 1)) / MINUTE_MICROS)

    actual = whole_minute_percentiles(
        make_service_times_df(service_times), ["grp"], p50=50, p90=90
    )
    assert collect_by_key(actual, "grp", "orders p50 p90") == {
        group: (
            len(times),
            percentile(times, Fraction(1, 2)),
            percentile(times, Fraction(9, 10)),
        )
        for group, times in service_times.items()
    }


def test_exact_median(service_times):
    actual = collect_by_key(
        exact_median(make_service_times_df(service_times), ["grp"]),
        "grp",
        "samples median_micros",
    )
    assert actual == {
        group: (len(times), statistics.median(times))
        for group, times in service_times.items()
    }


def test_reserved_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    def collect_reserved_ids(num_partitions):
        df = spark.range(0, 50_000, 1, num_partitions).withColumn(
            "wanted", col("id") % 4
        )
        with_first_id = df.withColumn(
            "first", numbering.reserve_ids(["id"], col("wanted"), above=77)
        )
        exploded = with_first_id.withColumn(
            "n", explode(sequence(lit(0), lit(3)))
        ).filter("n < wanted")
        return collect_by_key(
            exploded.withColumn(
                "new_id", numbering.nth_reserved_id(col("first"), col("n"))
            ),
            "new_id",
            "id n",
        )

    ids = collect_reserved_ids(1)
    assert len(ids) == 75_000 and min(ids) > 77
    assert collect_reserved_ids(5) == ids


def test_highest_ids_span_tables_and_respect_lower_bounds():
    tables = make_df("a bigint, b bigint", [(3, 50), (9, None)]), make_df(
        "a bigint, c bigint", [(12, -4)]
    )
    assert tuple(numbering.highest_ids({"a": 0, "b": 0, "c": 0}, *tables)) == (
        12,
        50,
        0,
    )
    assert tuple(numbering.highest_ids({"a": 10, "b": 49, "c": 7}, *tables)) == (
        12,
        50,
        7,
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 4).withColumn(
        "padding", sha2(col("id").cast("string"), 256)
    )
    numbered = numbering.with_global_row_number(df, "position", [desc("id")])
    assert numbered.select(spark_partition_id()).distinct().count() > 1
    assert numbered.filter("position = 400000 - id").count() == 400_000


def matches_like(pattern: str, text: str) -> bool:
    tokens = re.findall(r"(?s)\\.|.", pattern.lower())
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return re.fullmatch(regex, text.lower(), re.DOTALL) is not None


@pytest.mark.parametrize("inline_limit", [1_000, 0], ids=["inline", "joined"])
def test_longest_matching_pattern_wins(monkeypatch, inline_limit):
    monkeypatch.setattr(patterns, "MAX_INLINE_RULES", inline_limit)
    rng = random.Random(3)
    like_patterns = {
        "%oak park%",
        "%OAK PARK II%",
        r"%100\%%",
        "%a.b%",
        "%${x}'%",
        "",
        "__",
        "%😀_",
    }
    like_patterns |= {
        "".join(rng.choices(["a", "B", "é", "%", "_", r"\_"], k=rng.randint(3, 7)))
        for _ in range(60)
    }
    texts = {
        "Oak Park III",
        "oak park",
        "Oak\nPark",
        "100% off",
        "1000",
        "axb",
        "a.b",
        "${x}'",
        "",
        "x😀😀",
    }
    texts |= {"".join(rng.choices("abAÉe_ ", k=rng.randint(1, 8))) for _ in range(300)}

    def find_longest_match(text):
        return min(
            (p for p in like_patterns if matches_like(p, text)),
            key=lambda p: (-len(p), p),
            default=None,
        )

    rules = table(
        "lookup_rules",
        [make_rule("region", pattern, "x") for pattern in like_patterns]
        + [make_rule("brand", "%", "y")],
    )
    matched = patterns.with_best_matching_rule(
        make_df("text string", [(t,) for t in [*texts, None]]), "text", rules, "region"
    )
    actual = collect_by_key(matched.select("text", "rule.pattern"), "text", "pattern")
    assert actual == {text: find_longest_match(text) for text in texts} | {None: None}
    assert actual["Oak Park III"] == "%OAK PARK II%"
