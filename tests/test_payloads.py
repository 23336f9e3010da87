"""Tests for feed payload parsing. The malformed and mistyped payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    RULES,
    STORES,
    make_event,
    collect_by_key,
    to_money,
    collect_single_row,
    collect_dicts,
    table,
)
from tillhouse.functions.deep_json import normalize_json
from tillhouse.operators import events, feed_b
from tillhouse.operators.documents import parse_in_stages
from tillhouse.plans.loading import ALL_ORDER_PARTS
from tillhouse.sources.files import staged


def parse_snapshots(*raw_events):
    parsed_df = events.snapshots(
        table("feed_events", raw_events), table("stores", STORES), *ALL_ORDER_PARTS
    )
    return feed_b.translate_codes(parsed_df, table("lookup_rules", RULES))


def test_invalid_payloads_get_expected_rejection_reason():
    payloads_by_reason = {
        None: [
            '{"id": 1}',
            ' {"id": "x", "total": null, "created_at": null}\n',
            '{"id": 1, "total": 1e2, "customer": 5, "items": {"name": "a"}, "payments": [7]}',
            '{"id": 1, "id": 2}',
            '{"id": 8, "x": 1, "x": 2, "customer": "none"}',
            '{"id": 8, "items": [{"items": [{"name": "a", "name": "b"}]}]}',
            '{"id": 8, "x": ' + "[" * 5_000 + "]" * 5_000 + "}",
            '{"id": 123456789012345678901234567890}',
            '{"id": 8, "x": ' + "7" * 1_200 + ', "total": 0.' + "3" * 1_200 + "}",
            '{"id": 8, "' + "k" * 60_000 + '": "}\\"["}',
        ],
        "bad_json": [
            *(
                "",
                "null",
                "7",
                '"text"',
                '[{"id": 1}]',
                "<html>502</html>",
                "{'id': 1}",
                '{"id": NaN}',
            ),
            *(
                '{"id": 1',
                '{"id": 1, "items": [1',
                '{"id": 1}}',
                '{"id": 1} x',
                '{"id": 1}{"id": 2}',
                '{"id": 1},{}',
            ),
            *(
                '{"id":1}],"whole":true} trailing junk',
                '{"id":2}],"x":[1',
                '{"id": 8, "x": ' + "[" * 5_000,
            ),
        ],
        "missing_id": [
            "{}",
            '{"id": null}',
            '{"id": ""}',
            '{"id_sale": 1}',
            '{"id": true}',
            '{"total": "x"}',
        ],
        "bad_value": [
            *(
                '{"id": 1, "total": "41,90"}',
                '{"id": 1, "total": "41.90"}',
                '{"id": 1, "total_amount": []}',
            ),
            *(
                '{"id": 1, "created_at": "2024-02-30T10:00:00Z"}',
                '{"id": 1, "updated_at": "17/07/2024 10:00"}',
            ),
            *('{"id": 1, "created_at": 2024}', '{"id": 1, "created_at": ""}'),
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    raw_events = [make_event("polling", payload) for payload in expected]
    for parsed_df in (
        parse_snapshots(*raw_events),
        events.parse(table("feed_events", raw_events)),
    ):
        assert collect_by_key(parsed_df, "payload", "reason") == expected
    parsed_df, counts = parse_in_stages(
        table("feed_events", raw_events), events.parse, staged
    )
    assert collect_by_key(parsed_df, "event_id", "reason") == {
        row["event_id"]: expected[row["payload"]] for row in raw_events
    }
    assert counts == {
        "seen": len(expected),
        "rejected": len(expected) - len(payloads_by_reason[None]),
    }


def test_store_and_feed_are_validated_before_payload():
    raw_events = [
        make_event("ping", "{", store_code=code) for code in ("a1", "A1 ", None, "A1")
    ] + [make_event(None, "{")]
    assert collect_by_key(
        parse_snapshots(*raw_events), "store_code feed", "reason"
    ) == {
        **{(code, "ping"): "unknown_store" for code in ("a1", "A1 ", None)},
        **{("A1", feed): "unknown_feed" for feed in ("ping", None)},
    }


def test_timestamps_without_offset_default_to_utc():
    timestamps = [
        "13:00:00",
        "13:00",
        "13:00Z",
        "13:00:00.000Z",
        "10:00:00-03:00",
        "10:00-03",
        "18:30:00+0530",
    ]
    timestamps = [f"2024-07-01T{ts}" for ts in [*timestamps, "13:00:00,0Z"]] + [
        "20240701T130000Z",
        "20240701T1000-0300",
    ]
    parsed_df = parse_snapshots(
        *(make_event("polling", {"id": ts, "created_at": ts}) for ts in timestamps)
    )
    assert collect_by_key(parsed_df, "source_order_id", "created_at") == dict.fromkeys(
        timestamps, datetime(2024, 7, 1, 13, tzinfo=UTC)
    )


def test_parses_feed_a_order():
    options = [
        {"name": "Bacon", "total_price": 3},
        {"name": "Egg", "unit_price": None, "total_price": 2},
    ]
    child = {
        "item_id": "2",
        "name": " CLASSIC ",
        "quantity": 1,
        "total_price": 15,
        "options": options,
    }
    payload = {
        "id": 101,
        "total": 42.005,
        "customer": {"id": 7, "name": "Seven"},
        "payments": [{"payment_method": "card"}, {"payment_method": "cash"}],
        "discounts": [
            {"total": 2.004, "coupon_name": ""},
            {"total": 3.004, "coupon_name": "WELCOME"},
            {},
        ],
        "delivery_address": {
            "street": "Oak Park",
            "neighborhood": " North ",
            "latitude": "1,5",
            "longitude": "-47.8",
        },
        "items": [
            {
                "name": "Combo",
                "kind": "combo",
                "quantity": 2,
                "total_price": 40,
                "items": [child],
            }
        ],
    }
    row = collect_single_row(parse_snapshots(make_event("polling", payload)))
    amounts = [row[name] for name in ("total", "subtotal", "discount", "delivery_fee")]
    assert amounts == [to_money(42.01), 40, to_money(5.01), 0]
    assert (row["source_customer_id"], row["payment_method"], row["coupon"]) == (
        "7",
        "card",
        "WELCOME",
    )
    assert list(row["address"].values()) == [
        "North",
        None,
        to_money(-47.8),
        "Oak Park  North",
    ]
    assert [(item["item_path"], item["quantity"]) for item in row["items"]] == [
        ("0", 2),
        ("0.0", 1),
    ]
    assert [addon["price"] for addon in row["items"][1]["addons"]] == [3, None]


def test_mistyped_field_becomes_null_without_affecting_other_fields():
    items = [
        7,
        None,
        {
            "name": 5,
            "quantity": "2",
            "unit_price": "1,50",
            "total_price": 9,
            "items": {"name": "x"},
        },
    ]
    payload = {
        "id": 1,
        "status": 3,
        "order_type": "takeout",
        "delivery_fee": "4",
        "customer": [],
        "items": items,
    }
    row = collect_single_row(parse_snapshots(make_event("polling", payload)))
    assert (row["reason"], row["status"], row["order_type"], row["delivery_fee"]) == (
        None,
        None,
        "takeout",
        0,
    )
    (item,) = row["items"]
    assert (
        item["item_path"],
        item["item_name"],
        item["quantity"],
        item["unit_price"],
    ) == ("2", None, None, None)
    assert item["total"] == row["subtotal"] == 9


def test_empty_and_zero_customer_ids_are_anonymous():
    customer_ids = [None, "", 0, "0", "00"]
    parsed_df = parse_snapshots(
        *(
            make_event("polling", {"id": n, "customer": {"id": value}})
            for n, value in enumerate(customer_ids)
        )
    )
    assert collect_by_key(
        parsed_df, "source_order_id", "source_customer_id"
    ) == dict.fromkeys("0123") | {"4": "00"}


def test_item_trees_are_flattened_at_any_depth():
    rng = random.Random(4)

    def make_tree(depth):
        return [
            {"name": str(rng.random()), "items": make_tree(depth - 1)}
            for _ in range(rng.randint(0, 3) if depth else 0)
        ]

    def walk(items, path=()):
        for position, item in enumerate(items):
            yield ".".join(map(str, (*path, position))), len(path), item["name"]
            yield from walk(item.get("items", []), (*path, position))

    deep_tree = [{"name": "bottom"}]
    for _ in range(150):
        deep_tree = [{"name": "box", "items": deep_tree}]
    trees = [deep_tree, [], *(make_tree(5) for _ in range(20))]
    parsed_df = parse_snapshots(
        *(
            make_event("polling", {"id": n, "items": items})
            for n, items in enumerate(trees)
        )
    )
    assert collect_by_key(
        events.item_rows(parsed_df, "source_order_id"),
        "source_order_id item_path",
        "depth item_name",
    ) == {
        (str(n), path): (depth, name)
        for n, items in enumerate(trees)
        for path, depth, name in walk(items)
    }


def test_parses_all_items_and_addons_nested_2000_levels_deep():
    combo_prefix = '{"name": "box", "options": [{"name": "Lid", "unit_price": 0.105}], "items": [7, '
    payload = (
        '{"id": 1, "items": ['
        + combo_prefix * 2_000
        + '{"name": "p\\u00e3o"}'
        + "]}" * 2_000
        + ', {"total_price": 3}]}'
    )
    row = collect_single_row(parse_snapshots(make_event("polling", payload)))
    actual = {
        item["item_path"]: (
            item["item_name"],
            [addon["price"] for addon in item["addons"]],
        )
        for item in row["items"]
    }
    expected_combos = {
        "0" + ".1" * depth: ("box", [to_money(0.11)]) for depth in range(2_000)
    }
    assert (row["reason"], row["subtotal"]) == (None, 3)
    assert actual == expected_combos | {
        "0" + ".1" * 2_000: ("pão", []),
        "1": (None, []),
    }


@settings(deadline=None, max_examples=2_000, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            ['"a":', '"b"', *"{}[],:", "-1.5e3", "01", "null", " ", '{"a":[]}']
        )
    )
)
def test_fallback_parser_matches_stdlib_json(tokens):
    payload = '{"a":' + "".join(tokens) + "}"
    try:
        expected = json.loads(payload)
    except ValueError:
        expected = None
    assert json.loads(normalize_json(payload, "path") or "null") == expected


def test_feed_b_maps_codes_and_truncates_long_values():
    partner = {"desc_partner_sale": "X" * 40}
    parsed_df = parse_snapshots(
        make_event("pos_sale", {"id_sale": 1, "discount_reason": "birthday"}),
        make_event(
            "pos_sale",
            {
                "id_sale": "9" * 60,
                "canceled": "S",
                "id_sale_type": 2,
                "discount_reason": "r" * 600,
            },
        ),
        make_event(
            "pos_sale",
            {
                "id_sale": 3,
                "canceled": "s",
                "id_sale_type": "2",
                "partner_sale": partner,
            },
        ),
    )
    assert collect_by_key(
        parsed_df, "source_order_id", "status order_type channel cancel_reason"
    ) == {
        "1": ("closed", "delivery", "counter", None),
        "9" * 50: ("canceled", "takeout", "counter", "r" * 500),
        "3": ("closed", "takeout", "x" * 30, None),
    }


def test_feed_b_drops_deleted_items_and_preserves_positions():
    choices = [
        {"desc_sale_item_choice": "Ice", "deleted": "S"},
        {"desc_sale_item_choice": "Lime"},
    ]
    items = [
        {"deleted": "S"},
        {"quantity": 0, "unit_price": 5, "deleted": "s", "choices": choices},
        {"quantity": 3},
    ]
    first, second = collect_dicts(
        events.item_rows(
            parse_snapshots(make_event("pos_items", {"id_sale": 1, "items": items}))
        )
    )
    assert (first["item_path"], first["quantity"], first["total"]) == ("1", 1, 5)
    assert first["addons"] == [
        {"addon_position": 1, "addon_name": "Lime", "quantity": 1, "price": 0}
    ]
    assert (second["item_path"], second["quantity"], second["total"]) == ("2", 3, 0)
