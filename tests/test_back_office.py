"""Test that API posts produce the same tables regardless of arrival order or number of runs. All posts are synthetic."""

import random

import pytest

from tests.builders import (
    time_ago,
    collect_by_key,
    append_source_file,
    to_money,
    make_post,
    make_rule,
    make_setting,
    make_supplier,
)
from tests.test_streams import assert_matches_sql
from tillhouse import Warehouse
from tillhouse.plans import cycles, maintenance
from tillhouse.plans.housekeeping import stream_metrics
from tillhouse.streaming.back_office import stream_back_office
from tillhouse.streaming.runner import Trigger


def invoice_post(invoice_no, amount, minute):
    return make_post(
        "invoice",
        {"supplier_name": "Mill", "invoice_no": invoice_no, "amount": amount},
        minute,
    )


def invoice_delete_post(invoice_id, minute):
    return make_post("invoice_delete", {"invoice_id": invoice_id}, minute)


def stored_invoice(invoice_id, invoice_no):
    return {
        "invoice_id": invoice_id,
        "supplier_name": "Mill",
        "invoice_no": invoice_no,
        "amount": to_money(1),
    }


def test_late_supplier_update_does_not_overwrite_newer_fields(spark, source, target):
    newer_post = make_post("supplier", {"name": "Mill", "term_days": 60}, minute=9)
    folder = source(food_suppliers=[make_supplier("Mill")], api_posts=[newer_post])
    maintenance.supplier_patch(spark, folder, target)
    append_source_file(
        folder,
        "api_posts",
        [
            make_post(
                "supplier",
                {"name": "Mill", "term_days": 7, "category": "dry"},
                minute=1,
            )
        ],
    )
    patched = collect_by_key(
        maintenance.supplier_patch(spark, folder, target),
        "supplier_name",
        "term_days category updated_at",
    )
    assert patched == {"Mill": (60, "dry", newer_post["received_at"])}


def test_late_exclude_cannot_undo_restore_and_late_restore_updates_excluded_at(
    spark, source, target
):
    tea_exclusions = [
        make_post("exclude", {"name": "Tea"}, minute) for minute in (1, 5, 9)
    ]
    folder = source(
        api_posts=[make_post("restore", {"name": "Pie"}, 5), *tea_exclusions]
    )
    maintenance.exclusion_replay(spark, folder, target)
    append_source_file(
        folder,
        "api_posts",
        [
            make_post("exclude", {"name": "Pie"}, 1),
            make_post("restore", {"name": "Tea"}, 3),
        ],
    )
    excluded = collect_by_key(
        maintenance.exclusion_replay(spark, folder, target), "product", "excluded_at"
    )
    assert excluded == {"tea": tea_exclusions[1]["received_at"]}
    append_source_file(
        folder,
        "api_posts",
        [
            make_post("exclude", {"name": "Pie"}, 2),
            make_post("restore", {"name": "Tea"}, 7),
        ],
    )
    history = cycles.back_office_cycles(spark, folder, target, cutoffs=())
    assert collect_by_key(history, "subject", "post_id") == {
        "tea": tea_exclusions[2]["post_id"]
    }


def test_late_invoice_posts_apply_in_time_order_and_write_only_affected_rows(
    spark, source, target
):
    same_number_posts = [
        invoice_post("B", amount, minute)
        for amount, minute in ((2, 2), (4, 4), (8, 8), (9, 9))
    ]
    stored = [stored_invoice(1, "B"), stored_invoice(2, "untouched")]
    folder = source(
        invoices=stored,
        api_posts=[
            invoice_post("A", 90, 9),
            *same_number_posts,
            invoice_delete_post(1, 6),
        ],
    )
    maintenance.invoice_ledger_merge(spark, folder, target)
    ids = collect_by_key(
        Warehouse(spark, target)["invoices"], "invoice_no", "invoice_id"
    )

    earliest_post = invoice_post("A", 5, 1)
    append_source_file(
        folder,
        "api_posts",
        [earliest_post, invoice_delete_post(1, 3), invoice_delete_post(ids["A"], 20)],
    )
    assert collect_by_key(
        maintenance.invoice_ledger_merge(spark, folder, target),
        "invoice_no",
        "origin_id amount",
    ) == {
        "A": (earliest_post["post_id"], 90),
        "B": (same_number_posts[1]["post_id"], 9),
        "untouched": (2, 1),
    }
    assert (
        collect_by_key(Warehouse(spark, target)["invoices"], "invoice_no", "invoice_id")
        == ids
    )
    assert spark.read.parquet(f"{target}/invoices").filter("invoice_id = 2").isEmpty()


def generate_conflicting_posts(rng: random.Random, count: int) -> list[dict]:
    """Generate posts across all routes with conflicting updates to a few keys, including tied timestamps."""

    def random_payloads() -> dict:
        name = rng.choice(["pie", "soup", "tea", "taco", "flan"])
        amount = rng.choice([*range(1, 30), "1,5"])
        fields = {
            "term_days": amount,
            "category": name,
            "monthly_budget": amount,
            "delivery_days": "mon",
        }
        invoice_no = rng.choice([None, *"abcdefghijkl"])
        return {
            **dict.fromkeys(
                ["product_cost", "stock", "goal", "exclude", "restore"],
                {"name": name, "amount": amount},
            ),
            "cost_import": {
                "rows": [{"name": name, "amount": amount}, {"name": "pie", "amount": 3}]
            },
            "rule_import": {
                "rows": [make_rule(rng.choice(["brand", "region"]), name, str(amount))]
            },
            "supplier": {"name": rng.choice(["Mill", "Farm", "Nobody"])}
            | dict(rng.sample([*fields.items()], 1)),
            "invoice": {
                "supplier_name": "Mill",
                "invoice_no": invoice_no,
                "amount": amount,
            },
            "invoice_delete": {"invoice_id": rng.randint(1, 14)},
            "chat": {},
        }

    routes = [*random_payloads(), "exclude", "exclude", "invoice", "invoice", "invoice"]
    return [
        make_post(route, random_payloads()[route], rng.randint(0, 150))
        for route in rng.choices(routes, k=count)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_out_of_order_posts_with_crash_recovery_match_single_run(
    spark, source, target, stop_after_commit, seed
):
    posts = generate_conflicting_posts(random.Random(0), 300)
    random.Random(seed).shuffle(posts)
    folder = source(
        api_posts=posts[:100],
        shop_settings=[
            make_setting("exclusion", "soup", updated_at=time_ago(days=1)),
            make_setting("product_cost", "pie", 1),
        ],
        food_suppliers=[make_supplier("Mill"), make_supplier("Farm")],
        invoices=[
            stored_invoice(n, invoice_no)
            for n, invoice_no in enumerate([None, *"aabbccdefgh"], 1)
        ],
    )
    stop_after_commit(stream_back_office, spark, folder, target)
    append_source_file(folder, "api_posts", posts[80:200])
    append_source_file(folder, "api_posts", posts[200:] + posts[:5])
    result = stream_back_office(spark, folder, target, trigger=Trigger(max_files=1))
    assert_matches_sql(result, "stream_back_office", folder)

    tables = Warehouse(spark, target)
    rejected_tables = [
        name for name in tables.manifest.tables if name.startswith("rejected_")
    ]
    rejected_count = sum(
        len(collect_by_key(tables[name], "post_id entry_no", "reason"))
        for name in rejected_tables
    )
    rejected_by_batch = collect_by_key(
        stream_metrics(spark, target), "batch_id", "rejected"
    )
    assert (
        len(rejected_tables),
        len(rejected_by_batch),
        sum(rejected_by_batch.values()),
    ) == (5, 3, rejected_count)
    assert (
        len(collect_by_key(tables["invoices"], "invoice_id", "amount"))
        == result.filter("section = 'invoices'").count()
    )
