import inspect
from datetime import UTC, date, datetime

import pytest

from tests.builders import collect_by_key, make_order
from tillhouse import Clock, Scope, cli
from tillhouse.catalog import JOBS
from tillhouse.streaming.runner import Trigger

PARSER = cli.build_parser()


def parse_job_arguments(command: str) -> dict:
    return cli.build_job_arguments(PARSER.parse_args(command.split()))


def test_every_job_requires_only_path_options():
    for name, job in JOBS.items():
        path_options = "--source in" + " --landing new --log raw" * (
            name.startswith("raw_")
        )
        path_options += {
            "paged_feed_load": " --pages new",
            "cost_sheet_intake": " --sheets new",
        }.get(name, "")
        inspect.signature(job).bind(
            None, **parse_job_arguments(f"{name} {path_options}")
        )


def test_options_are_parsed_into_typed_arguments():
    options = "--as-of 2024-07-17T21:30-03:00 --zone UTC --site North --dates 2024-06-01..2024-06-30 --compare-with 7"
    assert parse_job_arguments(
        f"sales_overview_report --source in --target out {options}"
    ) == {
        "source": "in",
        "target": "out",
        "clock": Clock(datetime(2024, 7, 18, 0, 30, tzinfo=UTC), "UTC"),
        "scope": Scope(site="North"),
        "days": 30,
        "dates": (date(2024, 6, 1), date(2024, 6, 30)),
        "compare_with": 7,
    }
    stream_args = parse_job_arguments(
        "stream_order_upsert --source in --max-files 3 --brand-sites A=B,C=D"
    )
    assert (stream_args["trigger"], stream_args["brand_sites"]) == (
        Trigger(max_files=3),
        {"A": "B", "C": "D"},
    )


def test_result_is_printed_or_written_to_parquet(spark, source, target, capsys):
    folder = source(food_orders=[make_order(12.5, channel="app")])
    command = ["channel_net", "--source", folder, "--as-of", "2024-07-18T00:30Z"]
    cli.main(command)
    assert "12.50" in capsys.readouterr().out
    cli.main([*command, "--output", target])
    assert collect_by_key(spark.read.parquet(target), "channel", "net") == {"app": 12.5}


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("stock_plan --cover-days 61", "cover_days must be from 7 to 60"),
        ("operations_report --period 6", "days must be from 7 to 365"),
        ("customer_base_report --lapse-days 1", "lapse_days must be from 7 to 180"),
        ("feed_b_range_reload --months 1 --dates 2024-06-01..2024-06-30", "not both"),
        ("profit_and_loss --period fortnight", "invalid period value"),
        ("daily_close --as-of 2024-07-17T21:30", "needs a UTC offset"),
        ("daily_close --zone Atlantis/Capital", "unknown time zone"),
    ],
)
def test_invalid_options_exit_with_error_message(source, capsys, command, complaint):
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "--source", source()])
    assert complaint in capsys.readouterr().err
