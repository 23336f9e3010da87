"""Command-line interface: ``python -m tillhouse <job> --source <folder> [options]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tillhouse.catalog import JOBS
from tillhouse.clock import DEFAULT_ZONE, NAMED_PERIODS, Clock, PeriodSpec
from tillhouse.operators.delivery import AREA_KINDS
from tillhouse.operators.filters import Scope
from tillhouse.operators.payables import WEEKDAYS
from tillhouse.plans.ingestion import RELOAD_PARTS
from tillhouse.session import build_session
from tillhouse.streaming.runner import Trigger


def date_range(text: str) -> tuple[date, date]:
    """Two local dates written as 2024-06-01..2024-06-30."""
    start, end = text.split("..")
    return date.fromisoformat(start), date.fromisoformat(end)


def period(text: str) -> PeriodSpec:
    """Parse a number of rolling days, a named period or a date range."""
    if text in NAMED_PERIODS:
        return text
    return int(text) if text.isdigit() else date_range(text)


def mapping(text: str) -> dict[str, str]:
    """Parse comma-separated key-value pairs, such as ``a=b,c=d``."""
    return dict(pair.split("=", 1) for pair in text.split(",") if pair)


_PERIOD_HELP = f"rolling days, FIRST..LAST, or one of {', '.join(NAMED_PERIODS)}"
_OPTIONS = {
    "source": {"help": "the warehouse folder to read"},
    "target": {
        "help": "the warehouse folder to publish to; without it the job is a dry run"
    },
    "landing": {"help": "the folder in which JSON-lines files land"},
    "log": {"help": "the folder of the raw event log"},
    "pages": {
        "help": "the folder in which pages land, as store=CODE/feed=FEED/start=NUMBER.json"
    },
    "sheets": {
        "help": "the folder in which cost sheets land, as CSV files with a date in their name"
    },
    "posts": {
        "help": "the Parquet folder in which posts land; by default the source's api_posts"
    },
    "keys": {
        "help": "a Parquet folder of store_id and source_order_id; by default the orders fetched today"
    },
    "rows_per_bucket": {
        "type": int,
        "help": "how many orders or customers a bucket should hold",
    },
    "lateness_minutes": {
        "type": int,
        "help": "how long the newest events wait for older ones",
    },
    "checkpoint": {
        "help": "the stream's checkpoint folder; by default one inside its output"
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment to report for, with a UTC offset; by default now",
    },
    "zone": {"default": DEFAULT_ZONE, "help": "the stores' time zone"},
    "brand": {"help": "only orders of this brand"},
    "site": {"help": "only orders of this site"},
    "channel": {"help": "only orders of this channel"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '15 minutes'"
    },
    "max_files": {"type": int, "help": "the most new files that one batch may take"},
    "max_bytes": {
        "type": int,
        "default": Trigger.max_bytes,
        "help": "without --max-files, the most bytes of them",
    },
    "cutoffs": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "default": (),
        "help": "where earlier cycles end",
    },
    "rejects": {
        "help": "the folder for landed lines that are not events; by default one beside the log"
    },
    "report_to": {
        "help": "the folder in which stream_metrics finds each batch; by default one beside the log"
    },
    "more_to_come": {
        "action": "store_true",
        "help": "a later run will continue this stream",
    },
    "store": {"help": "only events with this store code"},
    "store_codes": {
        "nargs": "+",
        "help": "the stores to fill; by default those on feed A",
    },
    "brand_sites": {
        "type": mapping,
        "help": "the sites of delivery-only brands, as BRAND=SITE,...",
    },
    "hidden_sites": {"nargs": "*", "help": "sites that are not offered as a filter"},
    "part": {"choices": RELOAD_PARTS, "help": "what to reload"},
    "months": {"type": int, "help": "how many 30-day months to go back"},
    "weeks": {"type": int, "help": "how many weeks to go back"},
    "days": {"type": int, "help": "how many days to look at"},
    "dates": {"type": date_range, "help": "local dates, as FIRST..LAST"},
    "period": {"type": period, "help": _PERIOD_HELP},
    "compare_with": {"type": period, "help": _PERIOD_HELP},
    "k": {"type": int, "help": "how many rows to rank"},
    "lapse_days": {
        "type": int,
        "help": "days without an order after which a repeat customer has lapsed",
    },
    "phone_only": {
        "action": "store_true",
        "help": "list only customers with a phone number",
    },
    "term": {"help": "the text to look for"},
    "by": {"choices": AREA_KINDS, "help": "what counts as an area"},
    "cell_degrees": {"type": Decimal, "help": "the side of a map square"},
    "anchor": {
        "choices": WEEKDAYS,
        "help": "the weekday on which purchases are placed",
    },
    "cover_days": {"type": int, "help": "how many days the stock must last"},
    "safety_pct": {"type": int, "help": "the safety margin on top, in percent"},
    "min_orders": {
        "type": int,
        "help": "the fewest orders for which a rule or a pair is worth listing",
    },
    "until_pct": {
        "type": int,
        "help": "stop when this percentage of deliveries is left uncovered",
    },
    "held_out_days": {
        "type": int,
        "help": "how many recent days to keep out of training",
    },
    "group_id": {"help": "the group chat to listen in"},
    "owner_ids": {"nargs": "+", "help": "the ids by which the assistant is mentioned"},
}
# Job parameters that are built from multiple CLI options.
_COMPOSITE_OPTIONS = {
    "clock": (
        ("as_of", "zone"),
        lambda as_of, zone: Clock(as_of, zone) if as_of else Clock.now(zone),
    ),
    "scope": (("brand", "site", "channel"), Scope),
    "trigger": (("every", "max_files", "max_bytes"), Trigger),
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _to_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="tillhouse",
        description="Order analytics for restaurant groups, on Apache Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            if parameter.name in _COMPOSITE_OPTIONS:
                for option in _COMPOSITE_OPTIONS[parameter.name][0]:
                    subparser.add_argument(_to_flag(option), **_OPTIONS[option])
            elif parameter.default is parameter.empty:
                subparser.add_argument(
                    _to_flag(parameter.name), required=True, **_OPTIONS[parameter.name]
                )
            else:
                subparser.add_argument(
                    _to_flag(parameter.name),
                    **{"default": parameter.default} | _OPTIONS[parameter.name],
                )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet, instead of printing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows to print; 0 skips the result",
        )
    return parser


def build_job_arguments(options: Namespace) -> dict[str, object]:
    """Convert parsed CLI options to the job's keyword arguments."""
    option_values, job_kwargs = vars(options), {}
    for name in (
        parameter.name for parameter in _get_job_parameters(JOBS[options.job])
    ):
        if name in _COMPOSITE_OPTIONS:
            option_names, factory = _COMPOSITE_OPTIONS[name]
            job_kwargs[name] = factory(
                *(option_values[option] for option in option_names)
            )
        else:
            job_kwargs[name] = option_values[name]
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write or print its result."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        job_kwargs = build_job_arguments(options)
        result_df = JOBS[options.job](
            SparkSession.getActiveSession() or build_session(), **job_kwargs
        )
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    if options.output:
        result_df.write.parquet(options.output)
    elif options.show:
        result_df.show(options.show, truncate=False)
