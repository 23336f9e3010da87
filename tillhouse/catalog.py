"""Registry of all queries and jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import (
    customers,
    cycles,
    delivery,
    enrichment,
    finance,
    housekeeping,
    ingestion,
    lookup,
    maintenance,
    menu,
    monitoring,
    operations,
    planning,
    sales,
)
from tillhouse.streaming import (
    alerts,
    back_office,
    dedup,
    landing,
    orders,
    paged,
    sheets,
    totals,
)

_MAINTENANCE_MODULES = (
    landing,
    paged,
    ingestion,
    lookup,
    enrichment,
    maintenance,
    sheets,
    cycles,
    housekeeping,
)
_REPORT_MODULES = (
    sales,
    customers,
    operations,
    menu,
    delivery,
    finance,
    planning,
    monitoring,
)
_STREAMING_MODULES = (orders, back_office, dedup, totals, alerts)

# The public functions of these modules all take ``(spark, source, ...)`` and return a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_MAINTENANCE_MODULES, *_REPORT_MODULES, *_STREAMING_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
