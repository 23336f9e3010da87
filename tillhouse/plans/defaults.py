"""Default values for plan parameters. Callers can override each of them."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from types import MappingProxyType

from tillhouse.clock import Clock
from tillhouse.operators.filters import Scope
from tillhouse.operators.recipes import Line

# A fixed as-of time keeps results reproducible. The CLI uses the current time instead.
CLOCK = Clock(datetime(2024, 7, 18, 0, 30, tzinfo=UTC))
DEFAULT_SCOPE = Scope()
# Custom date range reported alongside the named periods.
CUSTOM_DATES = (date(2024, 3, 10), date(2024, 4, 20))
# Cutoff timestamps that split a backlog into cycles.
SYNC_CUTOFFS = (
    datetime(2024, 7, 17, 3, tzinfo=UTC),
    datetime(2024, 7, 18, 0, 15, tzinfo=UTC),
    CLOCK.as_of,
)
BACK_OFFICE_CUTOFFS = (
    datetime(2024, 7, 1, 3, tzinfo=UTC),
    datetime(2024, 7, 17, 3, tzinfo=UTC),
)
# Product search term, left unnormalized to resemble real user input.
SEARCH_TERM = " CÃO "

# A delivery-only brand has no physical site, so its orders are assigned to a virtual site named after it.
BRAND_SITES = MappingProxyType({"Zunga": "Zunga"})

# Recipe lines that every combo adds to its base dish, besides the drink.
COMBO_SIDES = (
    Line("Mandioca", Decimal("0.1"), "kg"),
    Line("Cartucho", Decimal(1), "un"),
)

# The group chat the assistant monitors, and the IDs used to mention it.
CHAT_GROUP_ID = "ops@chat.example"
CHAT_OWNER_IDS = ("000100200", "000777111")
