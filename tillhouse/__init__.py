"""Order analytics for multi-store restaurant groups, on Apache Spark."""

from tillhouse.clock import Clock, Period
from tillhouse.operators.filters import Scope
from tillhouse.sources.warehouse import Warehouse

__all__ = ["Clock", "Period", "Scope", "Warehouse"]
