"""Market labels: capitalisation tiers and price direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capitalisation tiers, largest first, with their inclusive lower bounds in USD.
CAP_TIERS = [("Large Cap", 1e10), ("Mid Cap", 1e9), ("Small Cap", 1e8)]
SMALLEST_TIER = "Micro Cap"
TIER_NAMES = [name for name, _ in CAP_TIERS] + [SMALLEST_TIER]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cap_tier(market_cap: str | Column) -> Column:
    """Tier from fixed bounds, inclusive at the lower end; a null cap is the smallest tier."""
    cap = _col(market_cap)
    expr = None
    for name, bound in CAP_TIERS:
        expr = F.when(cap >= bound, name) if expr is None else expr.when(cap >= bound, name)
    return expr.otherwise(SMALLEST_TIER)


def tier_order(category: str | Column) -> Column:
    """1 for the largest tier through 4 for the smallest."""
    return F.array_position(F.array(*[F.lit(n) for n in TIER_NAMES]), _col(category)).cast("int")


def direction_label(change: str | Column) -> Column:
    """'bullish' when the 24 h change is zero or more, else 'bearish'."""
    return F.when(_col(change) >= 0, "bullish").otherwise("bearish")
