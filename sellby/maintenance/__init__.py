"""Source data quality checks and incrementally maintained tables."""

from sellby.maintenance.costs import cost_history_periods
from sellby.maintenance.freshness import source_freshness
from sellby.maintenance.promotions import promotion_upsert
from sellby.maintenance.validation import source_validation

__all__ = [
    "cost_history_periods",
    "promotion_upsert",
    "source_freshness",
    "source_validation",
]
