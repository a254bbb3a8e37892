"""Demand and price-response models. Each takes `(spark, data)`."""

from sellby.models.cannibalisation import markdown_cannibalisation
from sellby.models.forecast import demand_forecast_model
from sellby.models.markdown_plan import markdown_plan_gain, optimal_markdown_plan
from sellby.models.patterns import demand_pattern_clusters
from sellby.models.rates import intermittent_demand_rates, stockout_adjusted_demand
from sellby.models.response import discount_elasticity
from sellby.models.stockout_risk import stockout_risk_model

__all__ = [
    "demand_forecast_model",
    "demand_pattern_clusters",
    "discount_elasticity",
    "intermittent_demand_rates",
    "markdown_cannibalisation",
    "markdown_plan_gain",
    "optimal_markdown_plan",
    "stockout_adjusted_demand",
    "stockout_risk_model",
]
