"""Reports on markdowns, offers, stock and sales. Each takes `(spark, data)`."""

from sellby.reports.backtests import run_rate_backtest, slot_performance
from sellby.reports.baskets import bundle_partners
from sellby.reports.budget import markdown_budget_plan
from sellby.reports.charges import charged_price_audit
from sellby.reports.markdowns import (
    clearance_funnel,
    markdown_cost_rollup,
    markdown_path,
    markdown_policy_comparison,
    recommendation_changes,
)
from sellby.reports.offers import (
    consolidated_offers,
    offer_overcommit,
    weekly_offer_plan,
)
from sellby.reports.promotions import (
    charm_prices,
    markdown_episodes,
    overlapping_promotions,
    promotion_sales,
    promotion_uplift,
)
from sellby.reports.purchasing import overbought_receipts, replenishment_limits
from sellby.reports.receipts import receipt_waste_replay
from sellby.reports.sales import (
    forecast_accuracy,
    hourly_demand_profile,
    realised_margin,
    sku_abc_classes,
)
from sellby.reports.sketches import (
    approx_best_sellers,
    approx_days_left_quantiles,
    approx_order_reach,
)
from sellby.reports.stockouts import lost_sales, rolling_run_rates, stockout_spells
from sellby.reports.warehouse import (
    clearance_pick_list,
    clearance_pool_outlook,
    inventory_reconciliation,
    shared_location_audit,
    short_dated_receipts,
    stock_age_profile,
)
from sellby.reports.waste import (
    booking_allocation,
    stock_transfer_plan,
    top_expiry_risks,
    waste_projection,
    waste_scenarios,
)
from sellby.reports.watchlists import (
    expiry_blind_spots,
    price_floor_breaches,
    withheld_markdowns,
)

__all__ = [
    "approx_best_sellers",
    "approx_days_left_quantiles",
    "approx_order_reach",
    "booking_allocation",
    "bundle_partners",
    "charged_price_audit",
    "charm_prices",
    "clearance_funnel",
    "clearance_pick_list",
    "clearance_pool_outlook",
    "consolidated_offers",
    "expiry_blind_spots",
    "forecast_accuracy",
    "hourly_demand_profile",
    "inventory_reconciliation",
    "lost_sales",
    "markdown_budget_plan",
    "markdown_cost_rollup",
    "markdown_episodes",
    "markdown_path",
    "markdown_policy_comparison",
    "offer_overcommit",
    "overbought_receipts",
    "overlapping_promotions",
    "price_floor_breaches",
    "promotion_sales",
    "promotion_uplift",
    "realised_margin",
    "receipt_waste_replay",
    "recommendation_changes",
    "replenishment_limits",
    "rolling_run_rates",
    "run_rate_backtest",
    "shared_location_audit",
    "short_dated_receipts",
    "sku_abc_classes",
    "slot_performance",
    "stock_age_profile",
    "stock_transfer_plan",
    "stockout_spells",
    "top_expiry_risks",
    "waste_projection",
    "waste_scenarios",
    "weekly_offer_plan",
    "withheld_markdowns",
]
