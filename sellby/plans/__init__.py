"""Queries for each stage of the pricing plans. Each takes `(spark, data)` and writes no outputs."""

from sellby.plans.availability import availability_calendar
from sellby.plans.clearance import (
    clearance_candidates,
    clearance_markdown,
    clearance_pool,
    delivery_bookings,
    escalated_markdowns,
    first_markdowns,
    forecast_cover,
    inventory_latest_cost,
    previous_discounts,
    price_forecast,
    trailing_sales,
)
from sellby.plans.expiry import (
    daily_bookings,
    daily_sales,
    demand_observations,
    expiry_alert_list,
    expiry_alerts,
    expiry_batches,
    expiry_control,
    expiry_control_collapsed_bookings,
    expiry_discounts,
    run_rates,
    running_net_stock,
    sales_with_availability,
    sku_master,
)
from sellby.plans.offers import (
    afternoon_slot,
    evening_flash_slot,
    flash_deal_rows,
    main_flash_slot,
    overnight_slot,
    promotion_calendar,
)
from sellby.plans.stock import batch_quantities, batch_stock, latest_receipt

__all__ = [
    "afternoon_slot",
    "availability_calendar",
    "batch_quantities",
    "batch_stock",
    "clearance_candidates",
    "clearance_markdown",
    "clearance_pool",
    "daily_bookings",
    "daily_sales",
    "delivery_bookings",
    "demand_observations",
    "escalated_markdowns",
    "evening_flash_slot",
    "expiry_alert_list",
    "expiry_alerts",
    "expiry_batches",
    "expiry_control",
    "expiry_control_collapsed_bookings",
    "expiry_discounts",
    "first_markdowns",
    "flash_deal_rows",
    "forecast_cover",
    "inventory_latest_cost",
    "latest_receipt",
    "main_flash_slot",
    "overnight_slot",
    "previous_discounts",
    "price_forecast",
    "promotion_calendar",
    "run_rates",
    "running_net_stock",
    "sales_with_availability",
    "sku_master",
    "trailing_sales",
]
