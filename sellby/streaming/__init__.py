"""Streaming jobs that update tables as files arrive. Each takes `(spark, data_dir)` and returns its table."""

from sellby.streaming.availability import stream_availability_state
from sellby.streaming.clearance import stream_clearance_progress
from sellby.streaming.flash_deals import stream_flash_deal_sellout
from sellby.streaming.orders import (
    stream_daily_sales,
    stream_demand_windows,
    stream_open_bookings,
)

__all__ = [
    "stream_availability_state",
    "stream_clearance_progress",
    "stream_daily_sales",
    "stream_demand_windows",
    "stream_flash_deal_sellout",
    "stream_open_bookings",
]
