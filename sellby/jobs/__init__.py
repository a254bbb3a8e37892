"""Scheduled jobs. Each takes `(spark, data)`, writes its outputs and returns the primary output."""

from sellby.jobs.clearance import (
    clearance_audit_snapshot,
    clearance_markdown_job,
    clearance_review_publish,
)
from sellby.jobs.daily import daily_markdown_run
from sellby.jobs.expiry import (
    expiry_control_job,
    expiry_price_upload,
    expiry_review_publish,
)
from sellby.jobs.snapshot import run_input_snapshot
from sellby.jobs.uploads import (
    promotion_calendar_job,
    regional_flash_deal_export,
    regional_price_export,
)

__all__ = [
    "clearance_audit_snapshot",
    "clearance_markdown_job",
    "clearance_review_publish",
    "daily_markdown_run",
    "expiry_control_job",
    "expiry_price_upload",
    "expiry_review_publish",
    "promotion_calendar_job",
    "regional_flash_deal_export",
    "regional_price_export",
    "run_input_snapshot",
]
