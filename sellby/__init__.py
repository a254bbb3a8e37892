"""Markdown analytics for perishable inventory on Apache Spark."""

from sellby.clock import RunClock
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.session import build_session
from sellby.sources.tables import Tables

__all__ = ["DEFAULT_POLICY", "Policy", "RunClock", "Tables", "build_session"]
