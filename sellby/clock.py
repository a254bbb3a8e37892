"""The fixed as-of timestamp that a run uses as the current time.

Jobs never read the system clock, so any run can be reproduced or backfilled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7

# Five-week lookback window for reports on recent demand.
HISTORY_DAYS = 35


def midnight_epoch(day: date) -> int:
    """Return 00:00 UTC on `day` as epoch seconds."""
    return int(datetime.combine(day, time(), UTC).timestamp())


@dataclass(frozen=True)
class RunClock:
    """The as-of timestamp of a run. Stock and order windows are based on its UTC date.

    `business_date` is the date in the planners' time zone, for runs where it differs from the UTC date.
    It determines the forecast week and the date on offers and review rows.
    """

    instant: datetime
    business_date: date | None = None

    def __post_init__(self) -> None:
        if self.instant.tzinfo is None:
            raise ValueError("the run instant needs a time zone")

    @classmethod
    def parse(cls, text: str, business_date: date | None = None) -> RunClock:
        """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
        instant = datetime.fromisoformat(text)
        return cls(
            instant if instant.tzinfo else instant.replace(tzinfo=UTC), business_date
        )

    @property
    def epoch(self) -> int:
        return int(self.instant.timestamp())

    @property
    def run_date(self) -> date:
        return self.business_date or self.day()

    def day(self, offset: int = 0) -> date:
        """Return the UTC date `offset` days after the run."""
        return self.instant.astimezone(UTC).date() + timedelta(days=offset)

    def history(self, days: int = HISTORY_DAYS) -> tuple[date, date]:
        """Return the inclusive date range covering the `days` full days before the run."""
        return self.day(-days), self.day(-1)

    def shifted(self, days: int) -> RunClock:
        """Return a clock shifted forward by `days`, at the same time of day."""
        shift = timedelta(days=days)
        return RunClock(
            self.instant + shift, self.business_date and self.business_date + shift
        )


# Snapshot time of the sample tables and the default for every query. Scheduled runs pass their own timestamp.
SNAPSHOT_CLOCK = RunClock.parse("2022-07-30T15:00:00Z")
