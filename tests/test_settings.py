"""Tests for the run clock, policy overrides and the shared directory."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import Mock

import pytest

from sellby import DEFAULT_POLICY, RunClock
from sellby.policy import Region, SlotRule
from sellby.workspace import get_shared_dir


def test_run_clock_uses_utc_date():
    clock = RunClock.parse("2022-07-29T20:00:00-07:00", business_date=date(2022, 7, 29))
    assert (clock.epoch, clock.day(), clock.run_date) == (
        1659150000,
        date(2022, 7, 30),
        date(2022, 7, 29),
    )
    assert clock.shifted(-1).run_date == date(2022, 7, 28)
    with pytest.raises(ValueError, match="time zone"):
        RunClock(datetime(2022, 7, 30))


def test_overrides_apply_to_nested_rules_and_tables():
    slot = ["main", [1, 2], "10:00:00", "11:00:00", True, 0.5, 0]
    policy = DEFAULT_POLICY.overridden(
        {
            "expiry": {"stock": {"storage_classes": [2, 3]}},
            "offers": {"slots": [slot], "regions": [["GA", 17, 17]]},
        }
    )
    assert (policy.expiry.stock.storage_classes, policy.expiry.stock.min_category) == (
        (2, 3),
        1300,
    )
    assert policy.offers.slots == (
        SlotRule("main", (1, 2), "10:00:00", "11:00:00", True, 0.5, 0),
    )
    assert policy.offers.regions == (Region("GA", 17, 17),)
    assert policy.clearance == DEFAULT_POLICY.clearance


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"cap": 60}, "ClearancePolicy has no setting cap"),
        ({"discount_cap": "sixty"}, "discount_cap cannot be 'sixty'"),
        ({"discount_cap": 33}, "must be a multiple"),
        ({"discount_cap": 750}, "from 0 to 100"),
    ],
)
def test_rejects_invalid_clearance_settings(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        DEFAULT_POLICY.overridden({"clearance": settings})


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        (
            {"slots": [["main", None, "9:30:00", "12:00:00", True, 0.3, 1]]},
            "not a time",
        ),
        ({"expiry_end": "24:00:00"}, "not a time"),
        (
            {"slots": [["main", None, "09:30:00", "12:00:00", True, 0.3, 1, [1, 7]]]},
            "weekdays from 0 to 6",
        ),
        ({"regions": [["NY/MA", 7, 7]]}, "cannot name a region"),
    ],
)
def test_rejects_offer_settings_that_would_corrupt_uploads(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        DEFAULT_POLICY.overridden({"offers": settings})


def make_cluster_session(shared_dir):
    session = Mock()
    session.conf.get.return_value = shared_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_shared_dir():
    assert get_shared_dir(make_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))
