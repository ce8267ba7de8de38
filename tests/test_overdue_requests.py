"""Alarms for requests without a final status in time, on made-up events."""

from __future__ import annotations

import datetime as dt
import json
from redacta.streaming.overdue import  settle


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n)


def test_settle_judges_each_life_of_a_request():
    assert settle({1, 5, 30}, {9}, 10, 20) == ([], {30}, set())
    assert settle({1, 30}, {12}, 10, 60) == ([1, 30], set(), set())
    assert settle({1}, set(), 10, 11) == ([], {1}, set())  # the last day is not over
    assert settle(set(), {3, 9}, 10, 5) == ([], set(), {9})
