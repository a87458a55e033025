"""Comparison periods for the daily reports. All periods exclude today because its data is incomplete."""

from __future__ import annotations

from datetime import date

from seatledger.functions.sql import between
from seatledger.settings import Settings

# Inclusive (start, end) of each period, in days before today.
PERIODS = {
    "yesterday": (1, 1),
    "week_ago": (8, 8),
    "last_7": (7, 1),
    "prior_7": (14, 8),
}
TREND_DAYS = 28


def in_period(date_col: str, period: str, settings: Settings) -> str:
    return between(date_col, *map(settings.days_ago, PERIODS[period]))


def in_trend_window(date_col: str, settings: Settings) -> str:
    """Return a SQL predicate for the trend charts' date range, which covers every reporting period."""
    return between(date_col, settings.days_ago(TREND_DAYS), settings.days_ago(1))


def get_trend_dates(settings: Settings) -> list[date]:
    return [settings.days_ago(days) for days in range(TREND_DAYS, 0, -1)]
