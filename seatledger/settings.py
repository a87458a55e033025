"""Configurable business rules and their defaults."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from pathlib import Path


@dataclass(frozen=True)
class CoverageRules:
    """Thresholds for the weekly ad-coverage plan."""

    min_radius_miles: float = 10.0
    max_radius_miles: float = 40.0
    trim_tolerance_miles: float = 0.5
    promote_at_listings: int = 13
    promote_after_runs: int = 4
    history_runs: int = 12
    min_inventory: int = 100
    max_inventory_drop: float = 0.5


@dataclass(frozen=True)
class Settings:
    """Job configuration.

    Results never depend on the system clock: reports, lookbacks and freshness checks are relative to ``as_of``.
    Scheduled jobs always set it; the default is the reporting timestamp of the named queries. Functions that
    use it require explicit settings, so callers cannot omit it by accident.
    """

    as_of: datetime = datetime(2026, 11, 10, 12, tzinfo=UTC)
    business_zone: str = "America/New_York"
    # The migration date from the legacy shop, and the dates of the purchase tracking outage that followed.
    cutover: date = date(2026, 6, 19)
    unreliable_dates: tuple[date, ...] = tuple(
        date(2026, 6, day) for day in range(19, 23)
    )

    # Clickstream.
    hits_floor: date = date(2025, 1, 1)
    lookback_days: int = 3
    signin_source: str = "accounts.signin.example"
    payment_domain: str = "pay.example"
    phantom_minutes: int = 30

    # Unit economics, in dollars and fractions.
    platform_rate: float = 0.40
    instructor_rate: float = 0.60
    estimated_fee_rate: float = 0.029
    estimated_fee_fixed: float = 0.30
    materials_per_seat: float = 6.0
    max_transfer_depth: int = 5
    settlement_days: int = 2

    # Booking curves and peer benchmarks.
    curve_days: int = 60
    peer_window_days: int = 365
    min_peers: int = 5

    # Sources. A disabled source reads as empty; CSV uploads are the fallback when the social connector is disabled.
    disabled_sources: frozenset[str] = frozenset()
    search_ads_enabled: bool = True
    social_connector_enabled: bool = True
    social_account: str = "act_own"

    # Checks listed here, as `check` or `table.check`, block publishing their table on failure; others only warn.
    blocking_checks: frozenset[str] = frozenset({"unique_key"})

    # Number of recent versions to retain per table; directories of older versions are listed as expired.
    retained_versions: int = 3
    # Partition granularity from the cutover onward: 'month', 'week' or 'day'. The hourly job rewrites the
    # partitions that contain changed rows.
    partition_period: str = "month"

    coverage: CoverageRules = field(default_factory=CoverageRules)

    def __post_init__(self):
        if self.partition_period not in ("month", "week", "day"):
            raise ValueError("partition_period must be 'month', 'week' or 'day'")

    @property
    def today(self) -> date:
        return self.as_of.astimezone(UTC).date()

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)


DEFAULTS = Settings()


def read_settings(path: str) -> Settings:
    """Load settings from a TOML file keyed by field name, with coverage rules in a ``[coverage]`` table."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    for name, value in config.items():
        if isinstance(value, list):
            config[name] = type(getattr(DEFAULTS, name))(value)
    return Settings(
        **{**config, "coverage": CoverageRules(**config.get("coverage", {}))}
    )
