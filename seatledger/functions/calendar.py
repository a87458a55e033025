"""Business dates, eras and local times."""

from __future__ import annotations

from pyspark.sql import SparkSession

from seatledger.functions.sql import literal
from seatledger.functions.text import matches
from seatledger.settings import Settings

_CLOCK_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def business_date(timestamp: str, settings: Settings) -> str:
    return (
        f"to_date(from_utc_timestamp({timestamp}, {literal(settings.business_zone)}))"
    )


def era(date_expr: str, settings: Settings) -> str:
    """Return 'legacy' for dates before the cutover and 'current' otherwise, including for null dates."""
    return f"IF({date_expr} < {literal(settings.cutover)}, 'legacy', 'current')"


def days_between(start: str, end: str) -> str:
    return f"CAST(datediff({end}, {start}) AS BIGINT)"


def season(date_expr: str) -> str:
    """Return the meteorological season, where winter is December to February."""
    return f"get(array('winter', 'spring', 'summer', 'fall'), CAST(month({date_expr}) % 12 DIV 3 AS INT))"


def local_to_timestamp(local_date: str, local_time: str, timezone: str) -> str:
    """Convert a local date and ``HH:mm:ss`` time to a UTC timestamp. Malformed times default to midnight."""
    valid_time = (
        f"IF({matches(local_time, _CLOCK_TIME_PATTERN)}, {local_time}, '00:00:00')"
    )
    return f"to_utc_timestamp(CAST(concat({local_date}, ' ', {valid_time}) AS TIMESTAMP), {timezone})"


def get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones this Spark runtime supports. Any other name would fail the whole job."""
    zone_ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    timezones = {
        name
        for name in zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    }
    # Java treats these three IANA names as abbreviations and omits them from its available zone IDs.
    return sorted(timezones | {"EST", "MST", "HST"})
