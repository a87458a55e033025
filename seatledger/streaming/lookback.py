"""Daily incremental loads of the clickstream tables that read only recent shards and avoid shuffling history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.models import sessions
from seatledger.operators.relational import apply_bloom_filter
from seatledger.settings import Settings
from seatledger.sources.store import TableStore
from seatledger.staging.hits import SESSION_KEY, flatten, filter_daily_shards

SESSIONS_TABLE = "web_sessions"
BRIDGE_TABLE = "purchase_bridge"


def recent_sessions(
    web_hits: DataFrame, existing_sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Rebuild the sessions in the lookback window, reading one extra daily shard so none is truncated at midnight.

    A late-arriving hit for a session stored under an earlier date does not create a duplicate session.
    """
    start_date = literal(settings.days_ago(settings.lookback_days))
    hits = _get_completed_day_hits(web_hits, settings, settings.lookback_days + 1)
    rebuilt_sessions = sessions.web_sessions(hits, settings).filter(
        f"session_date >= {start_date}"
    )
    historical_keys = existing_sessions.filter(f"session_date < {start_date}").select(
        "session_key"
    )
    candidate_keys = apply_bloom_filter(
        historical_keys, hits.selectExpr(f"{SESSION_KEY} AS session_key"), "session_key"
    )
    return rebuilt_sessions.join(candidate_keys, "session_key", "left_anti")


def stamped_bridge(hits: DataFrame, settings: Settings) -> DataFrame:
    """Build the purchase bridge and add the load date as ``stored_on``."""
    return sessions.purchase_bridge(hits).selectExpr(
        "*", f"{literal(settings.today)} AS stored_on"
    )


def unseen_purchases(
    web_hits: DataFrame, existing_purchases: DataFrame, settings: Settings
) -> DataFrame:
    """Return the bridge rows in the lookback window for orders that are not stored yet."""
    recent_purchases = stamped_bridge(
        _get_completed_day_hits(web_hits, settings, settings.lookback_days), settings
    )
    return recent_purchases.join(
        apply_bloom_filter(
            existing_purchases.select("order_key"), recent_purchases, "order_key"
        ),
        "order_key",
        "left_anti",
    )


def refresh_sessions(
    store: TableStore, web_hits: DataFrame, settings: Settings
) -> None:
    """Overwrite only the date partitions that ``recent_sessions`` returns. The first call does a full load."""
    if store.current(SESSIONS_TABLE) is None:
        session_rows = sessions.web_sessions(
            _get_completed_day_hits(web_hits, settings), settings
        )
    else:
        session_rows = recent_sessions(web_hits, store.read(SESSIONS_TABLE), settings)
    store.commit(
        store.overwriting_partitions(
            store.draft(SESSIONS_TABLE, session_rows, partition_by="session_date")
        )
    )


def merge_bridge(store: TableStore, web_hits: DataFrame, settings: Settings) -> None:
    """Insert only new orders, preserving each order's first attribution. The first call does a full load."""
    if store.current(BRIDGE_TABLE) is None:
        store.publish(
            BRIDGE_TABLE,
            stamped_bridge(_get_completed_day_hits(web_hits, settings), settings),
        )
    else:
        store.append(
            BRIDGE_TABLE, unseen_purchases(web_hits, store.read(BRIDGE_TABLE), settings)
        )


def _get_completed_day_hits(
    web_hits: DataFrame, settings: Settings, days: int | None = None
) -> DataFrame:
    """Return flattened hits from the last ``days`` daily shards (all shards if None), through yesterday."""
    start_date = settings.hits_floor if days is None else settings.days_ago(days)
    return flatten(
        filter_daily_shards(web_hits, start_date, settings.days_ago(1)), settings
    )
