"""Reports built only from clickstream and organic search data, for use when shop data is unavailable."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import total
from seatledger.functions.sql import literal
from seatledger.models.sessions import CHANNEL_RULES
from seatledger.operators.ranking import top_n_per_key, top_n_rows
from seatledger.operators.relational import (
    aggregate,
    join_skewed,
    merge_metrics_by_key,
    create_local_table,
    union_by_name,
)
from seatledger.reports.periods import (
    PERIODS,
    in_period,
    in_trend_window,
    get_trend_dates,
)
from seatledger.runtime import materialize
from seatledger.settings import Settings
from seatledger.staging.hits import SESSION_KEY

_GROUP_KEYS = ("section", "group_key")
# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def traffic_report(
    sessions: DataFrame, hits: DataFrame, settings: Settings, pages: int = 8
) -> DataFrame:
    """Aggregate sessions, users and tracked purchases by period, day, channel and top landing page.

    Referrals from the sign-in site are not counted as new visits. Purchase events are deduplicated by
    transaction ID, using their mean revenue.
    """
    is_signin_referral = f"original_source <=> {literal(settings.signin_source)}"
    report_sessions = sessions.filter(
        f"{in_trend_window('session_date', settings)} AND NOT {is_signin_referral}"
    )
    session_metrics = aggregate(
        _explode_report_groups(report_sessions, "session_date", settings),
        _GROUP_KEYS,
        "count(*) AS sessions",
        "count(DISTINCT user_pseudo_id) AS users",
    )
    required_groups = [
        *(("period", period) for period in PERIODS),
        *(("day", day.isoformat()) for day in get_trend_dates(settings)),
        *(("channel", channel) for channel in CHANNEL_RULES),
    ]
    groups = create_local_table(
        sessions.sparkSession, required_groups, "section string, group_key string"
    )
    metrics = materialize(
        merge_metrics_by_key(
            _GROUP_KEYS,
            groups,
            session_metrics,
            _aggregate_purchases(sessions, hits, settings),
        ),
        "traffic",
    )
    top_pages = top_n_rows(
        metrics.filter("section = 'page' AND sessions > 0"),
        "sessions DESC, group_key",
        pages,
    )
    return union_by_name(metrics.filter("section != 'page'"), top_pages.drop("place"))


def _aggregate_purchases(
    sessions: DataFrame, hits: DataFrame, settings: Settings
) -> DataFrame:
    is_tracked_purchase = (
        "event_name = 'purchase' AND transaction_id NOT IN ('', '(not set)', '(other)')"
    )
    purchase_hits = hits.filter(
        f"{is_tracked_purchase} AND {in_trend_window('event_date', settings)}"
    ).selectExpr(
        f"{SESSION_KEY} AS session_key",
        "event_date",
        "transaction_id",
        "purchase_revenue",
    )
    purchase_hits = materialize(purchase_hits, "purchase_hits")
    # Only yesterday's purchases need session attributes. Filtering on their keys first can avoid shuffling sessions.
    session_keys = (
        purchase_hits.filter(in_period("event_date", "yesterday", settings))
        .select("session_key")
        .distinct()
    )
    purchase_sessions = sessions.join(session_keys, "session_key", "left_semi")
    enriched = join_skewed(
        purchase_hits,
        purchase_sessions.select("session_key", "channel_group", "landing_page_path"),
        "session_key",
    )
    transactions = aggregate(
        _explode_report_groups(enriched, "event_date", settings),
        [*_GROUP_KEYS, "transaction_id"],
        f"{total('purchase_revenue')} / count(*) AS revenue",
    )
    return aggregate(
        transactions,
        _GROUP_KEYS,
        "count(*) AS purchases",
        f"{total('revenue')} AS revenue",
    )


def _explode_report_groups(
    df: DataFrame, date_col: str, settings: Settings
) -> DataFrame:
    """Explode each input row into one row per matching report group."""
    is_yesterday = in_period(date_col, "yesterday", settings)
    group_exprs = [
        *(
            f"'period', IF({in_period(date_col, period, settings)}, '{period}', NULL)"
            for period in PERIODS
        ),
        f"'day', CAST({date_col} AS STRING)",
        f"'channel', IF({is_yesterday}, nullif(channel_group, 'Other'), NULL)",
        f"'page', IF({is_yesterday}, landing_page_path, NULL)",
    ]
    stacked = df.selectExpr(
        "*",
        f"stack({len(group_exprs)}, {', '.join(group_exprs)}) AS (section, group_key)",
    )
    return stacked.filter("group_key IS NOT NULL")


def visitor_reach(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct visitors by month and channel, merging HLL sketches for the 'All' total."""
    channel_sketches = aggregate(
        sessions,
        ["trunc(session_date, 'month') AS month_start", "channel_group"],
        "count(*) AS sessions",
        f"hll_sketch_agg(xxhash64(user_pseudo_id), {_SKETCH_BITS}) AS sketch",
    )
    return aggregate(
        channel_sketches.selectExpr(
            "* EXCEPT (channel_group)",
            "explode(array(channel_group, 'All')) AS channel_group",
        ),
        ["month_start", "channel_group"],
        "sum(sessions) AS sessions",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS visitors",
    )


def get_top_organic_queries(
    search_facts: DataFrame, lookback_days: int = 28, limit: int = 10
) -> DataFrame:
    """Return each site's top queries by clicks for the lookback window ending on its latest report date."""
    query_facts = search_facts.filter("dimension_set = 'page_query'")
    latest_dates = aggregate(query_facts, ["property"], "max(report_date) AS last_date")
    query_metrics = aggregate(
        join_skewed(query_facts, latest_dates, "property", "inner").filter(
            f"report_date > last_date - {lookback_days}"
        ),
        ["property", "search_query"],
        "sum(clicks) AS clicks",
        "sum(impressions) AS impressions",
    )
    top_queries = top_n_per_key(
        query_metrics, ["property"], "clicks DESC, search_query", limit
    )
    return top_queries.select(
        "property", "place", "search_query", "clicks", "impressions"
    )
