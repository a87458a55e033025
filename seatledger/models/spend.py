"""Ad spend: daily totals, metro assignment, allocation to events and campaign performance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import sum_money, round_amount, tally, total
from seatledger.functions.calendar import era
from seatledger.functions.sql import coalesce_to_zero
from seatledger.models.attribution import with_attributed_revenue
from seatledger.operators.prefixes import with_longest_prefix
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.settings import DEFAULTS, Settings

CAMPAIGN_DAY_KEYS = ("report_date", "platform", "campaign_key")
SPEND_POOL_KEYS = ("report_date", "platform", "metro_key")


def unified_spend(
    search_stats: DataFrame,
    campaigns: DataFrame,
    social_stats: DataFrame,
    csv_rows: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate spend by day, platform and campaign. Meta CSV rows are ignored when the social connector is enabled."""
    traffic_measures = (
        f"{tally('impressions')} AS impressions",
        f"{tally('clicks')} AS clicks",
    )
    campaign_key_expr = "CAST(campaign_id AS STRING) AS campaign_key"
    common_columns = ("report_date", "campaign_name", "spend", "impressions", "clicks")

    spend_expr = f"{tally('cost_micros')} / 1E6 AS spend"
    daily_search = aggregate(
        search_stats, ["report_date", "campaign_id"], spend_expr, *traffic_measures
    )
    search_with_names = join_skewed(
        daily_search,
        campaigns.select("campaign_id", "campaign_name"),
        "campaign_id",
        "inner",
    )

    filtered_csv_rows = (
        csv_rows.filter("platform != 'meta'")
        if settings.social_connector_enabled
        else csv_rows
    )
    social_rows = union_by_name(
        social_stats.selectExpr(
            *common_columns, "'meta' AS platform", campaign_key_expr
        ),
        filtered_csv_rows.selectExpr(
            *common_columns, "platform", "lower(campaign_name) AS campaign_key"
        ),
    )
    daily_social = aggregate(
        social_rows,
        CAMPAIGN_DAY_KEYS,
        "min(trim(campaign_name)) AS campaign_name",
        f"{sum_money('spend')} AS spend",
        *traffic_measures,
    )
    return union_by_name(
        daily_social,
        search_with_names.selectExpr(
            *common_columns, "'google' AS platform", campaign_key_expr
        ),
    )


def with_metro(spend: DataFrame, geo_areas: DataFrame) -> DataFrame:
    """Assign spend to the metro with the longest configured prefix matching the campaign name."""
    prefixes = geo_areas.filter("kind = 'metro'").selectExpr(
        "explode(campaign_prefixes) AS matched_prefix", "area_key AS metro_key"
    )
    return with_longest_prefix(
        spend, "campaign_name", prefixes, "matched_prefix", "metro_key"
    )


def pooled(spend: DataFrame) -> DataFrame:
    """Sum non-zero spend into pools by day, platform and metro."""
    return aggregate(
        spend.filter("spend != 0"), SPEND_POOL_KEYS, f"{total('spend')} AS pool"
    )


def allocate(
    spend_pools: DataFrame, bookings: DataFrame, events: DataFrame
) -> DataFrame:
    """Allocate each spend pool across its metro's events in proportion to seats sold that day.

    Spend without a metro is allocated across all events with sales. Unallocated spend has a null ``event_key``.
    """
    sales = aggregate(
        bookings.filter("event_date IS NOT NULL"),
        ["event_key", "sale_date AS report_date"],
        "sum(net_seats) AS seats",
    )
    audience = "coalesce(concat('metro ', metro_key), 'everywhere')"
    sales_with_metro = join_skewed(
        sales.filter("seats > 0"),
        events.select("event_key", "metro_key"),
        "event_key",
        "inner",
    )
    audience_sales = sales_with_metro.selectExpr(
        "event_key",
        "report_date",
        "seats",
        f"explode(array_distinct(array({audience}, 'everywhere'))) AS audience",
    )
    join_keys = ["report_date", "audience"]
    pools_with_seats = spend_pools.selectExpr("*", f"{audience} AS audience").join(
        aggregate(audience_sales, join_keys, "sum(seats) AS market_seats"),
        join_keys,
        "left",
    )
    return union_by_name(
        join_skewed(audience_sales, pools_with_seats, join_keys, "inner").selectExpr(
            *SPEND_POOL_KEYS, "event_key", "pool * seats / market_seats AS spend"
        ),
        pools_with_seats.filter("market_seats IS NULL").selectExpr(
            *SPEND_POOL_KEYS, "pool AS spend"
        ),
    )


def unallocated(allocation: DataFrame) -> DataFrame:
    return allocation.filter("event_key IS NULL").drop("event_key")


def session_purchases(
    purchase_bridge: DataFrame, orders: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Aggregate purchases per session, regardless of order date. ``orders`` must include ``is_transfer``."""
    return aggregate(
        with_attributed_revenue(orders, bookings).join(
            purchase_bridge.select("order_key", "session_key"), "order_key"
        ),
        ["session_key"],
        "count_if(NOT is_transfer) AS orders",
        f"{tally('seats', 'NOT is_transfer')} AS seats",
        f"{total('net_revenue', 'NOT is_transfer')} AS net_revenue",
        f"{total('platform_share')} AS platform_share",
    )


def paid_performance(
    spend: DataFrame,
    campaigns: DataFrame,
    purchases: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join daily campaign spend to attributed sessions and their purchases, and compute contribution, ROAS and CPA."""
    campaign_metrics = aggregate(
        campaigns.join(purchases, "session_key", "left"),
        ["session_date AS report_date", "platform", "campaign_key"],
        "count(*) AS sessions",
        "sum(orders) AS orders",
        "sum(seats) AS seats",
        f"{sum_money('net_revenue')} AS net_revenue",
        f"{sum_money('platform_share')} AS platform_share",
    )
    joined = spend.join(campaign_metrics, list(CAMPAIGN_DAY_KEYS), "left").selectExpr(
        *spend.drop("matched_prefix").columns,
        *coalesce_to_zero(*campaign_metrics.drop(*CAMPAIGN_DAY_KEYS).columns),
    )
    return joined.selectExpr(
        "*",
        f"{era('report_date', settings)} AS era",
        f"{round_amount('platform_share - spend')} AS contribution",
        "try_divide(net_revenue, spend) AS roas",
        "try_divide(spend, orders) AS cpa",
    )
