"""Schemas and readers for the landing tables written by upstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.relational import create_local_table
from seatledger.settings import DEFAULTS, Settings

SCHEMAS = {
    # The clickstream export, one row per hit.
    "web_hits": """
        user_pseudo_id string, shard string, event_date string, event_timestamp bigint, event_name string,
        event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>,
        session_traffic_source_last_click struct<
            manual_campaign: struct<source: string, medium: string, campaign_name: string>,
            google_ads_campaign: struct<campaign_id: string, campaign_name: string>>,
        collected_traffic_source struct<gclid: string>, device struct<category: string>,
        geo struct<country: string, region: string, city: string>,
        ecommerce struct<transaction_id: string, purchase_revenue: double>""",
    # The shop's change log, one row per landed version of a record.
    "shop_log": """
        record_key string, entity string, updated_at timestamp, payload string, loaded_at timestamp,
        run_id string""",
    # Raw payment processor objects, including PII.
    "payment_objects": "object_id string, entity string, created bigint, fetched_at timestamp, body string",
    # The static archive of the legacy shop.
    "legacy_orders": """
        order_id bigint, status string, date_created_gmt timestamp, date_paid_gmt timestamp,
        date_updated_gmt timestamp, currency string, total double, discount_total double, customer_id bigint,
        parent_id bigint, billing_city string, billing_state string, billing_postcode string""",
    "legacy_lines": """
        line_id bigint, order_id bigint, product_id bigint, item_name string, quantity bigint, total double,
        subtotal double""",
    "legacy_posts": """
        post_id bigint, post_type string, title string, status string, event_id bigint, ticket_capacity bigint,
        regular_price double, url string, event_utc_start_date timestamp, event_start_date timestamp_ntz,
        event_timezone string, event_cost double, venue_id bigint, organizer_id bigint, city string,
        state string, zip_code string, latitude string, longitude string, start_date date, email string""",
    # Five ad platform report types, identified by the `report` column.
    "ad_reports": """
        campaign_id bigint, report string, report_date date, account_id string, campaign_name string,
        status string, primary_status string, budget_id bigint, budget_micros bigint, device string,
        gclid string, search_term string, cost_micros bigint, spend double, impressions bigint, clicks bigint,
        conversions double, conversions_value double""",
    # Uploaded CSV exports of ad spend, one row per version of a file.
    "spend_files": "file_path string, file_version bigint, content string",
    # Organic search reports, one row per fetched report row.
    "search_rows": """
        property string, dimension_set string, dimension_values array<string>, clicks bigint,
        impressions bigint, ctr double, avg_position double, fetched_at timestamp""",
    # Weekly snapshots of the upcoming classes listed on the public site.
    "listings": """
        fetch_id bigint, run_date date, listing_key string, latitude double, longitude double, city string,
        state string, is_sold_out boolean""",
    # Metro areas and ad targeting areas, each defined by a center and radius.
    "geo_areas": """
        area_key string, kind string, area_name string, latitude double, longitude double, radius_miles double,
        status string, sync_paused boolean, campaign_prefixes array<string>""",
    "zip_centroids": "zip_code string, internal_point_lat double, internal_point_lon double",
    # Expected values calculated manually by a bookkeeper, one row per pinned value.
    "pinned_values": """
        pin_id bigint, scope string, subject string, measure string, expected double, tolerance double,
        event_key string, booking_kind string, date_from date, date_to date""",
}


def read_landed(
    spark: SparkSession, data_dir: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or optionally partitioned directory. Disabled sources are empty."""
    if name in settings.disabled_sources:
        return create_local_table(spark, [], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_landed(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a landing table as a stream of Parquet files arriving in ``input_dir``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(input_dir)
    )
