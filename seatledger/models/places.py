"""Metros, postal codes, venues and instructors across the current shop and the legacy archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.text import as_number
from seatledger.operators.relational import pick, union_by_name
from seatledger.operators.spatial import find_nearest_containing_circle
from seatledger.staging.archive import filter_posts_by_type


def metro_circles(geo_areas: DataFrame) -> DataFrame:
    """Return the centre and radius of every metro, regardless of campaign status."""
    return geo_areas.filter("kind = 'metro'").selectExpr(
        "area_key AS metro_key",
        "latitude AS centre_latitude",
        "longitude AS centre_longitude",
        "radius_miles",
    )


def zip_metros(zip_centroids: DataFrame, metros: DataFrame) -> DataFrame:
    """Map each postal code to the nearest metro containing its centroid, omitting codes outside all metros."""
    points = zip_centroids.selectExpr(
        "zip_code", "internal_point_lat AS latitude", "internal_point_lon AS longitude"
    )
    return find_nearest_containing_circle(points, "zip_code", metros, "metro_key")


def union_unimported_archive_rows(
    shop_rows: DataFrame, archive_rows: DataFrame, source_column: str
) -> DataFrame:
    """Union shop rows with archive rows whose ``legacy_id`` was not imported into the shop."""
    imported_ids = shop_rows.select("legacy_id").distinct()
    return union_by_name(
        shop_rows.drop("payload_key").selectExpr("*", f"'cms' AS {source_column}"),
        archive_rows.join(imported_ids, "legacy_id", "left_anti").selectExpr(
            "*", f"'woo_archive' AS {source_column}"
        ),
    )


def venue_directory(shop_venues: DataFrame, legacy_posts: DataFrame) -> DataFrame:
    """Combine shop and archive venues. ``metro_key`` is populated only where the shop assigned one."""
    archive_venues = filter_posts_by_type(legacy_posts, "venue").selectExpr(
        "concat('woo-venue-', post_id) AS venue_key",
        "CAST(post_id AS STRING) AS legacy_id",
        "title AS venue_name",
        "city",
        "state",
        "zip_code",
        f"{as_number('latitude')} AS latitude",
        f"{as_number('longitude')} AS longitude",
    )
    return union_unimported_archive_rows(shop_venues, archive_venues, "venue_source")


def place_venues(venues: DataFrame, metros: DataFrame) -> DataFrame:
    """Fill each null ``metro_key`` with the nearest metro that contains the venue."""
    unassigned = venues.filter(
        "metro_key IS NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    nearest_metros = find_nearest_containing_circle(
        pick(unassigned, "venue_key latitude longitude"),
        "venue_key",
        metros,
        "metro_key",
    )
    joined = venues.join(
        nearest_metros.selectExpr("venue_key", "metro_key AS nearest"),
        "venue_key",
        "left",
    )
    return joined.selectExpr(
        "* EXCEPT (metro_key, nearest)", "coalesce(metro_key, nearest) AS metro_key"
    )


def instructors(shop_instructors: DataFrame, legacy_posts: DataFrame) -> DataFrame:
    """Combine shop and archive instructors. The archive's email addresses are never read."""
    archive_instructors = filter_posts_by_type(legacy_posts, "organizer").selectExpr(
        "concat('woo-org-', post_id) AS instructor_key",
        "CAST(post_id AS STRING) AS legacy_id",
        "title AS instructor_name",
        "city",
        "start_date",
    )
    return union_unimported_archive_rows(
        shop_instructors, archive_instructors, "instructor_source"
    )
