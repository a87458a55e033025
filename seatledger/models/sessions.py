"""Web sessionization, marketing channel classification and the order-to-session bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.calendar import era
from seatledger.functions.sql import first_matching_label, is_in, literal
from seatledger.functions.text import matches
from seatledger.functions.urls import (
    decode_form_value,
    landing_path,
    extract_query_param,
)
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import aggregate
from seatledger.settings import DEFAULTS, Settings
from seatledger.staging import archive
from seatledger.staging.hits import SESSION_KEY

SESSION_KEY_COLUMNS = ("user_pseudo_id", "session_id")

# Lowercase source and medium values that define the marketing channels.
SEARCH_SOURCES = ("google", "bing", "yahoo", "duckduckgo")
PAID_SEARCH_MEDIA = ("cpc", "ppc", "paidsearch", "paid_search")
PAID_SOCIAL_MEDIA = (
    "cpc",
    "ppc",
    "paid",
    "paidsocial",
    "paid_social",
    "paid-social",
    "social_paid",
)
SOCIAL_SOURCES = (
    "facebook",
    "instagram",
    "fb",
    "ig",
    "pinterest",
    "tiktok",
    "linkedin",
    "twitter",
    "youtube",
    "m.social.example",
)
EMAIL_MEDIA = ("email", "e-mail", "newsletter")

_SOURCE = "lower(source)"
_MEDIUM = "lower(medium)"
# Channel rules in priority order; the first match applies.
CHANNEL_RULES = {
    "Paid Search": f"gclid IS NOT NULL OR {is_in(_MEDIUM, PAID_SEARCH_MEDIA)} AND {is_in(_SOURCE, SEARCH_SOURCES)}",
    "Paid Social": is_in(_MEDIUM, PAID_SOCIAL_MEDIA),
    "Organic Social": is_in(_SOURCE, SOCIAL_SOURCES),
    "Organic Search": f"{_MEDIUM} = 'organic' OR {is_in(_SOURCE, (*SEARCH_SOURCES, 'ecosia'))}",
    "Email": f"{is_in(_MEDIUM, EMAIL_MEDIA)} OR contains({_SOURCE}, 'klaviyo')",
    "Direct": "source = '(direct)'",
    "Referral": f"{_MEDIUM} = 'referral'",
}

_TRAFFIC_COLUMNS = ("source", "medium", "campaign")
_DIRECT_TRAFFIC_VALUES = {
    "source": "(direct)",
    "medium": "(none)",
    "campaign": "(direct)",
}
_GUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_DIGITS_PATTERN = r"^[0-9]+\z"
_MICROS_PER_MINUTE = 60_000_000


def _earliest_non_null_agg(column: str) -> tuple[str, str]:
    return "min", f"IF({column} IS NULL, NULL, struct(event_at, {column} AS value))"


# Maps each session summary column to (aggregate function, per-hit expression). Each function can re-aggregate
# its own output, so partial summaries from separate batches merge exactly.
_SUMMARY_AGGREGATES = {
    "session_start_at": ("min", "event_at"),
    "session_date": ("min", "event_date"),
    "first_page": _earliest_non_null_agg("page_location"),
    **{
        f"first_{column}": _earliest_non_null_agg(f"hit_{column}")
        for column in _TRAFFIC_COLUMNS
    },
    **{f"click_{column}": ("max", f"click_{column}") for column in _TRAFFIC_COLUMNS},
    **{
        name: ("max", name)
        for name in ("gclid", "ads_campaign_id", "ads_campaign_name", "session_engaged")
    },
    # Take device and location from the same hit, preferring one where both are populated.
    "context": (
        "max",
        "struct(isnotnull(device_category || country) AS full, device_category, country, region, city)",
    ),
    "page_views": ("sum", "IF(event_name = 'page_view', 1, 0)"),
    "hits": ("sum", "1"),
}


def summarise_hits(hits: DataFrame) -> DataFrame:
    """Aggregate hits into one mergeable summary per visitor and session ID, with no inactivity timeout."""
    measures = (
        f"{agg_func}({expr}) AS {name}"
        for name, (agg_func, expr) in _SUMMARY_AGGREGATES.items()
    )
    return aggregate(
        hits.filter("user_pseudo_id IS NOT NULL AND session_id IS NOT NULL"),
        SESSION_KEY_COLUMNS,
        *measures,
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per session."""
    measures = (
        f"{agg_func}({name}) AS {name}"
        for name, (agg_func, _) in _SUMMARY_AGGREGATES.items()
    )
    return aggregate(summaries, SESSION_KEY_COLUMNS, *measures)


def build_sessions_from_summaries(summaries: DataFrame) -> DataFrame:
    """Build sessions with their landing page and traffic source. A ``gclid`` overrides a null or organic medium."""
    tagged_values = {
        column: f"coalesce(click_{column}, first_{column}.value)"
        for column in _TRAFFIC_COLUMNS
    }
    ad_values = {
        "source": "'google'",
        "medium": "'cpc'",
        "campaign": "ads_campaign_name",
    }
    is_mislabelled = f"gclid IS NOT NULL AND coalesce(lower({tagged_values['medium']}), 'organic') = 'organic'"
    return summaries.selectExpr(
        f"{SESSION_KEY} AS session_key",
        "user_pseudo_id",
        "session_start_at",
        "session_date",
        "first_page.value AS landing_page",
        *(
            f"IF({is_mislabelled}, {ad_values[column]}, {tagged_values[column]}) AS {column}"
            for column in _TRAFFIC_COLUMNS
        ),
        "gclid",
        "ads_campaign_id",
        "session_engaged = 1 AS engaged",
        "page_views",
        "hits",
        *(
            f"context.{name}"
            for name in ("device_category", "country", "region", "city")
        ),
    )


def sessionize(hits: DataFrame) -> DataFrame:
    return build_sessions_from_summaries(summarise_hits(hits))


def is_phantom_referral(source: str, settings: Settings = DEFAULTS) -> str:
    """Return a SQL predicate for phantom referrals: redirects back from the sign-in or payment site."""
    is_exact_match = is_in(
        f"lower({source})", (settings.signin_source, settings.payment_domain)
    )
    return f"(({is_exact_match} OR endswith(lower({source}), {literal('.' + settings.payment_domain)})) IS TRUE)"


def reattribute_phantom_sessions(
    sessions: DataFrame, settings: Settings = DEFAULTS, windows_per_slice: int = 8
) -> DataFrame:
    """Reattribute phantom referrals to the previous session's traffic source, falling back to direct.

    The previous session must have started within the lookback window (30 minutes by default). Each visitor's
    sessions are therefore partitioned into time buckets of a few hours, each overlapping the end of the previous
    bucket. This limits skew by keeping a crawler's full history out of a single task.
    """
    lookback_micros = (settings.phantom_minutes + 1) * _MICROS_PER_MINUTE
    bucket_micros = lookback_micros * windows_per_slice
    flagged = sessions.selectExpr(
        "*",
        f"{is_phantom_referral('source', settings)} AS is_phantom",
        "unix_micros(session_start_at) AS start",
    )
    bucketed = flagged.selectExpr(
        "*",
        f"explode(sequence(start DIV {bucket_micros}, (start + {lookback_micros}) DIV {bucket_micros})) AS slice",
    )
    lag_expr = """lag(struct(start, is_phantom, source, medium, campaign))
        OVER (PARTITION BY user_pseudo_id, slice ORDER BY start, session_key)"""
    sessions_with_previous = bucketed.selectExpr("*", f"{lag_expr} AS previous").filter(
        f"slice = start DIV {bucket_micros}"
    )

    can_inherit = f"previous.source IS NOT NULL AND NOT previous.is_phantom AND start - previous.start < {lookback_micros}"
    current_values = {
        "source": "coalesce(source, '(direct)')",
        "medium": "coalesce(medium, '(none)')",
        "campaign": "campaign",
    }
    return sessions_with_previous.selectExpr(
        "*", f"is_phantom AND {can_inherit} AS inherited"
    ).selectExpr(
        "* EXCEPT (source, medium, campaign, start, slice, previous)",
        "source AS original_source",
        *(
            f"CASE WHEN inherited THEN previous.{column} WHEN is_phantom THEN '{direct_value}' ELSE {current_values[column]} END AS {column}"
            for column, direct_value in _DIRECT_TRAFFIC_VALUES.items()
        ),
    )


def with_landing_fields(sessions: DataFrame) -> DataFrame:
    """Add the landing page path and the decoded site search query."""
    sessions_with_query = sessions.selectExpr(
        "*", f"{extract_query_param('landing_page', 'q')} AS encoded"
    )
    return sessions_with_query.selectExpr(
        "* EXCEPT (encoded)",
        f"{landing_path('landing_page')} AS landing_page_path",
        f"{decode_form_value('encoded')} AS search_text",
    )


def with_channel(sessions: DataFrame) -> DataFrame:
    """Add ``channel_group`` using the first rule that matches the session's source, medium and click ID."""
    return sessions.selectExpr(
        "*", f"{first_matching_label(CHANNEL_RULES, 'Other')} AS channel_group"
    )


def web_sessions(hits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the sessions table with corrected traffic source, landing path, era and channel."""
    sessions = with_channel(
        with_landing_fields(reattribute_phantom_sessions(sessionize(hits), settings))
    )
    return sessions.selectExpr("*", f"{era('session_date', settings)} AS era")


def purchase_hits(hits: DataFrame) -> DataFrame:
    """Return purchase hits with ``order_key`` parsed from the transaction ID, or null if it cannot be parsed."""
    transaction_id = "trim(transaction_id)"
    order_key = f"""CASE WHEN {matches(transaction_id, _GUID_PATTERN)} THEN lower({transaction_id})
        WHEN {matches(transaction_id, _DIGITS_PATTERN)} THEN {archive.order_key(transaction_id)} END"""
    return hits.filter("event_name = 'purchase'").selectExpr(
        f"{order_key} AS order_key",
        f"{SESSION_KEY} AS session_key",
        "event_at AS purchase_at",
        "event_date",
        "purchase_revenue",
    )


def purchase_bridge(hits: DataFrame) -> DataFrame:
    """Map each tracked order to the session of its earliest purchase hit, since receipt reloads send duplicates."""
    purchases = (
        purchase_hits(hits)
        .filter("order_key IS NOT NULL")
        .select("order_key", "session_key", "purchase_at")
    )
    return first_per_key(
        purchases, ["order_key"], "purchase_at, session_key NULLS FIRST"
    )
