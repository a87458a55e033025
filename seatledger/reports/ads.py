"""Daily search ads report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.amounts import ratio_or_zero, tally, total
from seatledger.functions.sql import coalesce_to_zero
from seatledger.operators.ranking import top_n_rows
from seatledger.operators.relational import aggregate, union_by_name
from seatledger.reports.periods import in_period
from seatledger.settings import Settings

# Maps each reported measure to its aggregation function.
_MEASURES = {
    "cost_micros": tally,
    "clicks": tally,
    "impressions": tally,
    "conversions": total,
    "conversions_value": total,
}
_SERVING_STATUSES = ("ELIGIBLE", "LEARNING")


def pacing(
    campaigns: DataFrame, search_stats: DataFrame, settings: Settings
) -> DataFrame:
    """Return each enabled campaign's metrics for yesterday and the last 7 days (``_7d`` suffix), flagging issues."""
    is_yesterday = in_period("report_date", "yesterday", settings)
    metrics = aggregate(
        search_stats.filter(in_period("report_date", "last_7", settings)),
        ["campaign_id"],
        *(
            f"{agg_fn(name, is_yesterday)} AS {name}"
            for name, agg_fn in _MEASURES.items()
        ),
        *(f"{agg_fn(name)} AS {name}_7d" for name, agg_fn in _MEASURES.items()),
    )
    enabled = campaigns.filter("status = 'ENABLED'").join(
        metrics, "campaign_id", "left"
    )
    return enabled.selectExpr(
        *campaigns.columns, *coalesce_to_zero(*metrics.drop("campaign_id").columns)
    ).selectExpr(
        "*",
        "budget_micros / 1E6 AS budget",
        "cost_micros / 1E6 AS cost",
        "cost_micros_7d / 1E6 AS cost_7d",
        f"""CASE WHEN impressions_7d = 0 THEN 'no_impressions'
            WHEN budget_micros != 0 AND cost_micros >= budget_micros * 0.95 THEN 'budget_capped'
            WHEN primary_status NOT IN {_SERVING_STATUSES} THEN primary_status END AS flag""",
    )


def account_totals(campaign_pacing: DataFrame) -> DataFrame:
    """Aggregate the ``pacing`` output to account level for both periods. Shared budgets are counted once."""
    sums = [
        f"{agg_fn(name + suffix)} AS {name}{suffix}"
        for suffix in ("", "_7d")
        for name, agg_fn in _MEASURES.items()
    ]
    budgets = aggregate(
        campaign_pacing, ["budget_id"], "max(budget_micros) AS budget_micros", *sums
    )
    account = aggregate(
        budgets, [], f"{tally('budget_micros')} / 1E6 AS daily_budget", *sums
    )
    day_cols = ", ".join(_MEASURES)
    week_cols = ", ".join(f"{name}_7d" for name in _MEASURES)
    period_totals = account.selectExpr(
        "daily_budget",
        f"stack(2, 'yesterday', {day_cols}, 'last_7', {week_cols}) AS (period, {day_cols})",
    )
    return period_totals.selectExpr(
        "period",
        "cost_micros / 1E6 AS cost",
        "clicks",
        "impressions",
        "conversions",
        "conversions_value",
        f"{ratio_or_zero('clicks', 'impressions')} AS ctr",
        f"{ratio_or_zero('cost', 'clicks')} AS cpc",
        "daily_budget",
        f"IF(period = 'yesterday', {ratio_or_zero('cost', 'daily_budget')}, NULL) AS budget_used",
    )


def movers(campaign_pacing: DataFrame, costliest: int = 5, limit: int = 7) -> DataFrame:
    """Return the highest-cost campaigns, then flagged campaigns, among those with impressions yesterday."""
    served = campaign_pacing.filter("impressions > 0").select(
        "campaign_id", "campaign_name", "cost", "flag"
    )
    order_by = "cost DESC, campaign_id"
    candidates = union_by_name(
        top_n_rows(served, order_by, costliest).drop("place"),
        served.filter("flag IS NOT NULL"),
    )
    return top_n_rows(candidates.distinct(), order_by, limit)


def top_search_terms(
    search_terms: DataFrame, settings: Settings, period: str = "last_7", limit: int = 12
) -> DataFrame:
    """Return the top search terms by cost for a period, across all campaigns."""
    term_metrics = aggregate(
        search_terms.filter(
            f"search_term IS NOT NULL AND {in_period('report_date', period, settings)}"
        ),
        ["search_term"],
        f"{tally('cost_micros')} / 1E6 AS cost",
        f"{tally('clicks')} AS clicks",
        f"{total('conversions')} AS conversions",
    )
    return top_n_rows(term_metrics, "cost DESC, search_term", limit)
