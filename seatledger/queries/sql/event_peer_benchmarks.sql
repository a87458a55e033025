-- Each event against the medians of its peers.
WITH outcomes AS (
    SELECT *, isodow(event_date) >= 6 AS weekend, coalesce(category, '') AS kind
    FROM unified_events JOIN event_economics USING (event_key) JOIN pace_milestones USING (event_key)
), held AS (
    SELECT * FROM outcomes
    WHERE event_date < DATE '2026-11-10'
      AND coalesce(lower(status), '')
          NOT IN ('trash', 'pending', 'private', 'draft', 'auto-draft', 'cancelled', 'canceled')
)
SELECT e.event_key, count(p.event_key) AS peer_count, count(p.utilisation) AS utilisation_peers,
       count(p.days_before_at_50pct) AS pace_peers, count(p.share_per_available_seat) AS share_peers,
       count(p.contribution_per_available_seat) AS contribution_peers,
       if(utilisation_peers >= 5, median(p.utilisation), NULL) AS median_utilisation,
       if(pace_peers >= 5, median(p.days_before_at_50pct), NULL) AS median_pace,
       if(share_peers >= 5, median(p.share_per_available_seat), NULL) AS median_share,
       if(contribution_peers >= 5, median(p.contribution_per_available_seat), NULL) AS median_contribution,
       max(e.utilisation) - median_utilisation AS utilisation_vs_peers,
       max(e.share_per_available_seat) - median_share AS share_vs_peers,
       max(e.contribution_per_available_seat) - median_contribution AS contribution_vs_peers
FROM outcomes e
LEFT JOIN held p ON p.metro_key = e.metro_key AND p.kind = e.kind AND p.weekend = e.weekend
 AND p.event_date BETWEEN e.event_date - 365 AND e.event_date - 1
GROUP BY e.event_key
