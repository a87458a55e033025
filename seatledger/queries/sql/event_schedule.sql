-- Each event's instants and calendar attributes.
WITH zoned AS (
    SELECT event_key, event_date, j, event_utc_start_date, coalesce(zones.name, 'America/New_York') AS time_zone,
           [event_date + coalesce(try_strptime(t, '%H:%M:%S')::TIME, TIME '00:00')
            FOR t IN [j->>'startTime', j->>'endTime']] AS local_times, event_source = 'cms' AS in_shop
    FROM unified_events
    LEFT JOIN shop_objects ON entity = 'events' AND record_key = event_key
    LEFT JOIN legacy_posts ON post_type = 'event' AND 'woo-ev-' || post_id = event_key
    LEFT JOIN pg_timezone_names() zones ON zones.name = coalesce(j->>'timeZone', event_timezone)
)
SELECT event_key, time_zone,
       if(in_shop, coalesce(try_cast(j->>'startAtUtc' AS TIMESTAMPTZ), timezone(time_zone, local_times[1])),
          event_utc_start_date) AS start_at,
       if(in_shop, coalesce(try_cast(j->>'endAtUtc' AS TIMESTAMPTZ), timezone(time_zone, local_times[2])), NULL)
           AS end_at,
       hour(timezone(time_zone, start_at)) AS start_hour_local, dayname(event_date) AS weekday,
       isodow(event_date) >= 6 AS is_weekend, month(event_date) AS event_month,
       CASE WHEN event_month IN (12, 1, 2) THEN 'winter' WHEN event_month <= 5 THEN 'spring'
            WHEN event_month <= 8 THEN 'summer' WHEN event_month <= 11 THEN 'fall' END AS season
FROM zoned
