-- The raw search rows after a backfill on November 7 and an increment on November 10.
SELECT sha1(concat_ws('|', property, array_to_string(names, ','), array_to_string(v, '|'))) AS record_key,
       timezone('UTC', run_day::TIMESTAMP) AS updated_at, property, dimension_set, report_date, clicks, impressions,
       ctr, avg_position
FROM well_formed_search_rows
JOIN (VALUES (DATE '2026-11-07', DATE '2026-11-07' - 480), (DATE '2026-11-10', DATE '2026-11-02')) runs(run_day, since)
  ON report_date BETWEEN since AND run_day - 2 AND timezone('UTC', fetched_at)::DATE <= run_day
QUALIFY row_number() OVER (
    PARTITION BY run_day, record_key
    ORDER BY fetched_at DESC, clicks DESC, impressions DESC, avg_position DESC, ctr DESC
) = 1
