-- The verdict on every upload.
WITH judged AS (
    SELECT file_path, file_version, count(*) AS named, count(DISTINCT (report_date, campaign_name)) AS keys,
           min(record_no) FILTER (fault IS NOT NULL) AS record_no, arg_min(fault, record_no) AS field
    FROM (SELECT *, CASE WHEN report_date IS NULL THEN 'report_date' WHEN spend IS NULL THEN 'spend'
                         WHEN impressions IS NULL THEN 'impressions' WHEN clicks IS NULL THEN 'clicks' END AS fault
          FROM parse_spend_rows)
    GROUP BY ALL
)
SELECT file_path, file_version,
       CASE WHEN records IS NULL THEN 'missing_columns' WHEN field IS NULL THEN 'accepted'
            ELSE 'bad_value' END AS status,
       record_no AS bad_record_no, field AS bad_field, cell AS bad_cell,
       if(status = 'accepted', coalesce(named, 0), 0) AS rows_loaded,
       if(status = 'accepted', records - rows_loaded, 0) AS rows_skipped,
       if(status = 'accepted', coalesce(named - keys, 0), 0) AS key_collisions
FROM spend_csv_uploads
LEFT JOIN (SELECT file_path, file_version, max(record_no) AS records FROM spend_csv_cells GROUP BY ALL)
     USING (file_path, file_version)
LEFT JOIN judged USING (file_path, file_version)
LEFT JOIN spend_csv_cells USING (file_path, file_version, record_no, field)
