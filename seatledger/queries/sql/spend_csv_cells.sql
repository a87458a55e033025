-- The five fields of every record, the header being record 0, of the uploads whose header has all five.
WITH tokens AS (
    SELECT file_path, file_version, platform, unnest(found) AS token, generate_subscripts(found, 1) AS n
    FROM (SELECT *, regexp_extract_all(ltrim(content, chr(13) || chr(10)) || chr(10),
                                       '(?:"(?:[^"]|"")*")?[^,\r\n]*(?:,|[\r\n]+)') AS found
          FROM spend_csv_uploads)
), numbered AS (
    SELECT *, count(*) FILTER (NOT ends_with(token, ',')) OVER (
               PARTITION BY file_path, file_version ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no,
           regexp_replace(token, '(,|[\r\n]+)$', '') AS raw
    FROM tokens
), cells AS (
    SELECT file_path, file_version, platform, record_no,
           row_number() OVER (PARTITION BY file_path, file_version, record_no ORDER BY n) AS position,
           regexp_replace(
               if(raw LIKE '"%', replace(regexp_replace(raw, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), raw),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS cell
    FROM numbered
), headers AS (
    SELECT file_path, file_version, field, max(position) AS position
    FROM cells
    JOIN (VALUES ('report_date', ['date', 'day', 'reporting starts']),
                 ('campaign_name', ['campaign', 'campaign name', 'campaign_name']),
                 ('spend', ['spend', 'spend (usd)', 'amount spent', 'amount spent (usd)']),
                 ('impressions', ['impressions']),
                 ('clicks', ['clicks', 'link clicks', 'pin clicks', 'clicks (all)'])) known(field, aliases)
      ON record_no = 0 AND list_contains(aliases, lower(cell))
    GROUP BY file_path, file_version, field
    QUALIFY count(*) OVER (PARTITION BY file_path, file_version) = 5
)
SELECT file_path, file_version, platform, record_no, field, coalesce(cell, '') AS cell
FROM (SELECT DISTINCT file_path, file_version, platform, record_no FROM cells)
JOIN headers USING (file_path, file_version)
LEFT JOIN cells USING (file_path, file_version, platform, record_no, position)
