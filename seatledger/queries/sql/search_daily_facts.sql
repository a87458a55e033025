-- The newest statement of each search report row.
SELECT property, dimension_set, report_date, if(names[2] = 'page', v[2], NULL) AS page,
       if(names[3] = 'query', v[3], NULL) AS search_query, if(names[2] = 'device', v[2], NULL) AS device,
       if(names[3] = 'country', v[3], NULL) AS country,
       nullif(regexp_extract(page, '^https?://[^/?#]+(/[^?#]*)', 1), '') AS page_path, clicks, impressions, avg_position
FROM well_formed_search_rows
QUALIFY row_number() OVER (
    PARTITION BY property, dimension_set, v ORDER BY fetched_at DESC, clicks DESC, impressions DESC, avg_position DESC
) = 1
