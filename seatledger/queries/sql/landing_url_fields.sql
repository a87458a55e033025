-- Each session's landing path and search text.
SELECT session_key,
       CASE WHEN regexp_matches(landing_page, '^https?://[^/?#]')
            THEN '/' || regexp_extract(landing_page, '^https?://[^/?#]+/?([^?#]*)', 1) END AS landing_page_path,
       try(url_decode(replace(nullif(regexp_extract(landing_page, '[?&]q=([^&#]+)', 1), ''), '+', ' '))) AS search_text
FROM sessionize_hits
