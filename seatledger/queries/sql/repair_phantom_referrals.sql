-- Traffic sources after repairing returns from the sign-in and payment sites.
WITH marked AS (
    SELECT *, coalesce(lower(source) IN ('accounts.signin.example', 'pay.example')
                       OR ends_with(lower(source), '.pay.example'), false) AS is_phantom
    FROM sessionize_hits
), paired AS (
    SELECT *, lag(marked) OVER (PARTITION BY user_pseudo_id ORDER BY session_start_at, session_key) AS earlier
    FROM marked
)
SELECT session_key, is_phantom,
       is_phantom AND earlier.source IS NOT NULL AND NOT earlier.is_phantom
           AND epoch_us(session_start_at) - epoch_us(earlier.session_start_at) < 31 * 60000000 AS inherited,
       CASE WHEN inherited THEN earlier.source WHEN is_phantom THEN '(direct)' ELSE coalesce(source, '(direct)') END
           AS source,
       CASE WHEN inherited THEN earlier.medium WHEN is_phantom THEN '(none)' ELSE coalesce(medium, '(none)') END
           AS medium,
       CASE WHEN inherited THEN earlier.campaign WHEN is_phantom THEN '(direct)' ELSE campaign END AS campaign
FROM paired
