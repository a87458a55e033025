-- Missing and unknown values in the shop's records.
SELECT rules.entity || '.' || member AS rule_name, count(record_key) AS rows_checked,
       count(record_key) FILTER (
           CASE member WHEN 'createdAt' THEN try_cast(j->>member AS TIMESTAMPTZ) IS NULL
                       WHEN 'customerHash' THEN NOT regexp_full_match(j->>member, '[0-9a-f]{64}')
                       ELSE NOT list_contains(allowed, j->>member) END) AS rows_failed,
       rows_failed = 0 AS passed
FROM (VALUES
    ('orders', 'createdAt', NULL),
    ('orders', 'customerHash', NULL),
    ('orders', 'status', ['Pending', 'Paid', 'Abandoned', 'Failed', 'Refunded', 'Partial Refund', 'On Hold', 'Draft',
                          'Cancelled']),
    ('orders', 'source', ['webapp', 'wordpressImport']),
    ('order_items', 'itemType', ['ticket', 'giftCard', 'other']),
    ('tickets', 'status', ['Held', 'Pending', 'Paid', 'Active', 'Used', 'Transferred', 'Expired', 'Failed', 'Refunded',
                           'Cancelled']),
    ('refunds', 'status', ['Pending', 'Succeeded', 'Failed'])
) rules(entity, member, allowed)
LEFT JOIN shop_objects USING (entity)
GROUP BY rule_name
