-- Class type, price band and room-size band per event.
SELECT event_key,
       CASE WHEN regexp_matches(t, 'virtual|online|zoom') THEN 'Virtual'
            WHEN contains(t, 'brush') THEN 'Brush lettering'
            WHEN regexp_matches(t, 'holiday|christmas|ornament|gift tag|valentine|galentine|halloween|spooky|pumpkin'
                                   || '|easter|patrick|mother|father|thanksgiving|hanukkah|new year|wedding'
                                   || '|place card|envelope') THEN 'Themed / seasonal'
            WHEN regexp_matches(t, 'private|corporate|team') THEN 'Private / corporate'
            WHEN regexp_matches(t, 'kid|child|teen|family') THEN 'Kids / family'
            WHEN regexp_matches(t, 'calligraphy|letter|script') THEN 'Modern calligraphy'
            ELSE 'Other' END AS class_type,
       CASE WHEN ticket_price < 60 THEN '<$60' WHEN ticket_price < 65 THEN '$60-64' WHEN ticket_price < 70 THEN '$65-69'
            WHEN ticket_price < 75 THEN '$70-74' WHEN ticket_price < 85 THEN '$75-84' ELSE '$85+' END AS price_band,
       CASE WHEN capacity <= 12 THEN '<=12' WHEN capacity <= 16 THEN '13-16' WHEN capacity <= 20 THEN '17-20'
            WHEN capacity <= 30 THEN '21-30' ELSE '31+' END AS capacity_band
FROM (SELECT event_key, lower(title) AS t FROM unified_events)
JOIN event_supply USING (event_key)
