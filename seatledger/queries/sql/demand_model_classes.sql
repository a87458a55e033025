-- The classes that the seat demand model predicts, with their split.
SELECT event_key, if(event_year < 2026, 'train', 'test') AS split, seats_sold FROM event_segments WHERE is_public
