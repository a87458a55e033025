-- The shop's four side ledgers, typed.
SELECT entity, record_key, j->>'orderKey' AS order_key, j->>'eventKey' AS event_key,
       j->>'giftCardKey' AS gift_card_key, lower(j->>'checkoutSessionKey') AS checkout_session_key,
       j->>'promoCode' AS promo_code, j->>'status' AS status, j->>'type' AS transaction_type,
       try_cast(j->>'guestCount' AS BIGINT) AS guest_count,
       try_cast(CASE entity WHEN 'promo_redemptions' THEN j->>'orderDiscountCents'
                            WHEN 'gift_cards' THEN j->>'initialCents'
                            WHEN 'gift_card_transactions' THEN j->>'amountCents' END AS BIGINT) / 100 AS amount,
       try_cast(j->>'balanceCents' AS BIGINT) / 100 AS balance,
       try_cast(if(entity = 'promo_redemptions', j->>'reservedAt', j->>'createdAt') AS TIMESTAMPTZ) AS started_at
FROM shop_objects
WHERE entity IN ('promo_redemptions', 'gift_cards', 'gift_card_transactions', 'checkout_sessions')
