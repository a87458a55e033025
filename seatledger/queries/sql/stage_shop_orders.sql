-- Current shop orders, typed.
SELECT record_key AS order_key, updated_at, j->>'orderNumber' AS order_number, j->>'status' AS status,
       j->>'source' AS source, j->>'currency' AS currency, j->>'promoCode' AS promo_code,
       j->>'memberKey' AS member_key, j->>'customerHash' AS customer_hash, j->>'billingCity' AS billing_city,
       j->>'billingState' AS billing_state, j->>'billingZip' AS billing_zip,
       j->>'wordpressOrderId' AS legacy_order_id, lower(j->>'checkoutSessionKey') AS checkout_session_key,
       try_cast(j->>'createdAt' AS TIMESTAMPTZ) AS created_at, try_cast(j->>'paidAt' AS TIMESTAMPTZ) AS paid_at,
       try_cast(j->>'subtotalCents' AS BIGINT) / 100 AS subtotal,
       try_cast(j->>'discountCents' AS BIGINT) / 100 AS discount,
       try_cast(j->>'serviceFeeCents' AS BIGINT) / 100 AS service_fee,
       try_cast(j->>'giftCardAmountCents' AS BIGINT) / 100 AS gift_card_applied,
       try_cast(j->>'totalCents' AS BIGINT) / 100 AS total
FROM shop_objects
WHERE entity = 'orders'
