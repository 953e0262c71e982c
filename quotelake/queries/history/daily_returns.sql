WITH closes AS $daily_closes
SELECT
    today.cryptocurrency_id,
    today.trade_date,
    ln(today.price_usd::DOUBLE / yesterday.price_usd::DOUBLE) AS log_return
FROM closes AS today
JOIN closes AS yesterday
    ON yesterday.cryptocurrency_id = today.cryptocurrency_id
    AND yesterday.trade_date = today.trade_date - 1
