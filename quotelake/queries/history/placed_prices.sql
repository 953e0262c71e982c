SELECT *, timestamp::DATE AS trade_date
FROM price_history
WHERE cryptocurrency_id IS NOT NULL AND timestamp IS NOT NULL
