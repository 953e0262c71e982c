SELECT * FROM price_history
WHERE timestamp > TIMESTAMP '2025-03-30 18:00:00' AND timestamp <= TIMESTAMP '2025-03-31 18:00:00'
