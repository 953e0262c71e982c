SELECT * FROM assets
WHERE created_at BETWEEN TIMESTAMP '2025-03-31' AND TIMESTAMP '2025-03-31 18:00:00'
