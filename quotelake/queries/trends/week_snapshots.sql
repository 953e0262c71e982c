SELECT * FROM ranking_history
WHERE snapshot_date BETWEEN TIMESTAMP '2025-03-24' AND TIMESTAMP '2025-03-31 18:00:00'
