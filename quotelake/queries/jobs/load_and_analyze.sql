WITH latest AS (
    SELECT created_at, coalesce(abs(change_percent_24hr), 0)::DECIMAL(10, 4) AS size
    FROM $asset_candidates
    WHERE NOT is_quote OR created_at <= TIMESTAMP '2025-03-31 18:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY created_at DESC NULLS LAST, is_quote DESC, poll_id DESC, position DESC
    ) = 1
)
SELECT
    CASE WHEN size > 10 THEN 'high' WHEN size > 3 THEN 'medium' ELSE 'low' END
        AS volatility_category,
    count(*) AS row_count,
    avg(size) AS avg_change,
    max(size) AS max_change
FROM latest
WHERE created_at BETWEEN TIMESTAMP '2025-03-31' AND TIMESTAMP '2025-03-31 18:00:00'
GROUP BY ALL
