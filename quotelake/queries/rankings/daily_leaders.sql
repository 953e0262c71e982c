WITH today AS $todays_assets, candidates AS (
    SELECT 'market_cap' AS section, market_cap_usd AS merit, * FROM today
    UNION ALL
    SELECT 'gainers', change_percent_24hr, * FROM today WHERE change_percent_24hr > 0
    UNION ALL
    SELECT 'losers', -change_percent_24hr, * FROM today WHERE change_percent_24hr < 0
)
SELECT
    section,
    (row_number() OVER (PARTITION BY section ORDER BY merit DESC NULLS LAST, id))::INTEGER
        AS position,
    id, rank, symbol, name, price_usd, market_cap_usd, change_percent_24hr, volume_usd_24hr,
    TIMESTAMP '2025-03-31 18:00:00' AS report_time
FROM candidates
QUALIFY position <= 5
