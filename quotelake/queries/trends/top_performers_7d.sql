WITH means AS (
    SELECT symbol, name, avg(change_percent_24hr * 10000) / 10000 AS avg_change_7d, count(*)
        AS data_points
    FROM $week_snapshots
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY avg_change_7d DESC NULLS FIRST, symbol, name NULLS LAST))::INTEGER
        AS position,
    *
FROM means
WHERE data_points >= 3
QUALIFY position <= 20
