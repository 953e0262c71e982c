WITH clocks AS (
    SELECT as_of::TIMESTAMP AS as_of, as_of::DATE AS today
    FROM unnest(['2025-03-30 18:00', '2025-03-31 00:00', '2025-03-31 18:00', '2025-04-02 00:00'])
        AS moments(as_of)
),
means AS (
    SELECT as_of, symbol, name, count(*) AS data_points,
        avg(change_percent_24hr * 10000) / 10000 AS value
    FROM clocks JOIN ranking_history ON snapshot_date BETWEEN today - 7 AND as_of
    GROUP BY ALL
)
SELECT as_of, 'current_volatility' AS view_name, volatility_category AS label,
    NULL::VARCHAR AS name, count(*) AS data_points, avg(abs_change) AS value
FROM clocks JOIN volatility_analysis ON analysis_date BETWEEN today AND as_of
GROUP BY as_of, volatility_category
UNION ALL
SELECT as_of, 'current_market_sentiment', sentiment_score, NULL, total_analyzed, positive_ratio
FROM clocks JOIN market_sentiment ON analysis_date BETWEEN today - 1 AND as_of
QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY analysis_date DESC, id DESC) = 1
UNION ALL
SELECT as_of, 'top_performers_7d', symbol, name, data_points, value
FROM means
WHERE data_points >= 3
QUALIFY row_number() OVER (
    PARTITION BY as_of ORDER BY value DESC NULLS FIRST, symbol, name NULLS LAST
) <= 20
