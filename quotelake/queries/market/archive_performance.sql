WITH changed AS MATERIALIZED (SELECT * FROM $closing_ticks WHERE change_percent_24hr IS NOT NULL)
SELECT
    days.trade_date AS report_date,
    count(*) FILTER (change_percent_24hr > 5) AS total_gainers,
    count(*) FILTER (change_percent_24hr < -5) AS total_losers,
    count(*) FILTER (change_percent_24hr BETWEEN -5 AND 5) AS total_stable,
    first(symbol ORDER BY change_percent_24hr DESC, id) AS biggest_gainer_symbol,
    max(change_percent_24hr) AS biggest_gainer_change,
    first(symbol ORDER BY change_percent_24hr, id) AS biggest_loser_symbol,
    min(change_percent_24hr) AS biggest_loser_change,
    (((sum(change_percent_24hr) * 10000)::HUGEINT * 10
        // count(change_percent_24hr))::DECIMAL(28, 0)
        * 0.00001)::DECIMAL(10, 4) AS market_cap_change,
    (((sum(volume_usd_24hr) * 100)::HUGEINT * 10 // count(volume_usd_24hr))::DECIMAL(28, 0)
        * 0.001)::DECIMAL(30, 2) AS avg_volume
FROM $archive_days AS days
LEFT JOIN changed ON changed.trade_date = days.trade_date
GROUP BY days.trade_date
