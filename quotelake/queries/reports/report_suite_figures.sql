WITH entries (report, section, place, symbol) AS (
    SELECT 'asset', '', place, symbol FROM $leading_assets WHERE place <= 15
    UNION ALL SELECT 'summary', section, position, symbol FROM $summary_report_figures
    UNION ALL SELECT 'performance', section, position, symbol FROM $performance_report_figures
    UNION ALL SELECT 'analysis', section, position, symbol FROM $analysis_report_figures
    UNION ALL SELECT 'volatility', section, position, symbol FROM $volatility_report_figures
    UNION ALL SELECT 'movers', section, position, symbol FROM $movers_report_figures
)
SELECT
    report,
    (row_number() OVER (PARTITION BY report ORDER BY section, place))::INTEGER AS position,
    symbol
FROM entries
WHERE symbol IS NOT NULL
