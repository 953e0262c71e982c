SELECT DISTINCT ON (report_type)
    report_type, report_date, total_cryptos, avg_price, total_market_cap
FROM reports
ORDER BY report_type, report_date DESC NULLS FIRST, id DESC
