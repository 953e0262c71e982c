SELECT analysis_date, sentiment_score, positive_ratio, total_analyzed, avg_volatility
FROM market_sentiment
WHERE analysis_date BETWEEN TIMESTAMP '2025-03-30' AND TIMESTAMP '2025-03-31 18:00:00'
QUALIFY row_number() OVER (ORDER BY analysis_date DESC, id DESC) = 1
