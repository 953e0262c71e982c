SELECT * EXCLUDE (avg_change_24h) FROM $market_stats
