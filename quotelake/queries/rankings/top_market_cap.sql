SELECT * FROM $daily_leaders WHERE section = 'market_cap'
