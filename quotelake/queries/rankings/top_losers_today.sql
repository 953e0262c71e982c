SELECT * FROM $daily_leaders WHERE section = 'losers'
