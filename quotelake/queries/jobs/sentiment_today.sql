SELECT * FROM $market_sentiment
