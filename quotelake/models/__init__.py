"""Statistical models fitted on Spark from the quote and price history."""
