SELECT * FROM $large_cap_movers
UNION ALL BY NAME
SELECT 'sentiment' AS section, 1 AS position, * FROM $movers_sentiment
