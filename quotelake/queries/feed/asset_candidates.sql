SELECT *, false AS is_quote FROM assets
UNION ALL BY NAME
SELECT * EXCLUDE (observed_at), observed_at AS created_at, true AS is_quote FROM $normalize_ticks
