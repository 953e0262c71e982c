SELECT * EXCLUDE (seq, observed_at), observed_at AS created_at
FROM ticks
WHERE observed_at <= TIMESTAMP '2025-03-24 18:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, seq DESC) = 1
