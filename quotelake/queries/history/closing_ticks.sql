SELECT *, observed_at::DATE AS trade_date
FROM ticks
QUALIFY row_number() OVER (PARTITION BY id, trade_date ORDER BY observed_at DESC, seq DESC) = 1
