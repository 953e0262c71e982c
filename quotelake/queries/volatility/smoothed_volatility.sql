WITH series AS (
    SELECT
        *,
        list(log_return ^ 2) OVER (PARTITION BY cryptocurrency_id ORDER BY trade_date) AS squares
    FROM $daily_returns
)
SELECT
    * EXCLUDE (squares),
    sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square))
        AS volatility
FROM series
