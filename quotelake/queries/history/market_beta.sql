SELECT
    cryptocurrency_id,
    count(*) AS return_days,
    CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta,
    CASE WHEN min(market) < max(market) THEN regr_intercept(log_return, market) END AS alpha,
    nullif(corr(log_return, market), 'NaN') ^ 2 AS r_squared
FROM (SELECT *, avg(log_return) OVER (PARTITION BY trade_date) AS market FROM $daily_returns)
GROUP BY cryptocurrency_id
HAVING return_days >= 10
