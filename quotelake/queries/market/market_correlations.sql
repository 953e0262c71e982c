WITH pairs (correlation_type, description) AS (
    VALUES
        ('price_volume', 'Mean price against mean volume'),
        ('marketcap_change', 'Total market cap against mean change')
), points AS (
    SELECT
        basis,
        correlation_type,
        description,
        CASE correlation_type WHEN 'price_volume' THEN avg_price ELSE total_market_cap END AS x,
        CASE correlation_type WHEN 'price_volume' THEN avg_volume ELSE avg_change END AS y
    FROM (SELECT *, unnest(['assets', 'ticks']) AS basis FROM pairs)
    LEFT JOIN $daily_market_series USING (basis)
), fitted AS (
    SELECT basis, correlation_type, description, nullif(corr(x, y), 'NaN') AS r
    FROM points
    GROUP BY ALL
)
SELECT
    * EXCLUDE (r),
    r::DECIMAL(5, 4) AS correlation_value,
    CASE WHEN abs(r) > 0.7 THEN 'strong' WHEN abs(r) > 0.3 THEN 'moderate' ELSE 'weak' END
        AS significance
FROM fitted
