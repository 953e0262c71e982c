WITH leaders AS (
    SELECT * FROM $daily_returns
    WHERE cryptocurrency_id IN (SELECT id FROM $leading_assets WHERE place <= 50)
)
SELECT
    a.cryptocurrency_id AS id_a,
    b.cryptocurrency_id AS id_b,
    count(*) AS shared_days,
    nullif(corr(a.log_return, b.log_return), 'NaN') AS correlation,
    CASE
        WHEN abs(correlation) > 0.7 THEN 'strong'
        WHEN abs(correlation) > 0.3 THEN 'moderate'
        ELSE 'weak'
    END AS significance
FROM leaders AS a
JOIN leaders AS b ON a.trade_date = b.trade_date AND a.cryptocurrency_id < b.cryptocurrency_id
GROUP BY id_a, id_b
HAVING shared_days >= 3
