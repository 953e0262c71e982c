WITH fresh AS $daily_performance
SELECT
    coalesce(
        stored.id,
        (SELECT coalesce(max(id), 0) FROM daily_performance)
            + row_number() OVER (PARTITION BY stored.id IS NULL ORDER BY fresh.report_date)
    ) AS id,
    fresh.*,
    CASE WHEN stored.id IS NULL THEN TIMESTAMP '2025-03-31 18:00:00' ELSE created_at END
        AS created_at
FROM fresh
LEFT JOIN daily_performance AS stored ON stored.report_date = fresh.report_date
UNION ALL
SELECT * FROM daily_performance WHERE report_date NOT IN (SELECT report_date FROM fresh)
