WITH others AS (
    SELECT id
    FROM reports
    WHERE report_type <> 'daily_analysis'
        OR report_date IS DISTINCT FROM TIMESTAMP '2025-03-31 18:00:00'
)
SELECT
    (SELECT coalesce(max(id), 0) + 1 FROM others) AS id,
    *,
    report_date AS created_at,
    (SELECT count(*) + 1 FROM others) AS reports_after
FROM $daily_report_record
