SELECT
    poll_id,
    polls.observed_at,
    status,
    count(position) AS total,
    count(*) FILTER (bad_fields = '') AS loaded,
    count(*) FILTER (bad_fields <> '') AS errors
FROM $classified_polls AS polls
LEFT JOIN $checked_quotes AS quotes USING (poll_id)
GROUP BY ALL
