SELECT
    date_trunc('hour', observed_at) AS hour_start,
    count(*) AS polls,
    count(*) FILTER (status = 'failed') AS failed_polls,
    count(*) FILTER (status = 'malformed') AS malformed_polls,
    count(*) FILTER (status = 'empty') AS empty_polls,
    count(*) FILTER (status = 'ok') AS ok_polls,
    coalesce(sum(json_array_length(document, '$.data')), 0)::BIGINT AS quotes,
    max(observed_at) FILTER (status = 'ok') AS last_ok_at
FROM $classified_polls
GROUP BY ALL
