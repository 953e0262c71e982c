SELECT DISTINCT
    poll_id,
    observed_at,
    CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS document,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_array_length(document, '$.data') > 0 THEN 'ok'
        ELSE 'empty'
    END AS status
FROM feed_responses
