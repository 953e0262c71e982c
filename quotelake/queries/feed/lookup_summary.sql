SELECT
    asked.requested_id,
    count(*) AS lookups,
    count(*) FILTER (http_status = 404) AS "unknown",
    count(*) FILTER (coalesce(http_status, 400) >= 400) - "unknown" AS failed,
    count(*) FILTER (http_status < 400) - count(got.lookup_id) AS unreadable,
    count(got.lookup_id) FILTER (got.id IS DISTINCT FROM asked.requested_id) AS wrong_asset,
    count(*) FILTER (got.id = asked.requested_id) AS answered,
    max(got.observed_at) FILTER (got.id = asked.requested_id) AS last_answered_at
FROM (SELECT DISTINCT * FROM feed_lookups) AS asked
LEFT JOIN $feed_lookup AS got ON got.lookup_id = asked.lookup_id
GROUP BY asked.requested_id
