WITH faults AS (
    SELECT
        id,
        observed_at::DATE AS trade_date,
        count(*) OVER (PARTITION BY observed_at::DATE) AS quotes,
        unnest(string_split(bad_fields, ',')) AS field
    FROM $checked_quotes
)
SELECT
    trade_date,
    field,
    count(*) AS rejected_quotes,
    count(DISTINCT id) AS assets,
    100 * count(*) / min(quotes) AS percent_of_quotes
FROM faults
WHERE field <> ''
GROUP BY ALL
