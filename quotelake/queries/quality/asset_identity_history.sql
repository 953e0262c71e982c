WITH flagged AS (
    SELECT *, (symbol, name) IS DISTINCT FROM lag((symbol, name)) OVER asset AS changed
    FROM (SELECT DISTINCT * FROM ticks)
    WINDOW asset AS (PARTITION BY id ORDER BY observed_at, seq)
), versioned AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY id ORDER BY observed_at, seq))::INTEGER
        AS version
    FROM flagged
)
SELECT
    id, version, symbol, name,
    min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS tick_count
FROM versioned
GROUP BY id, version, symbol, name
