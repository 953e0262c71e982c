WITH gaps AS (
    SELECT id, observed_at, observed_at - lag(observed_at) OVER asset > INTERVAL 6 HOUR AS breaks
    FROM (SELECT DISTINCT * FROM ticks)
    WINDOW asset AS (PARTITION BY id ORDER BY observed_at)
), spells AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY id ORDER BY observed_at) AS spell
    FROM gaps
)
SELECT id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS tick_count
FROM spells
GROUP BY id, spell
