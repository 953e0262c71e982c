WITH kept AS (
    SELECT id, snapshot_date, symbol, name, rank_position
    FROM ranking_history
    WHERE snapshot_date IS NOT NULL AND rank_position IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY symbol, name, snapshot_date)
)
SELECT
    *,
    lag(snapshot_date) OVER asset AS previous_date,
    lag(rank_position) OVER asset AS previous_position,
    previous_position::BIGINT - rank_position AS places_gained
FROM kept
WINDOW asset AS (PARTITION BY symbol, name ORDER BY snapshot_date)
