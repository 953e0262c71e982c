WITH newest AS (
    SELECT * EXCLUDE (seq, observed_at), observed_at AS created_at
    FROM ticks
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, seq DESC) = 1
), applied AS (
    SELECT newest.*, CASE WHEN assets.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM newest
    LEFT JOIN assets ON assets.id = newest.id
    WHERE assets.created_at IS NULL OR assets.created_at <= newest.created_at
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM assets WHERE id NOT IN (SELECT id FROM applied)
