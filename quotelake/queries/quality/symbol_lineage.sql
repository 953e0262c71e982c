WITH RECURSIVE carried AS (
    SELECT DISTINCT * FROM (SELECT id, symbol FROM ticks UNION ALL SELECT id, symbol FROM assets)
), neighbours AS (
    SELECT DISTINCT here.symbol, there.symbol AS other
    FROM carried AS here
    JOIN carried AS there USING (id)
), reached (symbol, member) AS (
    SELECT symbol, min(id) FROM carried GROUP BY symbol
    UNION
    SELECT other, member FROM reached JOIN neighbours USING (symbol)
), labelled AS (
    SELECT id, symbol, min(member) AS family_id FROM carried JOIN reached USING (symbol)
    GROUP BY ALL
)
SELECT DISTINCT
    id,
    family_id,
    count(DISTINCT id) OVER (PARTITION BY family_id) AS family_assets,
    count(DISTINCT symbol) OVER (PARTITION BY family_id) AS family_symbols
FROM labelled
