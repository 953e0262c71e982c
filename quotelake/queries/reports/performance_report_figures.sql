WITH buckets AS $performance_buckets
SELECT * FROM buckets WHERE section <> 'stable'
UNION ALL BY NAME
SELECT section, 1 AS position, count(*) AS asset_count
FROM buckets
WHERE section = 'stable'
GROUP BY section
