"""DuckDB reference queries that independently compute expected results for some corpus queries."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT
    query.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY query.vec_id
        ORDER BY list_inner_product(query.vector, other.vector) DESC, other.vec_id
    )::INTEGER AS rank,
    other.vec_id,
    list_inner_product(query.vector, other.vector)::BIGINT AS score
FROM vectors AS query
JOIN vectors AS other ON other.vec_id <> query.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id)
        END AS refers_to
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to
FROM payloads
"""
