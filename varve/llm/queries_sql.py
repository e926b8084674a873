"""Brute-force reference implementations, in DuckDB SQL, of the queries with an exact result."""

# Expects vertices in ``items(id)`` and edges in ``links(id, other)``, listed in both directions.
_CONNECTED_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
classes AS (
    SELECT id, min(other) AS class_id,
           (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id
)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, class_id AS component_id, id = class_id AS kept FROM classes
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE
items AS (
    SELECT doc_id AS id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT id, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM items
),
shingles AS (
    SELECT DISTINCT id, concat_ws(
        ' ', word, lead(word) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text
    ) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= total
),
held AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, n_links, class_id, id = class_id AS kept FROM classes
"""

ARCHIVED_PAGES = """
WITH captured AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i : i + 4])::INTEGER]
           FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM captured
"""
