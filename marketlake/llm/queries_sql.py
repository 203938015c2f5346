"""Brute-force DuckDB reference queries that define the expected results of this package's queries."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

# Computes connected components over the vertices `items (id)` and edges `links (id, other)`.
_COMPONENTS_SQL = """
    reached (id, other) AS (
        SELECT id, id FROM items
        UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
    ), classes AS (
        SELECT id, min(other) AS component_id,
               (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
        FROM reached GROUP BY id
    )
"""

LINE_DEDUP = rf"""
    WITH lines AS (
        SELECT doc_id, position, line,
               translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_TO_LOWER})
                   AS key
        FROM (
            SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position
            FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
        )
    ), judged AS (
        SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same_key >= 3
                  AND doc_id < max(doc_id) OVER same_key AS is_dropped
        FROM lines WINDOW same_key AS (PARTITION BY key)
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
           sha256(coalesce(
               string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), ''
           )) AS kept_sha256
    FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE words AS (
        SELECT doc_id AS id,
               regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), {_WORD_PATTERN}) AS words
        FROM documents
    ), items AS (
        SELECT id, list_distinct(list_transform(
                   range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
                   lambda first: array_to_string(words[first : first + 4], ' ')
               )) AS shingles
        FROM words
    ), postings AS (
        SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items
    ), links AS (
        SELECT a.id, b.id AS other
        FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.id <> b.id
        GROUP BY a.id, b.id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), {_COMPONENTS_SQL}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, n_links
    FROM items JOIN classes USING (id)
"""

EMBEDDING_DEDUP = f"""
    WITH RECURSIVE items AS (
        SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    ), sound AS MATERIALIZED (
        FROM items
        WHERE len(list_filter(vector, lambda value: isfinite(value))) = len(vector)
          AND len(list_filter(vector, lambda value: value <> 0)) > 0
    ), links AS (
        SELECT a.id, b.id AS other FROM sound a JOIN sound b ON a.id <> b.id
        WHERE CASE WHEN len(a.vector) = len(b.vector)
                   THEN list_cosine_similarity(a.vector, b.vector) END >= 0.95
    ), {_COMPONENTS_SQL}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND page_id > first_page, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', first_page, NULL) AS refers_to
    FROM payloads
"""
