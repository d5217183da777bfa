"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

from giftloom.llm.url_filter import SOFT_TERMS, STRICT_TERMS

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

# Captures with the same key and timestamp are ordered by write position, so this assumes pages are stored in id order.
ARCHIVED_PAGES = r"""
WITH records AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest, url,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to,
        regexp_extract(lower(url), '://(?:www\.)?([^/?#]*)/?([^#]*)', ['host', 'rest']) AS parts
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    coalesce(array_to_string(list_reverse(string_split(parts.host, '.')), ',') || ')/' || parts.rest, 'about:blank')
        AS url_key,
    row_number() OVER (ORDER BY url_key, page_id) - 1 AS position,
    row_number() OVER (PARTITION BY url_key ORDER BY page_id) AS capture_no
FROM records
"""

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_replace(lower(url_decode(coalesce(url, ''))), '[^\pL\pN]+', ' ', 'g') AS spaced,
        ' ' || regexp_replace(spaced, '\pN+', ' 0 ', 'g') || ' ' AS words
    FROM pages),
rules(site, folder, ruling) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')),
hits AS (
    SELECT *,
        list_sort([term FOR term IN {list(STRICT_TERMS)} IF contains(words, ' ' || term || ' ')]) AS strict_terms,
        list_sort([term FOR term IN {list(SOFT_TERMS)} IF contains(words, ' ' || term || ' ')]) AS soft_terms,
        coalesce(list_sum([(MAP {SOFT_TERMS})[term] FOR term IN soft_terms]), 0)::DOUBLE AS soft_weight
    FROM parts)
SELECT page_id, host, path, site || folder AS rule,
    coalesce(ruling, if(len(strict_terms) > 0 OR len(soft_terms) > 1 AND soft_weight >= 1, 'block', 'allow'))
        AS verdict,
    strict_terms, soft_terms, soft_weight
FROM hits LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
"""

_COMPONENTS_SQL = """
reach(node, component_id) AS (
    SELECT node, node FROM nodes UNION SELECT other, component_id FROM reach JOIN links USING (node)),
components AS (SELECT node, min(component_id) AS component_id FROM reach GROUP BY node)
"""

NEAR_DUPLICATE_TEXTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS node, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT node, string_agg(word, ' ') OVER four AS shingle
    FROM (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts)
    WINDOW four AS (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(size - 3, 1)),
nodes AS (SELECT node, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (node) GROUP BY node),
members AS (FROM shingles JOIN nodes USING (node)),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.node, b.node, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
{_COMPONENTS_SQL}
SELECT node AS doc_id, n_shingles, component_id, node = component_id AS kept FROM nodes JOIN components USING (node)
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS node, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM usable a JOIN usable b
    ON a.node <> b.node AND list_cosine_similarity(a.vector, b.vector) >= 0.9),
{_COMPONENTS_SQL}
SELECT node AS vec_id, count(other) AS n_links, component_id, node = component_id AS kept
FROM components LEFT JOIN links USING (node) GROUP BY node, component_id
"""
