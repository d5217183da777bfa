"""DuckDB SQL reference implementations of the purchase queries, used in tests to verify the Spark results."""

CATALOGUE = """
SELECT item, fine_class,
       CASE WHEN contains(item, '购买服装') THEN fine_class ELSE item END AS matrix_item,
       contains(fine_class, '培養') AS excluded, class_count
FROM (SELECT item, arg_max(fine_class, line_no) AS fine_class, count(DISTINCT fine_class) AS class_count
      FROM item_catalogue WHERE item <> '' AND fine_class <> '' GROUP BY item)
"""

PURCHASE_ENTRIES = """
SELECT *, CASE WHEN NOT contains(entry, '*') THEN 1
               WHEN regexp_full_match(split_part(entry, '*', 2), ' *[+-]?[0-9]{1,9} *')
               THEN trim(split_part(entry, '*', 2))::BIGINT END AS cnt
FROM (SELECT account_id, event_time, part_date, reason,
             unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no
      FROM (SELECT *, string_split(coalesce(item_gain, ''), chr(9)) AS entries FROM game_events
            WHERE part_event = 'diamond_consume' AND diamond_consume_amount = 0
              AND part_date >= DATE '2020-08-01'))
"""

PARSED_PURCHASES = f"""
SELECT account_id, event_time, part_date, entry_no,
       reason || coalesce('_' || nullif(split_part(entry, '*', 1), ''), '') AS item, cnt
FROM ({PURCHASE_ENTRIES}) WHERE account_id IS NOT NULL AND reason IS NOT NULL AND cnt IS NOT NULL
"""

REJECTED_PURCHASES = f"""
SELECT account_id, event_time, reason, entry_no, entry,
       CASE WHEN account_id IS NULL THEN 'null_account' WHEN reason IS NULL THEN 'null_reason'
            ELSE 'bad_count' END AS cause
FROM ({PURCHASE_ENTRIES}) WHERE account_id IS NULL OR reason IS NULL OR cnt IS NULL
"""

LISTED_PURCHASES = f"""
SELECT account_id, matrix_item AS item, cnt, part_date
FROM ({PARSED_PURCHASES}) JOIN ({CATALOGUE}) USING (item)
"""

DATED_MATRIX = f"""
SELECT account_id, item, sum(cnt)::BIGINT AS cnt, max(part_date) AS last_part_date
FROM ({LISTED_PURCHASES}) GROUP BY account_id, item HAVING sum(cnt) > 0
"""

MATRIX = f"SELECT account_id, item, cnt FROM ({DATED_MATRIX})"

_SCALED = """
SELECT account_id, item, cnt, CASE WHEN hi = lo THEN 0 ELSE (cnt - lo) / (hi - lo) END::DOUBLE AS rating
FROM matrix JOIN (
    SELECT item, max(cnt) AS hi,
           CASE WHEN count(*) = (SELECT count(DISTINCT account_id) FROM matrix) THEN min(cnt) ELSE 0 END AS lo
    FROM matrix GROUP BY item) USING (item)
"""

RATED_MATRIX = f"WITH matrix AS ({MATRIX}) {_SCALED}"

RATINGS = f"SELECT account_id, item, rating FROM ({RATED_MATRIX}) WHERE rating > 0"

RATINGS_WITHOUT_EXCLUDED = f"""
WITH matrix AS (
    SELECT account_id, matrix_item AS item, sum(cnt)::BIGINT AS cnt
    FROM ({PARSED_PURCHASES}) JOIN ({CATALOGUE}) USING (item)
    WHERE NOT excluded GROUP BY account_id, matrix_item HAVING sum(cnt) > 0)
SELECT * FROM ({_SCALED}) WHERE rating > 0
"""

REQUESTED_MATRIX = f"""
SELECT account_id, item, coalesce(fine_class, item) AS fine_class, cnt
FROM ({MATRIX}) LEFT JOIN ({CATALOGUE}) USING (item)
WHERE account_id IN (SELECT account_id FROM score_requests)
"""

ITEM_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY entries DESC, item) AS rank_no
FROM (SELECT item, fine_class, count(cnt) AS entries, coalesce(sum(cnt), 0)::BIGINT AS units,
             count(DISTINCT account_id) AS buyers, max(part_date) AS last_part_date
      FROM ({PARSED_PURCHASES}) FULL JOIN ({CATALOGUE}) USING (item) GROUP BY ALL)
"""

SIMILAR_ITEMS = f"""
WITH cells AS (SELECT account_id, item, count(*) OVER (PARTITION BY item) AS buyers FROM ({MATRIX})),
pairs AS (
    SELECT a.item, b.item AS other_item, count(*) AS shared,
           count(*) / (a.buyers + b.buyers - count(*)) AS similarity
    FROM cells a JOIN cells b ON a.account_id = b.account_id AND a.item <> b.item
    GROUP BY a.item, b.item, a.buyers, b.buyers)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY similarity DESC, other_item)::INT AS rank_no,
       other_item, shared, similarity
FROM pairs QUALIFY rank_no <= 10
"""

LISTED_SHARE = f"""
SELECT date_trunc('week', part_date)::DATE AS week, count(*) AS entries, count(fine_class) AS listed_entries,
       count(DISTINCT account_id) AS buyers,
       count(DISTINCT account_id) FILTER (fine_class IS NOT NULL) AS listed_buyers,
       listed_entries / entries AS listed_share
FROM ({PARSED_PURCHASES}) LEFT JOIN ({CATALOGUE}) USING (item) GROUP BY 1
"""

PROPOSED_CLASSES = f"""
WITH cells AS (
    SELECT account_id, item, fine_class, count(*) OVER (PARTITION BY item) AS buyers
    FROM (SELECT account_id, item FROM ({PARSED_PURCHASES}) GROUP BY ALL HAVING sum(cnt) > 0)
    LEFT JOIN ({CATALOGUE}) USING (item)),
pairs AS (
    SELECT a.item, b.item AS like_item, count(*) / (a.buyers + b.buyers - count(*)) AS similarity,
           b.fine_class AS proposed_class
    FROM cells a JOIN cells b USING (account_id) WHERE a.fine_class IS NULL AND b.fine_class IS NOT NULL
    GROUP BY a.item, b.item, a.buyers, b.buyers, b.fine_class)
SELECT * FROM (SELECT DISTINCT item, buyers FROM cells WHERE fine_class IS NULL) LEFT JOIN pairs USING (item)
QUALIFY row_number() OVER (PARTITION BY item ORDER BY similarity DESC, like_item) = 1
"""
