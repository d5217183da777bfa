"""Reference DuckDB SQL for the import and export queries. Tests compare the Spark results against these."""

from giftloom.queries.purchases_sql import MATRIX, RATED_MATRIX

PARTITION_TOTALS = """
SELECT part_date, part_event, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
       coalesce(sum(length(item_gain)), 0)::BIGINT AS gain_chars,
       coalesce(sum(diamond_consume_amount), 0)::BIGINT AS amount_sum, max(event_time) AS last_time
FROM game_events GROUP BY part_date, part_event
"""

PARTITION_QUALITY = """
SELECT part_date, part_event, count(*) AS row_count, count(*) - count(account_id) AS null_accounts,
       count(*) - count(DISTINCT (account_id, event_time, reason, item_gain, diamond_consume_amount))
           AS repeats,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
       greatest(max(delay), 0)::INT AS max_delay_days, max(account_rows) AS top_account_rows
FROM (SELECT *, part_date - event_time::DATE AS delay,
             count(account_id) OVER (PARTITION BY part_date, part_event, account_id) AS account_rows
      FROM game_events)
GROUP BY part_date, part_event
"""

GIFT_MAP = """
SELECT label, arg_min(gifts_id, line_no) AS gifts_id, min(line_no) AS line_no,
       count(DISTINCT gifts_id) AS id_count
FROM gift_map WHERE label <> '' AND gifts_id <> '' GROUP BY label
"""

# DuckDB accepts trailing commas, which are not valid JSON.
IMPORTED_LEDGER = r"""
WITH objects AS (
    SELECT file_id, saved_time,
           CASE WHEN NOT json_valid(body) OR regexp_matches(body, ',\s*}\s*$') THEN NULL
                WHEN json_type(body) = 'OBJECT' THEN body END AS body
    FROM ledger_files),
entries AS (
    SELECT file_id, saved_time, e.key, e.type, e.value ->> '$' AS text
    FROM objects, json_each(body) e
    QUALIFY row_number() OVER (PARTITION BY file_id, e.key ORDER BY e.id DESC) = 1)
SELECT key::BIGINT AS account_id, try_cast(text AS DATE) AS claimed_date, file_id,
       count(*) OVER (PARTITION BY key) AS file_count
FROM entries
WHERE regexp_full_match(key, '[1-9][0-9]{0,17}') AND type = 'VARCHAR' AND (
    text = '' OR regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(text AS DATE)) > 0)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY saved_time DESC, file_id DESC) = 1
"""

WIDE_MATRIX = f"""
WITH matrix AS ({MATRIX}),
accounts AS (
    SELECT account_id, map(list(item), list(cnt)) AS cells,
           (SELECT list_sort(list(DISTINCT item)) FROM matrix) AS items
    FROM matrix GROUP BY account_id)
SELECT account_id, [coalesce(cells[item], 0) FOR item IN items] AS counts FROM accounts
"""

INDEXED_RATINGS = f"""
SELECT account_id, item, row_no, column_no,
       row_number() OVER (ORDER BY row_no, column_no) - 1 AS entry_no, rating
FROM (SELECT *, dense_rank() OVER (ORDER BY account_id) - 1 AS row_no,
             dense_rank() OVER (ORDER BY item) - 1 AS column_no
      FROM ({RATED_MATRIX}))
WHERE rating > 0
"""

REPORTED_OFFERS = """
SELECT epoch(date_trunc('second', report_time))::BIGINT AS ts, 'gift_offer' AS event_name,
       'track' AS event_type, account_id::VARCHAR AS account_id, gifts_id,
       CASE WHEN isfinite(avg_scores) THEN avg_scores END AS avg_scores, pred_proba, ab_group
FROM (SELECT DISTINCT * FROM offer_log)
"""

PROMOTED_VERSIONS = """
SELECT run_id, model_name, version_no, CASE WHEN promoted THEN 'Production' ELSE stage END AS stage, promoted
FROM (SELECT *, version_no IS NOT NULL AND row_number() OVER (
                    PARTITION BY model_name ORDER BY version_no DESC NULLS LAST, run_id DESC) = 1 AS promoted
      FROM (SELECT *, CASE WHEN regexp_full_match(version_text, '[0-9]{1,9}')
                           THEN version_text::BIGINT END AS version_no
            FROM model_versions))
"""
