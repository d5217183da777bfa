"""DuckDB SQL reference implementations of the scoring and offer queries, used in tests to verify the Spark results."""

from giftloom.queries.audience_sql import (
    CANDIDATES,
    LOGINS,
    PAYERS,
    RECENT_LOGINS,
    REFRESHED_LEDGER,
    REGISTRATIONS,
)
from giftloom.queries.files_sql import GIFT_MAP
from giftloom.queries.purchases_sql import CATALOGUE, MATRIX

NEWEST_VERSION = "SELECT max(model_version) FROM item_factors"

PAIR_SCORES = """
SELECT model_version, account_id, item, list_dot_product(p.features, i.features) + p.bias + i.bias AS score
FROM player_factors p JOIN item_factors i USING (model_version)
"""

SHORTLISTS_BY_VERSION = f"""
WITH matrix AS ({MATRIX})
SELECT model_version, account_id,
       row_number() OVER (PARTITION BY model_version, account_id ORDER BY score DESC, item)::INT AS rank_no,
       item, score
FROM ({PAIR_SCORES}) SEMI JOIN matrix USING (account_id) ANTI JOIN matrix m USING (account_id, item)
QUALIFY rank_no <= 50
"""

PICKS_BY_VERSION = f"""
SELECT model_version, account_id,
       row_number() OVER (PARTITION BY model_version, account_id ORDER BY rank_no)::INT AS slot,
       item, coalesce(c.fine_class, item) AS fine_class, rank_no, score
FROM ({SHORTLISTS_BY_VERSION}) LEFT JOIN ({CATALOGUE}) c USING (item)
WHERE NOT contains(coalesce(c.fine_class, item), '培養') QUALIFY slot <= 3
"""

SHORTLISTS = f"""
SELECT * EXCLUDE model_version FROM ({SHORTLISTS_BY_VERSION}) WHERE model_version = ({NEWEST_VERSION})
"""

PICKS = f"SELECT * EXCLUDE model_version FROM ({PICKS_BY_VERSION}) WHERE model_version = ({NEWEST_VERSION})"

MEAN_SCORES = f"""
SELECT account_id, sum(greatest(score, 0) ORDER BY slot) / 3 AS mean_score,
       mean_score::VARCHAR::DECIMAL(34, 20) * 100 AS cents,
       (floor(cents) + (cents % 1 > 0.5 OR cents % 2 = 1.5)::INT)::BIGINT / 100 AS avg_scores
FROM ({PICKS}) GROUP BY account_id
"""

_TIERED_BATCHES = """
SELECT run_date, account_id, mean_score, avg_scores,
       CASE WHEN mean_score <= means[(len(means) - 1) // 3 + 1] THEN 'low'
            WHEN mean_score <= means[2 * (len(means) - 1) // 3 + 1] THEN 'medium'
            ELSE 'high' END AS pred_proba
FROM batches JOIN (SELECT run_date, list_sort(list(mean_score)) AS means FROM batches GROUP BY run_date)
    USING (run_date)
"""

SCORE_TIERS = f"""
WITH batches AS (
    SELECT DATE '2020-11-01' AS run_date, * FROM ({MEAN_SCORES}) SEMI JOIN score_requests USING (account_id))
SELECT * EXCLUDE run_date FROM ({_TIERED_BATCHES})
"""

GIFT_LABELS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (same_class ORDER BY slot) AS number, fine_class || number AS label,
           number = count(*) OVER same_class AS is_last, min(slot) OVER same_class AS first_slot
    FROM ({PICKS}) WINDOW same_class AS (PARTITION BY account_id, fine_class))
SELECT account_id, list(fine_class ORDER BY slot) AS classes,
       list(label ORDER BY is_last, first_slot, number) AS labels,
       list(coalesce(gifts_id, 'empty') ORDER BY is_last, first_slot, number) AS gifts_id
FROM numbered LEFT JOIN ({GIFT_MAP}) USING (label) GROUP BY account_id
"""

REQUIRED_LABELS = f"""
WITH used AS (SELECT account_id, unnest(labels) AS label FROM ({GIFT_LABELS})),
needed AS (
    SELECT fine_class || unnest([1, 2, 3]) AS label FROM ({CATALOGUE}) WHERE NOT excluded
    UNION SELECT label FROM used)
SELECT label, gifts_id, gifts_id IS NULL AS missing, count(DISTINCT account_id) AS accounts
FROM needed LEFT JOIN ({GIFT_MAP}) USING (label) LEFT JOIN used USING (label) GROUP BY label, gifts_id
"""

POPULAR_FALLBACK = f"""
WITH matrix AS ({MATRIX}),
items AS (
    SELECT item, coalesce(c.fine_class, item) AS fine_class, count(*) AS buyers
    FROM matrix LEFT JOIN ({CATALOGUE}) c USING (item) GROUP BY ALL),
unserved AS (
    SELECT DISTINCT account_id FROM score_requests ANTI JOIN ({PICKS}) USING (account_id)
    WHERE account_id IS NOT NULL)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY buyers DESC, item)::INT AS slot,
       item, fine_class, buyers
FROM unserved JOIN items ON NOT contains(fine_class, '培養') ANTI JOIN matrix USING (account_id, item)
QUALIFY slot <= 3
"""

ELIGIBILITY_OUTCOMES = f"""
SELECT account_id, CASE
    WHEN register_date IS NULL THEN 'unregistered'
    WHEN login_date - register_date < 7 THEN 'too_new'
    WHEN account_id IN (SELECT account_id FROM ({REFRESHED_LEDGER})) THEN 'cooling_down'
    WHEN account_id IN (SELECT account_id FROM ({PAYERS})) THEN 'payer'
    WHEN account_id NOT IN (SELECT account_id FROM ({MATRIX})) THEN 'no_history'
    WHEN account_id NOT IN (SELECT account_id FROM player_factors WHERE model_version = ({NEWEST_VERSION}))
        THEN 'no_factors'
    WHEN account_id NOT IN (SELECT account_id FROM ({PICKS})) THEN 'no_allowed_item'
    ELSE 'offered' END AS outcome
FROM ({RECENT_LOGINS}) LEFT JOIN ({REGISTRATIONS}) USING (account_id)
"""

LEDGER_AFTER_DAILY_RUN = f"""
WITH batches AS (
    SELECT DATE '2020-11-01' AS run_date, * FROM ({MEAN_SCORES}) SEMI JOIN ({CANDIDATES}) USING (account_id))
SELECT *, NULL::DOUBLE AS avg_scores, NULL::VARCHAR AS pred_proba FROM ({REFRESHED_LEDGER})
UNION ALL SELECT account_id, NULL, 'offered', avg_scores, pred_proba FROM ({_TIERED_BATCHES})
"""

DAILY_JOB_STATUSES = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM ({CANDIDATES})) AS candidates, count(*) FILTER (status = 'offered') AS offers,
           count(*) FILTER (status <> 'offered') AS refreshed
    FROM ({LEDGER_AFTER_DAILY_RUN}))
SELECT unnest([1, 2, 3]) AS call_no, unnest([candidates > 0, false, offers > 0]) AS succeeded,
       unnest([candidates, 0, offers]) AS result_rows, unnest([refreshed, refreshed, refreshed + offers]) AS ledger_rows
FROM sizes
"""

TWO_DAY_OFFERS = f"""
WITH means AS ({MEAN_SCORES}),
first_day AS (SELECT * FROM means SEMI JOIN ({CANDIDATES}) USING (account_id)),
active_next_day AS (
    SELECT account_id, min(event_time)::DATE AS login_date
    FROM ({LOGINS}) JOIN ({REGISTRATIONS}) USING (account_id)
    WHERE event_time BETWEEN TIMESTAMP '2020-11-01 10:00:00' AND TIMESTAMP '2020-11-02 10:00:00'
    GROUP BY account_id, register_date HAVING login_date - register_date >= 7),
blocked AS (
    SELECT account_id FROM first_day UNION SELECT account_id FROM ({PAYERS})
    UNION SELECT account_id FROM ({REFRESHED_LEDGER}) WHERE coalesce(claimed_date >= DATE '2020-10-26', true)),
batches AS (
    SELECT DATE '2020-11-01' AS run_date, * FROM first_day
    UNION ALL SELECT DATE '2020-11-02', * FROM means
    SEMI JOIN active_next_day USING (account_id) ANTI JOIN blocked USING (account_id))
SELECT run_date, account_id, avg_scores, pred_proba,
       CASE WHEN run_date = DATE '2020-11-01' THEN login_date END AS claimed_date
FROM ({_TIERED_BATCHES}) LEFT JOIN active_next_day USING (account_id)
"""

REPLAYED_OFFERS = f"""
WITH RECURSIVE visits AS (
    SELECT account_id, as_of, min(event_time)::DATE AS login_date
    FROM generate_series(TIMESTAMP '2020-10-19 10:00:00', TIMESTAMP '2020-11-01 10:00:00', INTERVAL 1 DAY)
        AS runs(as_of)
    JOIN ({LOGINS}) ON event_time BETWEEN as_of - INTERVAL 24 HOUR AND as_of
    JOIN ({REGISTRATIONS}) USING (account_id) SEMI JOIN ({PICKS}) USING (account_id)
    GROUP BY account_id, as_of, register_date HAVING login_date - register_date >= 7),
chances AS MATERIALIZED (
    SELECT account_id, as_of::DATE AS run_date,
           lead(login_date) OVER (PARTITION BY account_id ORDER BY as_of) AS claimed_date
    FROM visits LEFT JOIN ({PAYERS}) USING (account_id) QUALIFY coalesce(first_paid > as_of, true)),
offers AS (
    SELECT account_id, min(run_date) AS run_date, 1 AS offer_no,
           arg_min_null(claimed_date, run_date) AS claimed_date
    FROM chances GROUP BY account_id
    UNION ALL
    SELECT account_id, min(c.run_date), offer_no + 1, arg_min_null(c.claimed_date, c.run_date)
    FROM offers o JOIN chances c USING (account_id) WHERE c.run_date - o.claimed_date >= 8
    GROUP BY account_id, offer_no)
SELECT * FROM offers
"""
