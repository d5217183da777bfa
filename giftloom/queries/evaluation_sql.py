"""Reference DuckDB SQL for the evaluation queries. Tests compare the Spark results against these."""

from giftloom.queries.offers_sql import (
    NEWEST_VERSION,
    PAIR_SCORES,
    PICKS,
    PICKS_BY_VERSION,
    SHORTLISTS,
)
from giftloom.queries.purchases_sql import (
    CATALOGUE,
    LISTED_PURCHASES,
    MATRIX,
    RATED_MATRIX,
)

HISTORICAL_MATRIX = f"""
SELECT account_id, item FROM ({LISTED_PURCHASES})
WHERE part_date < DATE '2020-10-18' GROUP BY ALL HAVING sum(cnt) > 0
"""

TARGETS = f"""
WITH past AS ({HISTORICAL_MATRIX})
SELECT account_id, list(item) AS targets
FROM (SELECT account_id, item FROM ({LISTED_PURCHASES})
      WHERE part_date >= DATE '2020-10-18' GROUP BY ALL HAVING sum(cnt) > 0
      EXCEPT SELECT * FROM past)
WHERE item IN (SELECT item FROM past) AND account_id IN (SELECT account_id FROM past) GROUP BY account_id
"""

_PRECISION = """
count(targets) AS accounts, coalesce(sum(len(list_intersect(picks, targets))), 0)::BIGINT AS hits,
coalesce(sum(len(targets[:3])), 0)::BIGINT AS possible, hits / nullif(possible, 0) AS precision_at_3
"""

PRECISION_BY_VERSION = f"""
WITH picks AS (
    SELECT model_version, account_id, list(item ORDER BY score DESC, item)[:3] AS picks
    FROM ({PAIR_SCORES}) ANTI JOIN ({HISTORICAL_MATRIX}) USING (account_id, item) GROUP BY ALL)
SELECT model_version, {_PRECISION}
FROM (SELECT DISTINCT model_version FROM item_factors)
LEFT JOIN (player_factors JOIN ({TARGETS}) USING (account_id)) USING (model_version)
LEFT JOIN picks USING (model_version, account_id) GROUP BY model_version
"""

PRECISION_BY_TIER = f"""
WITH past AS ({HISTORICAL_MATRIX}),
shortlists AS (
    SELECT * FROM ({PAIR_SCORES}) SEMI JOIN past USING (account_id) ANTI JOIN past p USING (account_id, item)
    WHERE model_version = ({NEWEST_VERSION})
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY score DESC, item) <= 50),
reachable AS (
    SELECT account_id, list(item) AS targets
    FROM (SELECT account_id, unnest(targets) AS item FROM ({TARGETS})) LEFT JOIN ({CATALOGUE}) USING (item)
    WHERE NOT contains(coalesce(fine_class, item), '培養') GROUP BY account_id),
offers AS (
    SELECT account_id, list(item ORDER BY score DESC, item)[:3] AS picks,
           list_sum(list(greatest(score, 0) ORDER BY score DESC)[:3]) / 3 AS mean_score
    FROM shortlists LEFT JOIN ({CATALOGUE}) USING (item)
    WHERE NOT contains(coalesce(fine_class, item), '培養') GROUP BY account_id)
SELECT CASE WHEN mean_score <= means[(len(means) - 1) // 3 + 1] THEN 'low'
            WHEN mean_score <= means[2 * (len(means) - 1) // 3 + 1] THEN 'medium' ELSE 'high' END AS tier,
       {_PRECISION}
FROM (SELECT *, (SELECT list_sort(list(mean_score)) FROM offers) AS means FROM offers)
JOIN reachable USING (account_id) GROUP BY 1
"""

POPULARITY_PRECISION = f"""
WITH past AS ({HISTORICAL_MATRIX})
SELECT {_PRECISION}
FROM (SELECT account_id, targets, list(item ORDER BY buyers DESC, item)[:3] AS picks
      FROM ({TARGETS}) JOIN (SELECT item, count(*) AS buyers FROM past GROUP BY item) ON buyers > 0
      ANTI JOIN past USING (account_id, item) GROUP BY ALL)
"""

OBJECTIVE_BY_VERSION = f"""
WITH cells AS ({RATED_MATRIX}),
fits AS (
    SELECT model_version, count(*) AS pairs, sum(coalesce(rating, 0) * score
               - (1 + coalesce(rating, 0)) * (greatest(score, 0) + ln(1 + exp(-abs(score))))) AS fit
    FROM ({PAIR_SCORES}) LEFT JOIN cells USING (account_id, item)
    WHERE account_id IN (SELECT account_id FROM cells) AND item IN (SELECT item FROM cells) GROUP BY ALL),
sizes AS (
    SELECT model_version, sum(list_dot_product(features, features)) AS squares
    FROM (SELECT model_version, features FROM player_factors SEMI JOIN cells USING (account_id)
          UNION ALL SELECT model_version, features FROM item_factors SEMI JOIN cells USING (item))
    GROUP BY ALL)
SELECT model_version, coalesce(pairs, 0) AS pair_count, coalesce(fit, 0) AS likelihood,
       0.05 * coalesce(squares, 0) AS penalty, likelihood - penalty AS objective
FROM (SELECT DISTINCT model_version FROM item_factors)
LEFT JOIN fits USING (model_version) LEFT JOIN sizes USING (model_version)
"""

BEST_TRIALS = """
SELECT run_id, model_name, trial_no, factors, regularization, learning_rate, iterations, precision_at_3,
       count(*) OVER (PARTITION BY run_id) AS usable_trials,
       count(*) OVER (PARTITION BY run_id, precision_at_3) AS tied_trials
FROM (SELECT DISTINCT * FROM tuning_trials WHERE isfinite(precision_at_3))
LEFT JOIN model_versions USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY precision_at_3 DESC, trial_no) = 1
"""

COVERAGE = f"""
WITH matrix AS ({MATRIX}),
members AS (
    SELECT 'account' AS side, account_id::VARCHAR AS entity, count(*) AS cells FROM matrix GROUP BY ALL
    UNION ALL SELECT 'item', item, count(*) FROM matrix GROUP BY ALL),
modelled AS (
    SELECT model_version, 'account' AS side, account_id::VARCHAR AS entity, bias FROM player_factors
    UNION ALL SELECT model_version, 'item', item, bias FROM item_factors),
sides AS (SELECT DISTINCT model_version, unnest(['account', 'item']) AS side FROM modelled),
entities AS (
    SELECT * FROM sides LEFT JOIN members USING (side) FULL JOIN modelled USING (model_version, side, entity))
SELECT model_version, side, count(cells + bias) AS in_both, count(bias) - in_both AS model_only,
       count(cells) - in_both AS matrix_only,
       coalesce(sum(cells) FILTER (bias IS NULL), 0)::BIGINT AS uncovered_cells
FROM entities GROUP BY model_version, side
"""

PICK_CHANGES = f"""
WITH ages AS (
    SELECT model_version, rank() OVER (ORDER BY model_version DESC) AS age
    FROM item_factors GROUP BY model_version)
SELECT account_id, coalesce(list(item ORDER BY slot) FILTER (age = 2), []) AS old_items,
       coalesce(list(item ORDER BY slot) FILTER (age = 1), []) AS new_items,
       (count(*) - count(DISTINCT item))::INT AS kept,
       coalesce(old_items[1] = new_items[1], false) AS same_first
FROM ({PICKS_BY_VERSION}) JOIN ages USING (model_version) WHERE age <= 2 GROUP BY account_id
"""

ITEM_EXPOSURE = f"""
WITH matrix AS ({MATRIX}), shortlists AS ({SHORTLISTS}), picks AS ({PICKS})
SELECT item, coalesce(fine_class, item) AS fine_class,
       (SELECT count(*) FROM matrix WHERE item = i.item) AS buyers,
       (SELECT count(*) FROM shortlists WHERE item = i.item) AS shortlisted,
       (SELECT count(*) FROM picks WHERE item = i.item) AS picked,
       (SELECT count(*) FROM picks WHERE item = i.item AND slot = 1) AS picked_first,
       (SELECT avg(greatest(score, 0)) FROM picks WHERE item = i.item) AS mean_score
FROM item_factors i LEFT JOIN ({CATALOGUE}) USING (item) WHERE model_version = ({NEWEST_VERSION})
"""
