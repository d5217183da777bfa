"""DuckDB SQL reference implementations of the offer outcome queries, used in tests to verify the Spark results."""

from giftloom.queries.audience_sql import LOGINS, PAYERS, REGISTRATIONS
from giftloom.queries.files_sql import GIFT_MAP
from giftloom.queries.purchases_sql import CATALOGUE, PARSED_PURCHASES

CLAIMS = f"""
SELECT o.account_id, report_time, min(event_time) AS claim_time,
       (claim_time::DATE - report_time::DATE)::INT AS wait_days, claim_time::DATE + 8 AS free_date
FROM offer_log o LEFT JOIN ({LOGINS}) l ON l.account_id = o.account_id AND event_time > report_time
GROUP BY o.account_id, report_time
"""

OFFER_PAYMENTS = """
SELECT DISTINCT account_id, report_time, event_time AS paid_time, pred_proba, ab_group
FROM offer_log JOIN game_events USING (account_id)
WHERE part_event = 'order_finish' AND event_time > report_time
  AND event_time <= report_time + INTERVAL 168 HOUR
"""

CONVERTED_OFFERS = f"""
SELECT *, EXISTS (SELECT 1 FROM ({OFFER_PAYMENTS}) p
                  WHERE p.account_id = o.account_id AND p.report_time = o.report_time) AS paid
FROM (SELECT DISTINCT * FROM offer_log) o
"""

CONVERSION_BY_GIFT = f"""
SELECT gift_id, coalesce(pred_proba, 'unknown') AS tier, count(*) AS offers,
       count(*) FILTER (paid) AS converted, converted / offers AS conversion_rate
FROM (SELECT *, unnest(list_distinct(gifts_id)) AS gift_id FROM ({CONVERTED_OFFERS})) GROUP BY 1, 2
"""

EXPERIMENT_RESULT = f"""
WITH first_offers AS (
    SELECT * FROM ({CONVERTED_OFFERS})
    WHERE report_time >= TIMESTAMP '2020-10-01' AND ab_group IN ('A', 'B')
      AND pred_proba IN ('low', 'medium', 'high')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY report_time) = 1),
counts AS (
    SELECT tier,
           count(*) FILTER (ab_group = 'A') AS accounts_a,
           count(*) FILTER (ab_group = 'A' AND paid) AS converted_a,
           count(*) FILTER (ab_group = 'B') AS accounts_b,
           count(*) FILTER (ab_group = 'B' AND paid) AS converted_b, avg(paid::INT) AS p
    FROM (VALUES ('low'), ('medium'), ('high'), ('all')) AS tiers(tier)
    LEFT JOIN first_offers ON tier IN (pred_proba, 'all') GROUP BY tier)
SELECT * EXCLUDE p, converted_a / nullif(accounts_a, 0) - converted_b / nullif(accounts_b, 0) AS rate_gap,
       CASE WHEN p > 0 AND p < 1 THEN rate_gap / sqrt(p * (1 - p) * (1 / accounts_a + 1 / accounts_b)) END
           AS z_score
FROM counts
"""

RULE_VIOLATIONS = f"""
SELECT account_id, report_time, coalesce(first_paid <= report_time, false) AS was_payer,
       coalesce(report_time::DATE - register_date < 7, true) AS too_new,
       row_number() OVER in_order > 1 AND coalesce(lag(free_date) OVER in_order > report_time::DATE, true)
           AS in_cooldown
FROM ({CLAIMS}) LEFT JOIN ({PAYERS}) USING (account_id) LEFT JOIN ({REGISTRATIONS}) USING (account_id)
WINDOW in_order AS (PARTITION BY account_id ORDER BY report_time)
QUALIFY was_payer OR too_new OR in_cooldown
"""

FUNNEL = f"""
SELECT report_time::DATE AS report_date, count(*) AS offers, count(claim_time) AS claimed,
       avg(wait_days) AS mean_wait_days, count(*) FILTER (paid) AS converted
FROM ({CLAIMS}) JOIN ({CONVERTED_OFFERS}) USING (account_id, report_time) GROUP BY 1
"""

FIRST_PAYMENTS = f"""
SELECT date_trunc('week', register_date)::DATE AS register_week, count(*) AS players, count(first_paid) AS payers,
       count(*) FILTER (prompted) AS paid_after_offer, avg(first_paid::DATE - register_date) AS mean_days_to_pay
FROM ({REGISTRATIONS})
LEFT JOIN (SELECT *, EXISTS (SELECT 1 FROM offer_log o WHERE o.account_id = p.account_id
                             AND first_paid > report_time AND first_paid <= report_time + INTERVAL 168 HOUR) AS prompted
           FROM ({PAYERS}) p) USING (account_id)
WHERE register_date IS NOT NULL GROUP BY 1
"""

CLASS_UPTAKE = f"""
WITH covered AS (
    SELECT DISTINCT account_id, report_time, fine_class
    FROM (SELECT account_id, report_time, unnest(gifts_id) AS gifts_id FROM offer_log)
    JOIN ({GIFT_MAP}) USING (gifts_id)
    JOIN (SELECT DISTINCT fine_class FROM ({CATALOGUE})) ON label[:-2] = fine_class AND label[-1] IN ('1', '2', '3')),
firsts AS (
    SELECT account_id, matrix_item, fine_class, min(event_time) AS time
    FROM ({PARSED_PURCHASES}) JOIN ({CATALOGUE}) USING (item) WHERE cnt > 0 GROUP BY ALL)
SELECT fine_class, count(*) AS offers, count(*) FILTER (followed) AS taken_up, taken_up / offers AS uptake_rate
FROM (SELECT fine_class, EXISTS (
          SELECT 1 FROM firsts f WHERE f.account_id = c.account_id AND f.fine_class = c.fine_class
             AND time > report_time AND time <= report_time + INTERVAL 168 HOUR) AS followed
      FROM covered c)
GROUP BY fine_class
"""
