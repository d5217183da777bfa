"""Reference DuckDB SQL for the audience and ledger queries. Tests compare the Spark results against these."""

LOGINS = "SELECT account_id, event_time FROM game_events WHERE part_event = 'login' AND account_id IS NOT NULL"

PAYERS = """
SELECT account_id, min(event_time) AS first_paid, max(event_time) AS last_paid FROM game_events
WHERE part_event = 'order_finish' AND part_date >= DATE '2020-08-01' AND account_id IS NOT NULL
GROUP BY account_id
"""

REGISTRATIONS = "SELECT account_id, min(register_time)::DATE AS register_date FROM players GROUP BY account_id"

RECENT_LOGINS = f"""
SELECT account_id, min(event_time)::DATE AS login_date FROM ({LOGINS})
WHERE event_time BETWEEN TIMESTAMP '2020-10-31 10:00:00' AND TIMESTAMP '2020-11-01 10:00:00'
GROUP BY account_id
"""

ACTIVE_PLAYERS = f"""
SELECT account_id, login_date, (login_date - register_date)::INT AS tenure_days
FROM ({RECENT_LOGINS}) JOIN ({REGISTRATIONS}) USING (account_id) WHERE login_date - register_date >= 7
"""

REFRESHED_LEDGER = f"""
SELECT account_id, coalesce(l.claimed_date, login_date) AS claimed_date,
       CASE WHEN l.claimed_date IS NOT NULL THEN 'cooling' WHEN login_date IS NOT NULL THEN 'stamped'
            ELSE 'waiting' END AS status
FROM cooldown_ledger l LEFT JOIN ({ACTIVE_PLAYERS}) USING (account_id)
WHERE l.claimed_date IS NULL OR l.claimed_date >= DATE '2020-10-25'
"""

CANDIDATES = f"""
SELECT account_id, login_date FROM ({ACTIVE_PLAYERS})
ANTI JOIN ({PAYERS}) USING (account_id) ANTI JOIN ({REFRESHED_LEDGER}) USING (account_id)
"""

DAILY_AUDIENCE = f"""
SELECT event_time::DATE AS login_date, count(*) AS logins, count(DISTINCT account_id) AS active,
       count(DISTINCT account_id) FILTER (old_enough) AS tenured,
       count(DISTINCT account_id) FILTER (old_enough AND has_paid IS NOT TRUE) AS unpaid
FROM (SELECT *, event_time::DATE - register_date >= 7 AS old_enough,
             first_paid::DATE <= event_time::DATE AS has_paid
      FROM ({LOGINS}) LEFT JOIN ({REGISTRATIONS}) USING (account_id) LEFT JOIN ({PAYERS}) USING (account_id))
GROUP BY 1
"""

UPSERTED_LEDGER = """
SELECT account_id, claimed_date, 'untouched' AS outcome
FROM cooldown_ledger ANTI JOIN score_requests USING (account_id)
UNION
SELECT account_id, NULL,
       CASE WHEN account_id IN (SELECT account_id FROM cooldown_ledger) THEN 'reset' ELSE 'inserted' END
FROM score_requests WHERE account_id IS NOT NULL
"""

RECONCILED_LEDGER = f"""
WITH offers AS (
    SELECT account_id, max(report_time) AS report_time FROM offer_log
    WHERE report_time <= TIMESTAMP '2020-10-31 10:00:00' GROUP BY account_id),
rebuilt AS (
    SELECT o.account_id, min(event_time)::DATE AS rebuilt_date
    FROM offers o LEFT JOIN ({LOGINS}) l ON l.account_id = o.account_id
        AND event_time > report_time AND event_time <= TIMESTAMP '2020-10-31 10:00:00'
    GROUP BY o.account_id HAVING rebuilt_date IS NULL OR rebuilt_date >= DATE '2020-10-24')
SELECT account_id, rebuilt_date, claimed_date AS stored_date,
       CASE WHEN s.account_id IS NULL THEN 'missing' WHEN r.account_id IS NULL THEN 'extra'
            WHEN rebuilt_date IS NOT DISTINCT FROM claimed_date THEN 'match' ELSE 'differs' END AS verdict
FROM rebuilt r FULL JOIN cooldown_ledger s USING (account_id)
"""

UNCLAIMED_ENTRIES = f"""
SELECT *, (DATE '2020-11-01' - last_login::DATE)::INT AS idle_days, coalesce(idle_days > 30, true) AS stale
FROM (SELECT account_id,
             (SELECT max(report_time) FROM offer_log o
              WHERE o.account_id = e.account_id AND report_time <= TIMESTAMP '2020-11-01 10:00:00')
                 AS last_offer,
             (SELECT max(event_time) FROM ({LOGINS}) l
              WHERE l.account_id = e.account_id AND event_time <= TIMESTAMP '2020-11-01 10:00:00')
                 AS last_login
      FROM cooldown_ledger e WHERE claimed_date IS NULL)
"""
