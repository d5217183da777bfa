"""DuckDB SQL reference queries for the final output of streaming jobs, used in tests to verify the Spark results."""

from giftloom.queries.audience_sql import LOGINS, PAYERS, REGISTRATIONS

LANDED_EVENTS = """
SELECT part_date, part_event, count(account_id) AS landed, count(*) - count(account_id) AS guests,
       max(event_time) AS last_time
FROM (SELECT DISTINCT * FROM game_events) GROUP BY part_date, part_event
"""

ROLLING_ACTIVE = f"""
SELECT window_end, count(DISTINCT account_id) AS active, count(*) AS logins
FROM (SELECT *, date_trunc('hour', event_time) + to_hours(unnest(range(25))) AS window_end
      FROM (SELECT DISTINCT * FROM ({LOGINS})))
WHERE window_end >= event_time GROUP BY window_end
"""

OFFERS_AT_LOGIN = f"""
WITH RECURSIVE chances AS MATERIALIZED (
    SELECT account_id, event_time,
           lead(event_time) OVER (PARTITION BY account_id ORDER BY event_time) AS next_login
    FROM (SELECT DISTINCT * FROM ({LOGINS}))
    JOIN ({REGISTRATIONS}) USING (account_id) LEFT JOIN ({PAYERS}) USING (account_id)
    QUALIFY event_time::DATE - register_date >= 7 AND coalesce(first_paid > event_time, true)),
offers AS (
    SELECT account_id, 1 AS offer_no, min(event_time) AS offer_time, min(next_login) AS claim_time
    FROM chances GROUP BY account_id
    UNION ALL
    SELECT account_id, offer_no + 1, min(event_time), min(next_login)
    FROM offers JOIN chances USING (account_id) WHERE event_time::DATE - claim_time::DATE >= 8
    GROUP BY account_id, offer_no)
SELECT * FROM offers
"""
