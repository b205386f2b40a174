"""Reference SQL (DuckDB dialect) of the event-log jobs, over the raw tables."""

PURCHASE_ANCHOR_ERROR_FOLLOWUP_SQL = """
WITH e AS (
    SELECT user_id, ts, event_type, value,
        CAST(floor(date_diff('day', DATE '2024-01-01', CAST(ts AS DATE)) / 7) AS BIGINT) AS week
    FROM events
), anchors AS (
    SELECT user_id, week, MIN(ts) AS anchor_time FROM e WHERE event_type = 'purchase' AND ts IS NOT NULL GROUP BY user_id, week
), lookback AS (
    SELECT a.user_id, a.week, a.anchor_time,
        AVG(e.value) AS mean_value_4h
    FROM anchors a
    LEFT JOIN e ON e.user_id = a.user_id AND e.ts >= a.anchor_time - INTERVAL 4 HOUR AND e.ts < a.anchor_time
    GROUP BY a.user_id, a.week, a.anchor_time
), nxt AS (
    SELECT a.user_id, a.week, a.anchor_time, MIN(e.ts) AS next_error_time
    FROM anchors a
    LEFT JOIN e ON e.user_id = a.user_id AND e.event_type = 'error'
        AND e.ts > a.anchor_time AND e.ts <= a.anchor_time + INTERVAL 28 DAY
    GROUP BY a.user_id, a.week, a.anchor_time
)
SELECT a.user_id, a.week, a.anchor_time,
    CAST(CASE WHEN c.c_acctbal < 0 THEN 1 ELSE 0 END AS INTEGER) AS excluded,
    l.mean_value_4h, n.next_error_time,
    sign(date_diff('microsecond', a.anchor_time, n.next_error_time))
        * ((abs(date_diff('microsecond', a.anchor_time, n.next_error_time)) + 4320000) // 8640000) / 10000.0
        AS days_to_next_error
FROM anchors a
LEFT JOIN customer c ON c.c_custkey = a.user_id
JOIN lookback l ON l.user_id IS NOT DISTINCT FROM a.user_id AND l.week = a.week AND l.anchor_time = a.anchor_time
JOIN nxt n ON n.user_id IS NOT DISTINCT FROM a.user_id AND n.week = a.week AND n.anchor_time = a.anchor_time
"""

REFERENCE_SQL = {"purchase_anchor_error_followup": PURCHASE_ANCHOR_ERROR_FOLLOWUP_SQL}
