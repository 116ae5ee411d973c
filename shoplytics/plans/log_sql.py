"""Reference SQL (DuckDB dialect) for the log jobs, over views named after the
raw tables.  Tests compare each job with the statement named for it."""

# Logs once per offset, parsed: object test, device test, route, receive time.
_LOG_ENV = """
logs AS (SELECT DISTINCT log_offset, body, received_at FROM app_logs),
env AS (
  SELECT log_offset, body, received_at,
         coalesce(json_valid(body), false)
           AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN contains(body, 'event') THEN 'event' ELSE 'startup' END AS topic,
         epoch_us(received_at) // 1000 AS ts
  FROM logs),
obj AS (
  SELECT *, coalesce(json_type(body, '$.mid') = 'VARCHAR' AND json_extract_string(body, '$.mid') <> '', false) AS has_device
  FROM env WHERE is_object)
"""

_STARTUPS = _LOG_ENV + """,
startups AS (
  SELECT log_offset,
         json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
         json_extract_string(body, '$.appId') AS app_id, json_extract_string(body, '$.area') AS area,
         json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.channel') AS channel,
         json_extract_string(body, '$.logType') AS log_type, json_extract_string(body, '$.version') AS version,
         ts, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(ts * 1000), '%H') AS log_hour
  FROM obj WHERE has_device AND topic = 'startup')
"""

_EVENTS = _LOG_ENV + """,
events AS (
  SELECT log_offset,
         json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
         json_extract_string(body, '$.appId') AS app_id, json_extract_string(body, '$.area') AS area,
         json_extract_string(body, '$.os') AS os, json_extract_string(body, '$.logType') AS log_type,
         json_extract_string(body, '$.eventId') AS event_id, json_extract_string(body, '$.pageId') AS page_id,
         json_extract_string(body, '$.nextPageId') AS next_page_id, json_extract_string(body, '$.itemId') AS item_id,
         ts, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(ts * 1000), '%H') AS log_hour
  FROM obj WHERE has_device AND topic = 'event')
"""

_DAU = _STARTUPS + """,
dau AS (
  SELECT mid, uid, app_id, area, os, channel, log_type, version, ts, log_date, log_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS FIRST,
             app_id NULLS FIRST, area NULLS FIRST, os NULLS FIRST, channel NULLS FIRST,
             log_type NULLS FIRST, version NULLS FIRST) AS rn
    FROM startups) WHERE rn = 1)
"""

ROUTE_LOGS_SQL = "WITH " + _LOG_ENV + "SELECT log_offset, topic FROM env WHERE is_object"

LOG_REJECTS_SQL = "WITH " + _LOG_ENV + """,
reasons AS (
  SELECT e.log_offset, e.body,
         CASE WHEN NOT e.is_object THEN 'unparseable'
              WHEN NOT coalesce(json_type(e.body, '$.mid') = 'VARCHAR' AND json_extract_string(e.body, '$.mid') <> '', false)
              THEN 'no_device' END AS reason
  FROM env e)
SELECT log_offset, body, reason FROM reasons WHERE reason IS NOT NULL
"""

PARSE_STARTUP_LOGS_SQL = "WITH " + _STARTUPS + "SELECT * FROM startups"

PARSE_EVENT_LOGS_SQL = "WITH " + _EVENTS + "SELECT * FROM events"

FIRST_STARTUP_SQL = "WITH " + _DAU + "SELECT * FROM dau"

UNSEEN_DEVICES_SQL = "WITH " + _STARTUPS + """,
seen AS (SELECT DISTINCT log_date, mid FROM startups
         WHERE ts < epoch_ms(TIMESTAMP '2024-03-07 12:00:00'))
SELECT s.* FROM startups s
WHERE s.ts >= epoch_ms(TIMESTAMP '2024-03-07 12:00:00')
  AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.log_date = s.log_date AND seen.mid = s.mid)
"""

DAU_TABLE_SCAN_SQL = "WITH " + _DAU + "SELECT * FROM dau WHERE log_date = '2024-03-06'"

DAU_TOTAL_SQL = "WITH " + _DAU + "SELECT count(*) AS dau FROM dau WHERE log_date = '2024-03-06'"

DAU_BY_HOUR_SQL = "WITH " + _DAU + """
SELECT log_hour, count(*) AS dau FROM dau WHERE log_date = '2024-03-06' GROUP BY log_hour
"""

DAU_TODAY_VS_YESTERDAY_SQL = "WITH " + _DAU + """
SELECT log_hour, count(*) FILTER (WHERE log_date = '2024-03-06') AS today,
       count(*) FILTER (WHERE log_date = '2024-03-05') AS yesterday
FROM dau WHERE log_date IN ('2024-03-06', '2024-03-05') GROUP BY log_hour
"""

DAU_HOURLY_DENSE_SQL = "WITH " + _DAU + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h))
SELECT h.log_hour,
       count(d.mid) FILTER (WHERE d.log_date = '2024-03-06') AS today,
       count(d.mid) FILTER (WHERE d.log_date = '2024-03-05') AS yesterday
FROM hours h LEFT JOIN dau d ON d.log_hour = h.log_hour GROUP BY h.log_hour
"""

NEW_DEVICES_SQL = "WITH " + _STARTUPS + """
SELECT log_date, count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS log_date FROM startups GROUP BY mid) GROUP BY log_date
"""

REALTIME_TOTALS_SQL = "WITH " + _DAU + """,
firsts AS (SELECT mid, min(log_date) AS log_date FROM startups GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau WHERE log_date = '2024-03-06') AS VARCHAR) AS value
UNION ALL
SELECT 'new_mid', '新增设备',
       CAST((SELECT count(*) FROM firsts WHERE log_date = '2024-03-06') AS VARCHAR)
"""

DAU_BREAKDOWN_SQL = "WITH " + _DAU + """
SELECT log_date, area, os, channel, version, count(*) AS devices FROM dau GROUP BY ALL
"""

# Windows of 5 minutes sliding by 6 seconds: an event at ts lies in the 50
# windows ending at (ts // 6000 + k) * 6000 for k = 1..50.
_WINDOWS = _EVENTS + """,
win AS (SELECT e.*, (e.ts // 6000 + k) * 6000 AS window_end FROM events e, range(1, 51) r(k))
"""

SLIDING_EVENT_WINDOW_SQL = "WITH " + _WINDOWS + """
SELECT mid, window_end, count(*) AS events FROM win GROUP BY mid, window_end
"""

_ACTIVITY = _WINDOWS + """,
activity AS (
  SELECT mid, window_end,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE event_id = 'coupon' AND uid IS NOT NULL))), []) AS uids,
         coalesce(list_sort(list_distinct(list(item_id) FILTER (WHERE event_id = 'coupon' AND item_id IS NOT NULL))), []) AS item_ids,
         coalesce(list(event_id ORDER BY ts, log_offset) FILTER (WHERE event_id IS NOT NULL), []) AS events,
         coalesce(bool_or(event_id = 'clickItem'), false) AS clicked
  FROM win GROUP BY mid, window_end)
"""

DEVICE_WINDOW_ACTIVITY_SQL = "WITH " + _ACTIVITY + "SELECT * FROM activity"

_RULE = _ACTIVITY + """,
rule AS (SELECT mid, window_end, uids, item_ids, events FROM activity
         WHERE len(uids) >= 3 AND NOT clicked)
"""

COUPON_ALERT_RULE_SQL = "WITH " + _RULE + "SELECT * FROM rule"

_THROTTLE = _RULE + """,
throttled AS (
  SELECT alert_id, mid, uids, item_ids, events, window_end AS ts FROM (
    SELECT *, mid || ':' || CAST(window_end // 60000 AS VARCHAR) AS alert_id,
           row_number() OVER (PARTITION BY mid, window_end // 60000 ORDER BY window_end DESC) AS rn
    FROM rule) WHERE rn = 1)
"""

ALERT_THROTTLE_SQL = "WITH " + _THROTTLE + "SELECT * FROM throttled"

ALERTED_ACCOUNTS_SQL = "WITH " + _THROTTLE + """
SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices, min(ts) AS first_ts
FROM (SELECT unnest(uids) AS uid, mid, ts FROM throttled) GROUP BY uid
"""

TOP_COUPON_ITEMS_SQL = "WITH " + _EVENTS + """,
counts AS (SELECT log_date, item_id, count(DISTINCT uid) AS accounts FROM events
           WHERE event_id = 'coupon' AND item_id IS NOT NULL AND uid IS NOT NULL GROUP BY ALL)
SELECT log_date, rank, item_id, accounts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY accounts DESC, item_id) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10
"""

# Exact counts the estimating jobs are checked against.
EXACT_DAU_BY_DAY_SQL = "WITH " + _STARTUPS + """
SELECT log_date, count(DISTINCT mid) AS devices FROM startups GROUP BY log_date
"""

EXACT_DEVICE_ACCOUNTS_SQL = "WITH " + _EVENTS + """
SELECT log_date, mid, count(DISTINCT uid) AS accounts FROM events
WHERE event_id = 'coupon' AND uid IS NOT NULL GROUP BY ALL
"""

# Connected components by repeated min-label propagation until nothing changes
# (a brute-force fixed point, bounded by the graph's diameter).
DEVICE_ACCOUNT_CLUSTERS_SQL = "WITH RECURSIVE " + _LOG_ENV + """,
rows AS (
  SELECT json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid
  FROM obj WHERE has_device),
edges AS (SELECT DISTINCT '0' || mid AS a, '1' || uid AS b FROM rows WHERE uid IS NOT NULL AND uid <> ''),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
walk(v, r) AS (
  SELECT a, a FROM und
  UNION
  SELECT u.b, w.r FROM walk w JOIN und u ON u.a = w.v),
comp AS (SELECT v, min(r) AS label FROM walk GROUP BY v),
sizes AS (SELECT label, count(*) FILTER (WHERE v LIKE '0%') AS devices,
                 count(*) FILTER (WHERE v LIKE '1%') AS accounts FROM comp GROUP BY label)
SELECT substring(c.v, 2) AS mid, substring(c.label, 2) AS cluster, s.devices, s.accounts
FROM comp c JOIN sizes s USING (label) WHERE c.v LIKE '0%'
"""

DEVICE_RETENTION_SQL = "WITH " + _STARTUPS + """,
active AS (SELECT DISTINCT mid, log_date FROM startups),
firsts AS (SELECT mid, min(log_date) AS first_date FROM active GROUP BY mid),
cohorts AS (SELECT first_date, count(*) AS new_devices FROM firsts GROUP BY first_date),
returns AS (
  SELECT f.first_date, CAST(a.log_date AS DATE) - CAST(f.first_date AS DATE) AS day, count(*) AS returning
  FROM active a JOIN firsts f USING (mid) GROUP BY 1, 2)
SELECT c.first_date, CAST(d.day AS INTEGER) AS day, c.new_devices,
       coalesce(r.returning, 0) AS returning, coalesce(r.returning, 0) / c.new_devices AS rate
FROM cohorts c CROSS JOIN range(1, 8) d(day)
LEFT JOIN returns r ON r.first_date = c.first_date AND r.day = d.day
WHERE CAST(c.first_date AS DATE) + CAST(d.day AS INTEGER) <= (SELECT max(CAST(log_date AS DATE)) FROM active)
"""

DEVICE_VISITS_SQL = "WITH " + _STARTUPS + _EVENTS.removeprefix(_LOG_ENV) + """,
rows AS (SELECT log_offset, mid, ts, uid, log_type, NULL AS event_id FROM startups
         UNION ALL SELECT log_offset, mid, ts, uid, log_type, event_id FROM events),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, log_offset) > 1800000, true) AS begins FROM rows),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY mid ORDER BY ts, log_offset) AS visit FROM marked)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS logs, count(DISTINCT uid) AS accounts,
       count(*) FILTER (log_type = 'startup') AS startups, count(*) FILTER (event_id = 'clickItem') AS item_clicks,
       count(*) FILTER (event_id = 'addCart') AS cart_adds, count(*) FILTER (event_id = 'coupon') AS coupons
FROM numbered GROUP BY mid, visit
"""

INGEST_AUDIT_SQL = "WITH " + _LOG_ENV + """
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date, count(*) AS received,
       count(*) FILTER (is_object) AS archived, count(*) FILTER (is_object AND topic = 'startup') AS startup,
       count(*) FILTER (is_object AND topic = 'event') AS event, count(*) FILTER (NOT is_object) AS rejected,
       CAST(0 AS BIGINT) AS missing
FROM env GROUP BY 1
"""
