"""Reference SQL (DuckDB dialect) for the change-capture and sales jobs."""

from shoplytics.plans.log_sql import _EVENTS


def _member(name: str, row: str = "row") -> str:
    """The value of column ``name`` in a list of (name, value) pairs."""
    return f"(list_filter({row}, lambda x: x.name = '{name}'))[1].value"


_ROUTED = """
routed AS (
  SELECT entry_id, table_name, arrival_ts, after_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY arrival_ts) AS rn FROM change_log
    WHERE schema_name = 'shop' AND entry_type = 'ROWDATA' AND event_type = 'INSERT'
      AND table_name IN ('order_info', 'order_detail') AND len(after_rows) > 0) WHERE rn = 1),
images AS (
  SELECT entry_id, table_name AS topic, arrival_ts,
         unnest(after_rows) AS row, CAST(unnest(range(len(after_rows))) AS INTEGER) AS row_index
  FROM routed)
"""

_ORDERS = _ROUTED + f""",
order_rows AS (
  SELECT * FROM (
    SELECT i.*, {_member('id')} AS id,
           row_number() OVER (PARTITION BY {_member('id')} ORDER BY arrival_ts, entry_id, row_index) AS rn
    FROM images i WHERE topic = 'order_info')
  WHERE rn = 1 AND id IS NOT NULL AND id <> ''),
orders AS (
  SELECT id, {_member('user_id')} AS user_id, {_member('province_id')} AS province_id,
         {_member('order_status')} AS order_status,
         substring({_member('consignee')}, 1, 1) || '**' AS consignee,
         regexp_replace({_member('consignee_tel')}, '(\\d{{3}})\\d{{4}}(\\d{{4}})', '\\1****\\2', 'g') AS consignee_tel,
         TRY_CAST({_member('total_amount')} AS DOUBLE) AS total_amount,
         {_member('create_time')} AS create_time,
         substring({_member('create_time')}, 1, 10) AS create_date,
         substring({_member('create_time')}, 12, 2) AS create_hour,
         arrival_ts
  FROM order_rows)
"""

_LINES = f""",
line_rows AS (
  SELECT * FROM (
    SELECT i.*, {_member('id')} AS id,
           row_number() OVER (PARTITION BY {_member('id')} ORDER BY arrival_ts, entry_id, row_index) AS rn
    FROM images i WHERE topic = 'order_detail')
  WHERE rn = 1 AND id IS NOT NULL AND id <> ''),
lines AS (
  SELECT id, {_member('order_id')} AS order_id, {_member('sku_id')} AS sku_id,
         {_member('sku_name')} AS sku_name, {_member('order_price')} AS order_price,
         {_member('sku_num')} AS sku_num, {_member('img_url')} AS img_url,
         {_member('create_time')} AS create_time, arrival_ts
  FROM line_rows)
"""

CDC_FILTER_ROUTE_SQL = "WITH " + _ROUTED + """
SELECT entry_id, table_name AS topic, CAST(len(after_rows) AS INTEGER) AS rows, arrival_ts FROM routed
"""

CDC_EXPLODE_ROWS_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY arrival_ts) AS rn FROM change_log
    WHERE entry_type = 'ROWDATA' AND len(after_rows) > 0) WHERE rn = 1),
r AS (SELECT entry_id, schema_name, table_name, event_type, arrival_ts,
             unnest(after_rows) AS row, CAST(unnest(range(len(after_rows))) AS INTEGER) AS row_index FROM e)
SELECT entry_id, row_index, schema_name, table_name, event_type, arrival_ts,
       CAST(len(row) AS INTEGER) AS columns FROM r
"""

CDC_AFTER_IMAGE_SQL = "WITH " + _ROUTED + """
SELECT entry_id, row_index, topic, arrival_ts,
       map_from_entries(list_transform(row, lambda x: {'k': x.name, 'v': x.value})) AS image
FROM images
"""

PARSE_ORDERS_SQL = "WITH " + _ORDERS + "SELECT * FROM orders"

PARSE_ORDER_DETAILS_SQL = "WITH " + _ROUTED + _LINES + "SELECT * FROM lines"

MASK_NAME_SQL = "WITH " + _ORDERS + "SELECT id, consignee FROM orders"

MASK_PHONE_SQL = "WITH " + _ORDERS + "SELECT id, consignee_tel FROM orders"

HOURLY_ORDER_COUNTS_SQL = "WITH " + _ORDERS + """
SELECT create_date, create_hour, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM orders GROUP BY ALL
"""

# Lower quantile: the smallest amount with at least q of the day's orders at or below it.
EXACT_ORDER_AMOUNT_QUANTILES_SQL = "WITH " + _ORDERS + """
SELECT create_date, quantile_disc(total_amount, 0.5) AS p50, quantile_disc(total_amount, 0.9) AS p90,
       quantile_disc(total_amount, 0.99) AS p99
FROM orders WHERE total_amount IS NOT NULL GROUP BY create_date
"""

_CHANGES = f"""
e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY arrival_ts) AS rn FROM change_log
    WHERE schema_name = 'shop' AND table_name = 'order_info'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE')) WHERE rn = 1),
c AS (
  SELECT entry_id, event_type, executed_at,
         unnest(CASE WHEN event_type = 'DELETE' THEN before_rows ELSE after_rows END) AS row,
         unnest(range(len(CASE WHEN event_type = 'DELETE' THEN before_rows ELSE after_rows END))) AS pos
  FROM e),
k AS (SELECT *, {_member('id')} AS id FROM c)
"""

_ORDER_MEMBERS = f"""{_member('user_id')} AS user_id, {_member('order_status')} AS order_status,
       TRY_CAST({_member('total_amount')} AS DOUBLE) AS total_amount,
       {_member('operate_time')} AS operate_time, {_member('tracking_no')} AS tracking_no,
       {_member('province_id')} AS province_id"""

ORDER_CURRENT_STATE_SQL = "WITH " + _CHANGES + f""",
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY executed_at DESC, entry_id DESC, pos DESC) AS rn
    FROM k WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)
SELECT id, {_ORDER_MEMBERS}, entry_id AS last_entry_id
FROM last WHERE event_type <> 'DELETE'
"""

ORDER_HISTORY_SQL = "WITH " + _CHANGES + f""",
ended AS (
  SELECT *, lead(executed_at) OVER (PARTITION BY id ORDER BY executed_at, entry_id, pos) AS valid_to
  FROM k WHERE id IS NOT NULL AND id <> '')
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY executed_at, entry_id, pos) AS INTEGER) AS version,
       executed_at AS valid_from, valid_to, {_ORDER_MEMBERS}, entry_id
FROM ended WHERE event_type <> 'DELETE'
"""

BOUGHT_TOGETHER_SQL = "WITH " + _ROUTED + _LINES + """,
b AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE order_id <> '' AND sku_id <> ''),
p AS (SELECT x.sku_id, y.sku_id AS partner_id, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id <> y.sku_id GROUP BY 1, 2)
SELECT sku_id, CAST(row_number() OVER w AS INTEGER) AS rank, partner_id, orders FROM p
WINDOW w AS (PARTITION BY sku_id ORDER BY orders DESC, partner_id) QUALIFY row_number() OVER w <= 10
"""

_JOINED = _ORDERS + _LINES + """,
joined AS (
  SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
         l.sku_name, TRY_CAST(l.order_price AS DOUBLE) AS sku_price, l.sku_num, o.province_id,
         substring(o.create_time, 1, 10) AS dt
  FROM lines l JOIN orders o ON l.order_id = o.id
   AND l.arrival_ts BETWEEN o.arrival_ts - INTERVAL 30 MINUTE AND o.arrival_ts + INTERVAL 30 MINUTE)
"""

_ENRICHED = _JOINED + """,
users AS (SELECT CAST(id AS VARCHAR) AS id, gender, user_level, birthday FROM user_info),
enriched AS (
  SELECT j.*, u.gender AS user_gender,
         CAST(trunc((DATE '2024-03-11' - u.birthday) / 365.0) AS INTEGER) AS user_age,
         u.user_level
  FROM joined j JOIN users u ON j.user_id = u.id)
"""

_MATCHES = _ENRICHED + """,
matches AS (SELECT * FROM enriched WHERE dt = '2024-03-06'
            AND contains(lower(sku_name), 'smart') AND contains(lower(sku_name), 'phone'))
"""

ORDER_LINE_INTERVAL_JOIN_SQL = "WITH " + _JOINED + "SELECT * FROM joined"

ORDER_LINE_FULL_JOIN_SQL = "WITH " + _ORDERS + _LINES + """
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NULL THEN 'line_only' WHEN l.id IS NULL THEN 'order_only' ELSE 'both' END AS state
FROM lines l FULL OUTER JOIN orders o ON l.order_id = o.id
"""

LATE_ORDER_LINES_SQL = "WITH " + _ORDERS + _LINES + """
SELECT l.id AS order_detail_id, l.order_id, l.arrival_ts, o.id IS NOT NULL AS order_seen,
       o.arrival_ts AS order_arrival_ts
FROM lines l LEFT JOIN orders o ON l.order_id = o.id
WHERE o.id IS NULL OR NOT (l.arrival_ts BETWEEN o.arrival_ts - INTERVAL 30 MINUTE AND o.arrival_ts + INTERVAL 30 MINUTE)
"""

USER_DIMENSION_SCAN_SQL = """
SELECT CAST(id AS VARCHAR) AS id, login_name, user_level, strftime(birthday, '%Y-%m-%d') AS birthday, gender
FROM user_info
"""

USER_AGE_SQL = """
SELECT CAST(id AS VARCHAR) AS id, CAST(trunc((DATE '2024-03-11' - birthday) / 365.0) AS INTEGER) AS user_age
FROM user_info
"""

ENRICH_WITH_USER_SQL = "WITH " + _ENRICHED + "SELECT * FROM enriched"

SALE_SEARCH_SQL = "WITH " + _MATCHES + "SELECT * FROM matches"

SALE_SEARCH_PAGE_SQL = "WITH " + _MATCHES + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY create_time NULLS FIRST, order_detail_id) AS INTEGER) AS position
  FROM matches) WHERE position BETWEEN 21 AND 40
"""

SALES_BY_GENDER_SQL = "WITH " + _MATCHES + """
SELECT user_gender AS gender, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share
FROM matches GROUP BY user_gender
"""

SALES_BY_AGE_BAND_SQL = "WITH " + _MATCHES + """,
bands AS (SELECT * FROM (VALUES ('under_20'), ('20_29'), ('30_over')) b(band)),
c AS (SELECT CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age < 30 THEN '20_29' ELSE '30_over' END AS band,
             count(*) AS n FROM matches WHERE user_age IS NOT NULL GROUP BY 1)
SELECT b.band, coalesce(c.n, 0) AS lines,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () = 0 THEN NULL
            ELSE coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END AS share
FROM bands b LEFT JOIN c ON b.band = c.band
"""

SALE_SEARCH_RESPONSE_SQL = "WITH " + _MATCHES + """,
g AS (SELECT user_gender AS name, count(*) AS value FROM matches GROUP BY 1),
a AS (SELECT CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age < 30 THEN '20_29' ELSE '30_over' END AS name,
             count(*) AS value FROM matches WHERE user_age IS NOT NULL GROUP BY 1),
bands AS (SELECT * FROM (VALUES (0, 'under_20'), (1, '20_29'), (2, '30_over')) b(pos, name)),
p AS (SELECT order_detail_id, row_number() OVER (ORDER BY create_time NULLS FIRST, order_detail_id) AS position
      FROM matches)
SELECT (SELECT count(*) FROM matches) AS total,
       coalesce((SELECT list({'name': name, 'value': value} ORDER BY name NULLS FIRST) FROM g), []) AS genders,
       (SELECT list({'name': b.name, 'value': coalesce(a.value, 0)} ORDER BY b.pos)
        FROM bands b LEFT JOIN a ON a.name = b.name) AS ages,
       coalesce((SELECT list(order_detail_id ORDER BY position) FROM p WHERE position BETWEEN 21 AND 40), []) AS page
"""

_PRODUCTS = """,
products AS (SELECT CAST(id AS VARCHAR) AS sku_id, sku_name AS p_sku_name, spu_id, tm_id, category1_id,
                    category2_id, category3_id, category1_name, category2_name, category3_name FROM sku_info),
q AS (SELECT e.*, TRY_CAST(sku_num AS BIGINT) AS qty,
             round(CAST(sku_price AS DECIMAL(24,8)) * TRY_CAST(sku_num AS BIGINT), 2) AS amount
      FROM enriched e)
"""

USER_SKU_DAILY_SUMMARY_SQL = "WITH " + _ENRICHED + _PRODUCTS + """,
agg AS (
  SELECT dt, user_id, sku_id, max(user_gender) AS user_gender, max(user_age) AS user_age,
         max(user_level) AS user_level, max(sku_price) AS order_price,
         CAST(coalesce(sum(qty), 0) AS BIGINT) AS sku_num, count(DISTINCT order_id) AS order_count,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS order_amount
  FROM q GROUP BY dt, user_id, sku_id)
SELECT a.dt, a.user_id, a.sku_id, a.user_gender, a.user_age, a.user_level, a.order_price,
       p.p_sku_name AS sku_name, p.spu_id, p.tm_id, p.category1_id, p.category2_id, p.category3_id,
       p.category1_name, p.category2_name, p.category3_name, a.sku_num, a.order_count, a.order_amount
FROM agg a LEFT JOIN products p ON a.sku_id = p.sku_id
"""

SALES_BY_PROVINCE_SQL = "WITH " + _ENRICHED + """,
u AS (SELECT province_id, sum(TRY_CAST(sku_num AS BIGINT)) AS units FROM enriched GROUP BY 1)
SELECT CAST(p.id AS VARCHAR) AS province_id, p.name, CAST(coalesce(u.units, 0) AS BIGINT) AS value,
       CAST(floor(coalesce(u.units, 0) / 100) AS BIGINT) AS band
FROM base_province p LEFT JOIN u ON u.province_id = CAST(p.id AS VARCHAR)
"""

SALES_BY_CATEGORY_SQL = "WITH " + _ENRICHED + _PRODUCTS + """
SELECT q.dt, p.category1_id, max(p.category1_name) AS category1_name, count(*) AS lines,
       CAST(sum(q.qty) AS BIGINT) AS units, CAST(coalesce(sum(q.amount), 0) AS DECIMAL(18,2)) AS amount
FROM q JOIN products p ON q.sku_id = p.sku_id GROUP BY q.dt, p.category1_id
"""

COUPON_PURCHASES_SQL = "WITH " + _ENRICHED + "," + _EVENTS + """,
fits AS (
  SELECT s.order_detail_id, max((e.ts, e.log_offset)) AS best
  FROM enriched s JOIN events e ON e.uid = s.user_id AND e.item_id = s.sku_id AND e.event_id = 'coupon'
   AND e.ts <= epoch_ms(try_strptime(s.create_time, '%Y-%m-%d %H:%M:%S')) GROUP BY 1)
SELECT order_detail_id, order_id, user_id, sku_id, create_time, sku_price, sku_num,
       best[2] AS coupon_offset, best[1] AS coupon_ts
FROM enriched LEFT JOIN fits USING (order_detail_id)
"""

HOURLY_SALES_SQL = "WITH " + _ENRICHED + """,
amounts AS (SELECT *, TRY_CAST(sku_num AS BIGINT) AS qty,
                   TRY_CAST(round(CAST(sku_price AS DECIMAL(24,8)) * TRY_CAST(sku_num AS BIGINT), 2) AS DECIMAL(18,2)) AS amount
            FROM enriched)
SELECT dt, substr(create_time, 12, 2) AS hour, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount
FROM amounts GROUP BY ALL
"""
