-- Daily order funnel: cart additions, orders, orders paid within 15 minutes.
WITH ch AS (
  SELECT seq, captured_at, CAST(value AS JSON) AS j FROM db_change_log
  WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'),
ins AS (SELECT * FROM ch WHERE j->>'type' IN ('insert', 'create', 'read')),
o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS order_id, TRY_CAST(json_extract_string(j, '$.data.user_id') AS BIGINT) AS user_id, TRY_CAST(json_extract_string(j, '$.data.province_id') AS BIGINT) AS province_id,
           json_extract_string(j, '$.data.order_status') AS order_status, TRY_CAST(json_extract_string(j, '$.data.total_amount') AS DECIMAL(16,2)) AS total_amount,
           TRY_CAST(json_extract_string(j, '$.data.original_total_amount') AS DECIMAL(16,2)) AS original_total_amount,
           TRY_CAST(json_extract_string(j, '$.data.activity_reduce_amount') AS DECIMAL(16,2)) AS activity_reduce_amount,
           TRY_CAST(json_extract_string(j, '$.data.coupon_reduce_amount') AS DECIMAL(16,2)) AS coupon_reduce_amount, TRY_CAST(json_extract_string(j, '$.data.feight_fee') AS DECIMAL(16,2)) AS feight_fee,
           (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS create_time, (try_strptime(json_extract_string(j, '$.data.expire_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS expire_time,
           seq, captured_at,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'order_info')
  WHERE rn = 1 AND order_id IS NOT NULL),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS payment_id, TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id, TRY_CAST(json_extract_string(j, '$.data.user_id') AS BIGINT) AS user_id,
           TRY_CAST(json_extract_string(j, '$.data.total_amount') AS DECIMAL(16,2)) AS total_amount, json_extract_string(j, '$.data.payment_type') AS payment_type,
           json_extract_string(j, '$.data.subject') AS subject, (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS payment_create_time,
           (try_strptime(json_extract_string(j, '$.data.callback_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS callback_time,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'payment_info')
  WHERE rn = 1 AND payment_id IS NOT NULL),
ct AS (
  SELECT * FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS cart_id, (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS t,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'cart_info') WHERE rn = 1 AND cart_id IS NOT NULL),
po AS (
  SELECT DISTINCT o.order_id FROM p JOIN o ON p.order_id = o.order_id
  WHERE epoch_ms(p.payment_create_time) BETWEEN epoch_ms(o.create_time) AND epoch_ms(o.create_time) + 900000),
parts AS (
  SELECT CAST(t + INTERVAL 8 HOUR AS DATE) AS dt, 1 AS c, 0 AS o, 0 AS pd FROM ct
  UNION ALL SELECT CAST(create_time + INTERVAL 8 HOUR AS DATE), 0, 1, 0 FROM o
  UNION ALL SELECT CAST(create_time + INTERVAL 8 HOUR AS DATE), 0, 0, 1 FROM o WHERE order_id IN (SELECT order_id FROM po)),
g AS (SELECT dt, sum(c) AS cart_adds, sum(o) AS orders, sum(pd) AS paid_orders FROM parts WHERE dt IS NOT NULL GROUP BY dt)
SELECT dt, CAST(cart_adds AS BIGINT) AS cart_adds, CAST(orders AS BIGINT) AS orders, CAST(paid_orders AS BIGINT) AS paid_orders,
       CASE WHEN cart_adds > 0 THEN CAST((2 * orders * 10000 + cart_adds) // (2 * cart_adds) AS DECIMAL(20,4)) / 10000 ELSE 0 END AS cart_to_order,
       CASE WHEN orders > 0 THEN CAST((2 * paid_orders * 10000 + orders) // (2 * orders) AS DECIMAL(20,4)) / 10000 ELSE 0 END AS paid_share
FROM g
