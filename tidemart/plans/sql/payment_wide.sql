-- Payments paired with the joined lines of their order, paid 0-15 min after ordering.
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
l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS detail_id, TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id, TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS sku_id,
           json_extract_string(j, '$.data.sku_name') AS sku_name, TRY_CAST(json_extract_string(j, '$.data.sku_num') AS BIGINT) AS sku_num, TRY_CAST(json_extract_string(j, '$.data.order_price') AS DECIMAL(16,2)) AS order_price,
           TRY_CAST(json_extract_string(j, '$.data.split_total_amount') AS DECIMAL(16,2)) AS split_total_amount,
           TRY_CAST(json_extract_string(j, '$.data.split_activity_amount') AS DECIMAL(16,2)) AS split_activity_amount,
           TRY_CAST(json_extract_string(j, '$.data.split_coupon_amount') AS DECIMAL(16,2)) AS split_coupon_amount,
           (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS line_time, seq AS line_seq, captured_at AS line_captured_at,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'order_detail')
  WHERE rn = 1 AND detail_id IS NOT NULL),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS payment_id, TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id, TRY_CAST(json_extract_string(j, '$.data.user_id') AS BIGINT) AS user_id,
           TRY_CAST(json_extract_string(j, '$.data.total_amount') AS DECIMAL(16,2)) AS total_amount, json_extract_string(j, '$.data.payment_type') AS payment_type,
           json_extract_string(j, '$.data.subject') AS subject, (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS payment_create_time,
           (try_strptime(json_extract_string(j, '$.data.callback_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS callback_time,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'payment_info')
  WHERE rn = 1 AND payment_id IS NOT NULL),
jl AS (
  SELECT o.*, l.* EXCLUDE (order_id) FROM l JOIN o ON l.order_id = o.order_id
   AND abs(epoch_ms(l.line_time) - epoch_ms(o.create_time)) <= 5000),
pr AS (
  SELECT p.payment_id, p.user_id AS p_user_id, p.total_amount AS p_total_amount, p.payment_type,
         p.subject, p.payment_create_time, p.callback_time, jl.*
  FROM p JOIN jl ON p.order_id = jl.order_id
   AND epoch_ms(p.payment_create_time) BETWEEN epoch_ms(jl.create_time)
                                            AND epoch_ms(jl.create_time) + 900000)
SELECT payment_id, detail_id, order_id, p_user_id AS user_id, sku_id, sku_num, province_id,
       split_total_amount, p_total_amount AS total_amount, payment_type, subject,
       create_time AS order_create_time, payment_create_time, callback_time
FROM pr
