-- Dimension keys of joined lines that a lookup cannot resolve.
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
jl AS (
  SELECT o.*, l.* EXCLUDE (order_id) FROM l JOIN o ON l.order_id = o.order_id
   AND abs(epoch_ms(l.line_time) - epoch_ms(o.create_time)) <= 5000),
users AS (
  SELECT id FROM dim_user_info
  UNION SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) FROM ins WHERE j->>'tableName' = 'user_info'),
ks AS (SELECT jl.*, s.spu_id, s.tm_id, s.category3_id FROM jl JOIN dim_sku_info s ON jl.sku_id = s.id)
SELECT 'user' AS dim, user_id AS key, count(*) AS lines FROM jl WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'province', province_id, count(*) FROM jl WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT id FROM dim_base_province) GROUP BY 2
UNION ALL SELECT 'sku', sku_id, count(*) FROM jl WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT id FROM dim_sku_info) GROUP BY 2
UNION ALL SELECT 'spu', spu_id, count(*) FROM ks WHERE spu_id IS NOT NULL AND spu_id NOT IN (SELECT id FROM dim_spu_info) GROUP BY 2
UNION ALL SELECT 'trademark', tm_id, count(*) FROM ks WHERE tm_id IS NOT NULL AND tm_id NOT IN (SELECT id FROM dim_base_trademark) GROUP BY 2
UNION ALL SELECT 'category3', category3_id, count(*) FROM ks WHERE category3_id IS NOT NULL AND category3_id NOT IN (SELECT id FROM dim_base_category3) GROUP BY 2
