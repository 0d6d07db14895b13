-- Typed order headers, first delivery of each order_info insert.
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
  WHERE rn = 1 AND order_id IS NOT NULL)
SELECT order_id, user_id, province_id, order_status, total_amount, original_total_amount,
       activity_reduce_amount, coupon_reduce_amount, feight_fee, create_time, expire_time,
       CAST(create_time + INTERVAL 8 HOUR AS DATE) AS create_date,
       lpad(CAST(hour(create_time + INTERVAL 8 HOUR) AS VARCHAR), 2, '0') AS create_hour
FROM o
