-- Order lines joined to their order within 5 s, with dimensions as of the line's capture time.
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
uver AS (
  SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id, seq, captured_at, json_extract_string(j, '$.data.gender') AS gender, TRY_CAST(json_extract_string(j, '$.data.birthday') AS DATE) AS birthday
  FROM ch WHERE j->>'tableName' = 'user_info' AND j->>'type' IN ('insert', 'create', 'read', 'update')),
sver AS (
  SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id, seq, captured_at, json_extract_string(j, '$.data.sku_name') AS sku_name, TRY_CAST(json_extract_string(j, '$.data.spu_id') AS BIGINT) AS spu_id, TRY_CAST(json_extract_string(j, '$.data.tm_id') AS BIGINT) AS tm_id, TRY_CAST(json_extract_string(j, '$.data.category3_id') AS BIGINT) AS category3_id
  FROM ch WHERE j->>'tableName' = 'sku_info' AND j->>'type' IN ('insert', 'create', 'read', 'update')),
tver AS (
  SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS id, seq, captured_at, json_extract_string(j, '$.data.tm_name') AS tm_name
  FROM ch WHERE j->>'tableName' = 'base_trademark' AND j->>'type' IN ('insert', 'create', 'read', 'update')),
e1 AS (
  SELECT jl.*, CASE WHEN uv.seq IS NOT NULL THEN uv.gender ELSE du.gender END AS user_gender,
         CASE WHEN uv.seq IS NOT NULL THEN uv.birthday ELSE du.birthday END AS birthday,
         CASE WHEN sv.seq IS NOT NULL THEN sv.sku_name ELSE ds.sku_name END AS k_sku_name,
         CASE WHEN sv.seq IS NOT NULL THEN sv.spu_id ELSE ds.spu_id END AS spu_id,
         CASE WHEN sv.seq IS NOT NULL THEN sv.tm_id ELSE ds.tm_id END AS tm_id,
         CASE WHEN sv.seq IS NOT NULL THEN sv.category3_id ELSE ds.category3_id END AS category3_id
  FROM jl
  LEFT JOIN LATERAL (SELECT * FROM uver WHERE uver.id = jl.user_id AND uver.captured_at <= jl.line_captured_at
                     ORDER BY seq DESC LIMIT 1) uv ON true
  LEFT JOIN dim_user_info du ON du.id = jl.user_id
  LEFT JOIN LATERAL (SELECT * FROM sver WHERE sver.id = jl.sku_id AND sver.captured_at <= jl.line_captured_at
                     ORDER BY seq DESC LIMIT 1) sv ON true
  LEFT JOIN dim_sku_info ds ON ds.id = jl.sku_id),
e2 AS (
  SELECT e1.*, CASE WHEN tv.seq IS NOT NULL THEN tv.tm_name ELSE dt.tm_name END AS tm_name
  FROM e1
  LEFT JOIN LATERAL (SELECT * FROM tver WHERE tver.id = e1.tm_id AND tver.captured_at <= e1.line_captured_at
                     ORDER BY seq DESC LIMIT 1) tv ON true
  LEFT JOIN dim_base_trademark dt ON dt.id = e1.tm_id)
SELECT detail_id, e2.order_id, user_id, province_id, sku_id, coalesce(k_sku_name, e2.sku_name) AS sku_name, sku_num,
       order_price, split_total_amount, split_activity_amount, split_coupon_amount, total_amount, order_status,
       create_time, CAST(create_time + INTERVAL 8 HOUR AS DATE) AS create_date,
       lpad(CAST(hour(create_time + INTERVAL 8 HOUR) AS VARCHAR), 2, '0') AS create_hour,
       pv.name AS province_name, pv.area_code AS province_area_code, pv.iso_code AS province_iso_code,
       pv.iso_3166_2 AS province_3166_2_code,
       CAST(trunc(date_diff('day', birthday, CAST(create_time + INTERVAL 8 HOUR AS DATE)) / 365) AS INTEGER) AS user_age,
       user_gender, e2.spu_id, sp.spu_name, e2.tm_id, e2.tm_name, e2.category3_id, c3.name AS category3_name
FROM e2 LEFT JOIN dim_base_province pv ON e2.province_id = pv.id
LEFT JOIN dim_spu_info sp ON e2.spu_id = sp.id LEFT JOIN dim_base_category3 c3 ON e2.category3_id = c3.id
