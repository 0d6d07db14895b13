-- Per local day and SKU: browsing measures.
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
                                            AND epoch_ms(jl.create_time) + 900000),
fv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS row_id,
           TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS sku_id,
           (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS t, captured_at,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'favor_info')
  WHERE rn = 1 AND row_id IS NOT NULL),
ct AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS row_id,
           TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS sku_id,
           (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS t, captured_at,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'cart_info')
  WHERE rn = 1 AND row_id IS NOT NULL),
cm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS row_id,
           TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS sku_id,
           (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS t, captured_at, json_extract_string(j, '$.data.appraise') AS appraise,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'comment_info')
  WHERE rn = 1 AND row_id IS NOT NULL),
rf AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS refund_id, TRY_CAST(json_extract_string(j, '$.data.sku_id') AS BIGINT) AS sku_id, TRY_CAST(json_extract_string(j, '$.data.order_id') AS BIGINT) AS order_id,
           TRY_CAST(json_extract_string(j, '$.data.refund_amount') AS DECIMAL(16,2)) AS refund_amount, (try_strptime(json_extract_string(j, '$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC') AS t,
           row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) ORDER BY seq) AS rn
    FROM ins WHERE j->>'tableName' = 'order_refund_info')
  WHERE rn = 1 AND refund_id IS NOT NULL),
raw AS (SELECT seq, received_at, line, TRY_CAST(line AS JSON) AS j FROM app_log_lines),
rec AS (
  SELECT seq, received_at, line, j,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.common.mid') = 'VARCHAR'
                  AND length(json_extract_string(j, '$.common.mid')) > 0
                  AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT'), false) AS valid
  FROM raw),
vr AS (
  SELECT seq, received_at, j,
         json_extract_string(j, '$.common.mid') AS mid, json_extract_string(j, '$.common.uid') AS uid, json_extract_string(j, '$.common.ar') AS ar,
         json_extract_string(j, '$.common.ch') AS ch, json_extract_string(j, '$.common.vc') AS vc, json_extract_string(j, '$.common.ba') AS ba,
         json_extract_string(j, '$.common.md') AS md, json_extract_string(j, '$.common.os') AS os, json_extract_string(j, '$.common.is_new') AS claimed,
         CASE WHEN json_type(j, '$.start') IS NOT NULL THEN 'start' ELSE 'page' END AS kind,
         json_extract_string(j, '$.start.entry') AS entry, CASE WHEN json_type(j, '$.start.loading_time') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.start.loading_time') AS BIGINT) END AS loading_time,
         CASE WHEN json_type(j, '$.start.open_ad_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.start.open_ad_id') AS BIGINT) END AS open_ad_id, CASE WHEN json_type(j, '$.start.open_ad_ms') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.start.open_ad_ms') AS BIGINT) END AS open_ad_ms,
         CASE WHEN json_type(j, '$.start.open_ad_skip_ms') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.start.open_ad_skip_ms') AS BIGINT) END AS open_ad_skip_ms,
         json_extract_string(j, '$.page.page_id') AS page_id, json_extract_string(j, '$.page.last_page_id') AS last_page_id,
         json_extract_string(j, '$.page.item') AS item, json_extract_string(j, '$.page.item_type') AS item_type,
         json_extract_string(j, '$.page.source_type') AS source_type, CASE WHEN json_type(j, '$.page.during_time') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(j, '$.page.during_time') AS BIGINT) END AS during_time,
         CASE WHEN json_type(j, '$.displays') = 'ARRAY' THEN CAST(json_array_length(j, '$.displays') AS INTEGER) ELSE 0 END AS n_displays,
         CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts_ms,
         make_timestamp(CAST(json_extract_string(j, '$.ts') AS BIGINT) * 1000) AS ts,
         CAST(make_timestamp(CAST(json_extract_string(j, '$.ts') AS BIGINT) * 1000) + INTERVAL 8 HOUR AS DATE) AS dt,
         json_extract_string(j, '$.page.last_page_id') IS NULL AS is_entry
  FROM rec WHERE valid),
pgv AS (SELECT * FROM vr WHERE kind = 'page'),
dsp AS (
  SELECT pgv.ts AS t, TRY_CAST(json_extract_string(d.value, '$.item') AS BIGINT) AS sku_id
  FROM pgv, json_each(pgv.j, '$.displays') AS d
  WHERE json_type(pgv.j, '$.displays') = 'ARRAY' AND json_extract_string(d.value, '$.item_type') = 'sku_id'),
clk AS (SELECT ts AS t, TRY_CAST(item AS BIGINT) AS sku_id FROM pgv WHERE page_id = 'good_detail' AND item_type = 'sku_id'),
ev AS (
  SELECT CAST(t + INTERVAL 8 HOUR AS DATE) AS k, sku_id, 1 AS display_ct, 0 AS click_ct, 0 AS favor_ct, 0 AS cart_ct, 0 AS order_sku_num, NULL AS oa, NULL AS oid, NULL AS pa, NULL AS poid, NULL AS roid, NULL AS ra, 0 AS comment_ct, 0 AS good_comment_ct FROM dsp WHERE sku_id IS NOT NULL
  UNION ALL SELECT CAST(t + INTERVAL 8 HOUR AS DATE), sku_id, 0, 1, 0, 0, 0, NULL, NULL, NULL, NULL, NULL, NULL, 0, 0 FROM clk WHERE sku_id IS NOT NULL
  UNION ALL SELECT CAST(t + INTERVAL 8 HOUR AS DATE), sku_id, 0, 0, 1, 0, 0, NULL, NULL, NULL, NULL, NULL, NULL, 0, 0 FROM fv
  UNION ALL SELECT CAST(t + INTERVAL 8 HOUR AS DATE), sku_id, 0, 0, 0, 1, 0, NULL, NULL, NULL, NULL, NULL, NULL, 0, 0 FROM ct
  UNION ALL SELECT CAST(create_time + INTERVAL 8 HOUR AS DATE), sku_id, 0, 0, 0, 0, sku_num, split_total_amount, order_id, NULL, NULL, NULL, NULL, 0, 0 FROM jl
  UNION ALL SELECT CAST(payment_create_time + INTERVAL 8 HOUR AS DATE), sku_id, 0, 0, 0, 0, 0, NULL, NULL, split_total_amount, order_id, NULL, NULL, 0, 0 FROM pr
  UNION ALL SELECT CAST(t + INTERVAL 8 HOUR AS DATE), sku_id, 0, 0, 0, 0, 0, NULL, NULL, NULL, NULL, order_id, refund_amount, 0, 0 FROM rf
  UNION ALL SELECT CAST(t + INTERVAL 8 HOUR AS DATE), sku_id, 0, 0, 0, 0, 0, NULL, NULL, NULL, NULL, NULL, NULL, 1, CASE WHEN appraise = '1201' THEN 1 ELSE 0 END FROM cm)
SELECT k AS dt, sku_id, sum(display_ct) AS display_ct, sum(click_ct) AS click_ct, sum(favor_ct) AS favor_ct,
       sum(cart_ct) AS cart_ct, sum(comment_ct) AS comment_ct, sum(good_comment_ct) AS good_comment_ct
FROM ev WHERE display_ct + click_ct + favor_ct + cart_ct + comment_ct > 0 GROUP BY ALL
