-- Each order with the last page record of its user at or before it.
WITH chg AS (
  SELECT seq, captured_at, CAST(value AS JSON) AS j FROM db_change_log
  WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'),
ins AS (SELECT * FROM chg WHERE j->>'type' IN ('insert', 'create', 'read')),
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
fc AS (SELECT mid, min(seq) AS fseq FROM vr WHERE claimed = '1' GROUP BY mid),
rp AS (
  SELECT vr.*, CASE WHEN claimed = '1' THEN CASE WHEN seq = fseq THEN '1' ELSE '0' END ELSE claimed END AS is_new
  FROM vr LEFT JOIN fc USING (mid)),
pg AS (SELECT * FROM rp WHERE kind = 'page'),
own AS (SELECT *, TRY_CAST(uid AS BIGINT) AS u FROM pg WHERE regexp_full_match(uid, '[0-9]+')),
best AS (
  SELECT order_id, max(struct_pack(t := own.ts_ms, s := own.seq)) AS b FROM o JOIN own ON u = user_id AND own.ts <= create_time
  GROUP BY order_id)
SELECT o.order_id, o.user_id, o.total_amount, o.create_time, p.seq AS visit_seq, p.ts AS visit_ts, p.mid, p.ch
FROM o LEFT JOIN best USING (order_id) LEFT JOIN pg p ON p.seq = b.s
