-- Distinct devices per day and channel, and over the 7 and 30 days up to it.
WITH raw AS (SELECT seq, received_at, line, TRY_CAST(line AS JSON) AS j FROM app_log_lines),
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
days AS (SELECT DISTINCT dt FROM pg)
SELECT d.dt, ch, count(DISTINCT mid) FILTER (pg.dt = d.dt) AS active_1d, count(DISTINCT mid) FILTER (pg.dt > d.dt - 7) AS active_7d,
       count(DISTINCT mid) AS active_30d
FROM days d JOIN pg ON pg.dt BETWEEN d.dt - 29 AND d.dt
GROUP BY d.dt, ch
