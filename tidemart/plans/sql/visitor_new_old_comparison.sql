-- Per day, new versus returning visitors: uv, pv and session rates.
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
uv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, dt ORDER BY ts_ms, seq) AS rn FROM pg WHERE is_entry)
  WHERE rn = 1),
nx AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY mid ORDER BY ts_ms, seq) AS n_ts,
            lead(is_entry) OVER (PARTITION BY mid ORDER BY ts_ms, seq) AS n_entry
  FROM pg),
uj AS (SELECT * FROM nx WHERE is_entry AND (n_ts IS NULL OR n_entry OR n_ts - ts_ms >= 10000)),
m AS (
  SELECT dt, CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS grp, 0 AS uv, 1 AS pv, CAST(is_entry AS INTEGER) AS sv, 0 AS uj, coalesce(during_time, 0) AS dur, ts_ms FROM pg
  UNION ALL SELECT dt, CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS grp, 1, 0, 0, 0, 0, NULL FROM uv
  UNION ALL SELECT dt, CASE WHEN is_new = '1' THEN 'new' ELSE 'old' END AS grp, 0, 0, 0, 1, 0, NULL FROM uj),
t AS (SELECT dt, grp, sum(uv) AS uv, sum(pv) AS pv, sum(sv) AS sv, sum(uj) AS uj, sum(dur) AS dur FROM m GROUP BY ALL),
r AS (SELECT dt, grp, uv, pv, CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE CAST((2 * uj * 10000 + sv) // (2 * sv) AS DECIMAL(20,2)) / 100 END AS bounce_rate,
       CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE CAST((((2 * dur + sv) // (2 * sv)) * 20 + 1000) // 2000 AS DECIMAL(20,1)) / 10 END AS sec_per_session,
       CASE WHEN uv = 0 OR sv = 0 THEN 0 ELSE CAST((2 * pv * 100 + sv) // (2 * sv) AS DECIMAL(20,2)) / 100 END AS pages_per_session FROM t),
d AS (SELECT DISTINCT dt FROM pg),
k AS (SELECT dt, unnest(['uv', 'pv', 'bounce_rate', 'sec_per_session', 'pages_per_session']) AS metric FROM d),
lng AS (UNPIVOT (SELECT dt, grp, CAST(uv AS DECIMAL(20,2)) AS uv, CAST(pv AS DECIMAL(20,2)) AS pv, CAST(bounce_rate AS DECIMAL(20,2)) AS bounce_rate, CAST(sec_per_session AS DECIMAL(20,2)) AS sec_per_session, CAST(pages_per_session AS DECIMAL(20,2)) AS pages_per_session FROM r) ON uv, pv, bounce_rate, sec_per_session, pages_per_session INTO NAME metric VALUE val)
SELECT k.dt, k.metric,
       CAST(coalesce(max(CASE WHEN grp = 'new' THEN val END), 0) AS DECIMAL(20,2)) AS new_value,
       CAST(coalesce(max(CASE WHEN grp = 'old' THEN val END), 0) AS DECIMAL(20,2)) AS old_value
FROM k LEFT JOIN lng ON k.dt = lng.dt AND k.metric = lng.metric GROUP BY ALL
