-- Lines that cannot be used, verbatim.
WITH raw AS (SELECT seq, received_at, line, TRY_CAST(line AS JSON) AS j FROM app_log_lines),
rec AS (
  SELECT seq, received_at, line, j,
         coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.common.mid') = 'VARCHAR'
                  AND length(json_extract_string(j, '$.common.mid')) > 0
                  AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT'), false) AS valid
  FROM raw)
SELECT seq, line FROM rec WHERE NOT valid
