-- Each order's first insert with the earliest time of every milestone and the sum of its refunds.
WITH c AS (
  SELECT seq, j->>'tableName' AS tab, j->>'type' AS typ, TRY_CAST(j->>'$.data.id' AS BIGINT) AS id,
         TRY_CAST(j->>'$.data.order_id' AS BIGINT) AS order_id, TRY_CAST(j->>'$.data.user_id' AS BIGINT) AS user_id,
         j->>'$.data.order_status' AS status, TRY_CAST(j->>'$.data.refund_amount' AS DECIMAL(16,2)) AS amount,
         try_strptime((j->>'$.data.create_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' AS created,
         try_strptime((j->>'$.data.operate_time') || '+08:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' AS operated
  FROM (SELECT seq, TRY_CAST(value AS JSON) AS j FROM db_change_log) WHERE json_type(j) = 'OBJECT'),
firsts AS (
  SELECT * FROM c WHERE typ = 'insert' AND id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY tab, id ORDER BY seq) = 1),
states AS (
  SELECT id, min(operated) FILTER (status = '1002') AS paid_at, min(operated) FILTER (status = '1003') AS cancelled_at
  FROM c WHERE tab = 'order_info' AND typ = 'update' GROUP BY id),
comments AS (SELECT order_id, min(created) AS commented_at FROM firsts WHERE tab = 'comment_info' GROUP BY order_id),
refunds AS (
  SELECT order_id, min(created) AS refunded_at, sum(amount) AS refund_amount
  FROM firsts WHERE tab = 'order_refund_info' GROUP BY order_id)
SELECT o.id AS order_id, o.user_id, o.created AS placed_at, paid_at, cancelled_at, commented_at, refunded_at,
       CAST(coalesce(refund_amount, 0) AS DECIMAL(20,2)) AS refund_amount
FROM firsts o LEFT JOIN states s ON s.id = o.id LEFT JOIN comments m ON m.order_id = o.id LEFT JOIN refunds r ON r.order_id = o.id
WHERE o.tab = 'order_info'
