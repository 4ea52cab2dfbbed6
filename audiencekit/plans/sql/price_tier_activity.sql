-- active days, spend and lines per audience customer for tier 2 of 'Beauty & care'
WITH rec AS (
  SELECT l.customer_id, l.receipt_id, l.amount, l.product_id, CAST(l.ts AS DATE) AS day
  FROM receipt_lines l JOIN products p ON p.product_id = l.product_id
  WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
    AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
    AND l.customer_id IN (SELECT customer_id FROM audience) AND p.price_tier = 2 AND p.category_l0 = 'Beauty & care'
), tagged AS (SELECT 'all' AS slice, * FROM rec), daily AS (
  SELECT slice, customer_id, day, SUM(amount) AS spend, COUNT(DISTINCT receipt_id) AS receipts, COUNT(product_id) AS lines
  FROM tagged GROUP BY slice, customer_id, day
), gaps AS (
  SELECT *, day - LAG(day) OVER (PARTITION BY slice, customer_id ORDER BY day) AS gap FROM daily
),
m AS (
  SELECT slice, customer_id,
         COUNT(*) AS trn_days,
         CAST(SUM(spend) AS DOUBLE) AS rto,
         CAST(SUM(lines) AS BIGINT) AS prd_cnt
  FROM gaps GROUP BY slice, customer_id
), ok AS (
  SELECT * FROM m WHERE (slice IN ('all') AND trn_days >= 0 AND rto >= 0 AND prd_cnt >= 0)
)
SELECT customer_id, trn_days, rto, prd_cnt FROM ok
