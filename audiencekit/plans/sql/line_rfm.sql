-- fourteen line metrics per audience customer for level-1 category 'Hair care'
WITH rec AS (
  SELECT l.customer_id, l.receipt_id, l.amount, l.product_id, CAST(l.ts AS DATE) AS day
  FROM receipt_lines l JOIN products p ON p.product_id = l.product_id
  WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
    AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
    AND l.customer_id IN (SELECT customer_id FROM audience) AND p.category_l1 = 'Hair care'
), tagged AS (SELECT 'all' AS slice, * FROM rec), daily AS (
  SELECT slice, customer_id, day, SUM(amount) AS spend, COUNT(DISTINCT receipt_id) AS receipts, COUNT(product_id) AS lines
  FROM tagged GROUP BY slice, customer_id, day
), gaps AS (
  SELECT *, day - LAG(day) OVER (PARTITION BY slice, customer_id ORDER BY day) AS gap FROM daily
),
m AS (
  SELECT slice, customer_id,
         CAST(MAX(day) - MIN(day) AS BIGINT) AS trn_period,
         CAST(DATE '2025-12-02' - MAX(day) AS BIGINT) AS days_since_last_trn,
         CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS max_days_btw,
         COALESCE(CAST(SUM(gap) AS DOUBLE) / COUNT(gap), 0.0) AS avg_days_btw,
         COUNT(*) AS trn_days,
         CAST(SUM(spend) AS DOUBLE) AS rto,
         CAST(SUM(spend) AS DOUBLE) / COUNT(spend) AS avg_daily_bill,
         CAST(MAX(spend) AS DOUBLE) AS max_daily_bill,
         CAST(MIN(spend) AS DOUBLE) AS min_daily_bill,
         CAST(SUM(receipts) AS BIGINT) AS trn_cnt,
         CAST(SUM(lines) AS BIGINT) AS prd_cnt,
         CAST(SUM(lines) AS DOUBLE) / COUNT(lines) AS avg_daily_prd_cnt,
         CAST(MAX(lines) AS BIGINT) AS max_daily_prd_cnt,
         CAST(MIN(lines) AS BIGINT) AS min_daily_prd_cnt
  FROM gaps GROUP BY slice, customer_id
), ok AS (
  SELECT * FROM m WHERE (slice IN ('all') AND trn_period >= 0 AND days_since_last_trn >= 0 AND max_days_btw >= 0 AND avg_days_btw >= 0 AND trn_days >= 0 AND rto >= 0 AND avg_daily_bill >= 0 AND max_daily_bill >= 0 AND min_daily_bill >= 0 AND trn_cnt >= 0 AND prd_cnt >= 0 AND avg_daily_prd_cnt >= 0 AND max_daily_prd_cnt >= 0 AND min_daily_prd_cnt >= 0)
)
SELECT customer_id, trn_period, days_since_last_trn, max_days_btw, avg_days_btw, trn_days, rto, avg_daily_bill, max_daily_bill, min_daily_bill, trn_cnt, prd_cnt, avg_daily_prd_cnt, max_daily_prd_cnt, min_daily_prd_cnt FROM ok
