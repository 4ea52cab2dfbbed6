-- receipt metrics per audience customer and calendar month of 2025, as of each month's end
WITH rec AS (
  SELECT DISTINCT r.customer_id, r.receipt_id, r.amount, CAST(r.ts AS DATE) AS day, s.store_format
  FROM receipts r JOIN stores s ON s.store_id = r.store_id
  WHERE r.customer_id > 0 AND r.store_id > 0 AND r.operation_type = 1
    AND r.ts >= TIMESTAMP '2025-01-01' AND r.ts < TIMESTAMP '2026-01-01'
    AND s.store_format IN ('МД', 'МК', 'БФ') AND r.customer_id IN (SELECT customer_id FROM audience)
), tagged AS (SELECT CAST(date_trunc('month', day) AS DATE) AS slice, * FROM rec), daily AS (
  SELECT slice, customer_id, day, SUM(amount) AS spend, COUNT(DISTINCT receipt_id) AS receipts, 0 AS lines
  FROM tagged GROUP BY slice, customer_id, day
), gaps AS (
  SELECT *, day - LAG(day) OVER (PARTITION BY slice, customer_id ORDER BY day) AS gap FROM daily
),
m AS (
  SELECT slice, customer_id,
         CAST(MAX(day) - MIN(day) AS BIGINT) AS trn_period,
         CAST(CAST(slice + INTERVAL 1 MONTH AS DATE) - MAX(day) AS BIGINT) AS days_since_last_trn,
         CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS max_days_btw,
         COALESCE(CAST(SUM(gap) AS DOUBLE) / COUNT(gap), 0.0) AS avg_days_btw,
         COUNT(*) AS trn_days,
         CAST(SUM(spend) AS DOUBLE) AS rto,
         CAST(SUM(spend) AS DOUBLE) / COUNT(spend) AS avg_daily_bill,
         CAST(MAX(spend) AS DOUBLE) AS max_daily_bill,
         CAST(MIN(spend) AS DOUBLE) AS min_daily_bill,
         CAST(SUM(receipts) AS BIGINT) AS trn_cnt
  FROM gaps GROUP BY slice, customer_id
), ok AS (
  SELECT * FROM m WHERE (TRUE AND trn_period >= 0 AND days_since_last_trn >= 0 AND max_days_btw >= 0 AND avg_days_btw >= 0 AND trn_days >= 0 AND rto >= 0 AND avg_daily_bill >= 0 AND max_daily_bill >= 0 AND min_daily_bill >= 0 AND trn_cnt >= 0)
)
SELECT customer_id, slice AS period_start, trn_period, days_since_last_trn, max_days_btw, avg_days_btw, trn_days, rto, avg_daily_bill, max_daily_bill, min_daily_bill, trn_cnt FROM ok
