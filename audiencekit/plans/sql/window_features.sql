-- receipt metrics of the 3m and 1m windows side by side; the 3m window decides who exists
WITH rec AS (
  SELECT DISTINCT r.customer_id, r.receipt_id, r.amount, CAST(r.ts AS DATE) AS day, s.store_format
  FROM receipts r JOIN stores s ON s.store_id = r.store_id
  WHERE r.customer_id > 0 AND r.store_id > 0 AND r.operation_type = 1
    AND r.ts >= TIMESTAMP '2025-09-01' AND r.ts < TIMESTAMP '2025-12-01'
    AND s.store_format IN ('МД', 'МК', 'БФ') AND r.customer_id IN (SELECT customer_id FROM audience)
), tagged AS (
  SELECT '3m' AS slice, * FROM rec
  UNION ALL SELECT '1m', * FROM rec WHERE day >= DATE '2025-11-01'
), daily AS (
  SELECT slice, customer_id, day, SUM(amount) AS spend, COUNT(DISTINCT receipt_id) AS receipts, 0 AS lines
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
         CAST(SUM(receipts) AS BIGINT) AS trn_cnt
  FROM gaps GROUP BY slice, customer_id
), ok AS (
  SELECT * FROM m WHERE (slice IN ('3m', '1m') AND trn_period >= 0 AND days_since_last_trn >= 0 AND max_days_btw >= 0 AND avg_days_btw >= 0 AND trn_days >= 0 AND rto >= 0 AND avg_daily_bill >= 0 AND max_daily_bill >= 0 AND min_daily_bill >= 0 AND trn_cnt >= 0)
)
SELECT customer_id,
       COALESCE(MAX(trn_period) FILTER (WHERE slice = '3m'), 0) AS trn_period_3m,
       COALESCE(MAX(days_since_last_trn) FILTER (WHERE slice = '3m'), 0) AS days_since_last_trn_3m,
       COALESCE(MAX(max_days_btw) FILTER (WHERE slice = '3m'), 0) AS max_days_btw_3m,
       COALESCE(MAX(avg_days_btw) FILTER (WHERE slice = '3m'), 0.0) AS avg_days_btw_3m,
       COALESCE(MAX(trn_days) FILTER (WHERE slice = '3m'), 0) AS trn_days_3m,
       COALESCE(MAX(rto) FILTER (WHERE slice = '3m'), 0.0) AS rto_3m,
       COALESCE(MAX(avg_daily_bill) FILTER (WHERE slice = '3m'), 0.0) AS avg_daily_bill_3m,
       COALESCE(MAX(max_daily_bill) FILTER (WHERE slice = '3m'), 0.0) AS max_daily_bill_3m,
       COALESCE(MAX(min_daily_bill) FILTER (WHERE slice = '3m'), 0.0) AS min_daily_bill_3m,
       COALESCE(MAX(trn_cnt) FILTER (WHERE slice = '3m'), 0) AS trn_cnt_3m,
       COALESCE(MAX(trn_period) FILTER (WHERE slice = '1m'), 0) AS trn_period_1m,
       COALESCE(MAX(days_since_last_trn) FILTER (WHERE slice = '1m'), 0) AS days_since_last_trn_1m,
       COALESCE(MAX(max_days_btw) FILTER (WHERE slice = '1m'), 0) AS max_days_btw_1m,
       COALESCE(MAX(avg_days_btw) FILTER (WHERE slice = '1m'), 0.0) AS avg_days_btw_1m,
       COALESCE(MAX(trn_days) FILTER (WHERE slice = '1m'), 0) AS trn_days_1m,
       COALESCE(MAX(rto) FILTER (WHERE slice = '1m'), 0.0) AS rto_1m,
       COALESCE(MAX(avg_daily_bill) FILTER (WHERE slice = '1m'), 0.0) AS avg_daily_bill_1m,
       COALESCE(MAX(max_daily_bill) FILTER (WHERE slice = '1m'), 0.0) AS max_daily_bill_1m,
       COALESCE(MAX(min_daily_bill) FILTER (WHERE slice = '1m'), 0.0) AS min_daily_bill_1m,
       COALESCE(MAX(trn_cnt) FILTER (WHERE slice = '1m'), 0) AS trn_cnt_1m
FROM ok WHERE slice IN ('3m', '1m')
GROUP BY customer_id
HAVING COUNT(*) FILTER (WHERE slice = '3m') > 0
