-- receipt metrics per store format over November 2025, zero-filled
WITH rec AS (
  SELECT DISTINCT r.customer_id, r.receipt_id, r.amount, CAST(r.ts AS DATE) AS day, s.store_format
  FROM receipts r JOIN stores s ON s.store_id = r.store_id
  WHERE r.customer_id > 0 AND r.store_id > 0 AND r.operation_type = 1
    AND r.ts >= TIMESTAMP '2025-09-01' AND r.ts < TIMESTAMP '2025-12-01'
    AND s.store_format IN ('МД', 'МК', 'БФ') AND r.customer_id IN (SELECT customer_id FROM audience)
), tagged AS (
  SELECT 'md_1m' AS slice, * FROM rec WHERE day >= DATE '2025-11-01' AND store_format = 'МД'
  UNION ALL SELECT 'bf_1m' AS slice, * FROM rec WHERE day >= DATE '2025-11-01' AND store_format = 'БФ'
  UNION ALL SELECT 'mk_1m' AS slice, * FROM rec WHERE day >= DATE '2025-11-01' AND store_format = 'МК'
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
  SELECT * FROM m WHERE (slice IN ('md_1m', 'bf_1m', 'mk_1m') AND trn_period >= 0 AND days_since_last_trn >= 0 AND max_days_btw >= 0 AND avg_days_btw >= 0 AND trn_days >= 0 AND rto >= 0 AND avg_daily_bill >= 0 AND max_daily_bill >= 0 AND min_daily_bill >= 0 AND trn_cnt >= 0)
)
SELECT customer_id,
       COALESCE(MAX(trn_period) FILTER (WHERE slice = 'md_1m'), 0) AS trn_period_md_1m,
       COALESCE(MAX(days_since_last_trn) FILTER (WHERE slice = 'md_1m'), 0) AS days_since_last_trn_md_1m,
       COALESCE(MAX(max_days_btw) FILTER (WHERE slice = 'md_1m'), 0) AS max_days_btw_md_1m,
       COALESCE(MAX(avg_days_btw) FILTER (WHERE slice = 'md_1m'), 0.0) AS avg_days_btw_md_1m,
       COALESCE(MAX(trn_days) FILTER (WHERE slice = 'md_1m'), 0) AS trn_days_md_1m,
       COALESCE(MAX(rto) FILTER (WHERE slice = 'md_1m'), 0.0) AS rto_md_1m,
       COALESCE(MAX(avg_daily_bill) FILTER (WHERE slice = 'md_1m'), 0.0) AS avg_daily_bill_md_1m,
       COALESCE(MAX(max_daily_bill) FILTER (WHERE slice = 'md_1m'), 0.0) AS max_daily_bill_md_1m,
       COALESCE(MAX(min_daily_bill) FILTER (WHERE slice = 'md_1m'), 0.0) AS min_daily_bill_md_1m,
       COALESCE(MAX(trn_cnt) FILTER (WHERE slice = 'md_1m'), 0) AS trn_cnt_md_1m,
       COALESCE(MAX(trn_period) FILTER (WHERE slice = 'bf_1m'), 0) AS trn_period_bf_1m,
       COALESCE(MAX(days_since_last_trn) FILTER (WHERE slice = 'bf_1m'), 0) AS days_since_last_trn_bf_1m,
       COALESCE(MAX(max_days_btw) FILTER (WHERE slice = 'bf_1m'), 0) AS max_days_btw_bf_1m,
       COALESCE(MAX(avg_days_btw) FILTER (WHERE slice = 'bf_1m'), 0.0) AS avg_days_btw_bf_1m,
       COALESCE(MAX(trn_days) FILTER (WHERE slice = 'bf_1m'), 0) AS trn_days_bf_1m,
       COALESCE(MAX(rto) FILTER (WHERE slice = 'bf_1m'), 0.0) AS rto_bf_1m,
       COALESCE(MAX(avg_daily_bill) FILTER (WHERE slice = 'bf_1m'), 0.0) AS avg_daily_bill_bf_1m,
       COALESCE(MAX(max_daily_bill) FILTER (WHERE slice = 'bf_1m'), 0.0) AS max_daily_bill_bf_1m,
       COALESCE(MAX(min_daily_bill) FILTER (WHERE slice = 'bf_1m'), 0.0) AS min_daily_bill_bf_1m,
       COALESCE(MAX(trn_cnt) FILTER (WHERE slice = 'bf_1m'), 0) AS trn_cnt_bf_1m,
       COALESCE(MAX(trn_period) FILTER (WHERE slice = 'mk_1m'), 0) AS trn_period_mk_1m,
       COALESCE(MAX(days_since_last_trn) FILTER (WHERE slice = 'mk_1m'), 0) AS days_since_last_trn_mk_1m,
       COALESCE(MAX(max_days_btw) FILTER (WHERE slice = 'mk_1m'), 0) AS max_days_btw_mk_1m,
       COALESCE(MAX(avg_days_btw) FILTER (WHERE slice = 'mk_1m'), 0.0) AS avg_days_btw_mk_1m,
       COALESCE(MAX(trn_days) FILTER (WHERE slice = 'mk_1m'), 0) AS trn_days_mk_1m,
       COALESCE(MAX(rto) FILTER (WHERE slice = 'mk_1m'), 0.0) AS rto_mk_1m,
       COALESCE(MAX(avg_daily_bill) FILTER (WHERE slice = 'mk_1m'), 0.0) AS avg_daily_bill_mk_1m,
       COALESCE(MAX(max_daily_bill) FILTER (WHERE slice = 'mk_1m'), 0.0) AS max_daily_bill_mk_1m,
       COALESCE(MAX(min_daily_bill) FILTER (WHERE slice = 'mk_1m'), 0.0) AS min_daily_bill_mk_1m,
       COALESCE(MAX(trn_cnt) FILTER (WHERE slice = 'mk_1m'), 0) AS trn_cnt_mk_1m
FROM ok WHERE slice IN ('md_1m', 'bf_1m', 'mk_1m')
GROUP BY customer_id
