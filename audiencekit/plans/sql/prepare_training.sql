-- campaigns A and B: customers with a label and a feature row (a customer record and a valid
-- long-window receipt row), with their target
WITH cats(campaign, category_l2) AS (
  VALUES ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Shampoo'),
         ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Hair treatment'),
         ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Conditioner'),
         ('cat_hair dye_brand_colorwave, колорвейв', 'Hair dye')
), brands(campaign, brand) AS (
  VALUES ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Lumera'),
         ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Лумера'),
         ('cat_hair dye_brand_colorwave, колорвейв', 'Colorwave'),
         ('cat_hair dye_brand_colorwave, колорвейв', 'Колорвейв')
), seed AS (
  SELECT c.campaign, l.customer_id, l.receipt_id, l.amount,
         EXISTS (SELECT 1 FROM brands b WHERE b.campaign = c.campaign AND b.brand = p.brand) AS is_brand
  FROM receipt_lines l
  JOIN stores s ON s.store_id = l.store_id
  JOIN products p ON p.product_id = l.product_id
  JOIN cats c ON c.category_l2 = p.category_l2
  WHERE l.customer_id > 0 AND l.store_id > 0 AND l.operation_type = 1
    AND l.ts >= TIMESTAMP '2025-09-01' AND l.ts < TIMESTAMP '2025-12-01'
    AND l.customer_id IN (SELECT customer_id FROM eligible_customers)
), raw AS (
  SELECT campaign, customer_id,
         CAST(SUM(amount) AS DOUBLE) AS rto_cat, COUNT(*) AS prd_cnt_cat, COUNT(DISTINCT receipt_id) AS trn_cnt_cat,
         CAST(SUM(CASE WHEN is_brand THEN amount ELSE 0 END) AS DOUBLE) AS rto_brand,
         COUNT(*) FILTER (WHERE is_brand) AS prd_cnt_brand,
         COUNT(DISTINCT CASE WHEN is_brand THEN receipt_id END) AS trn_cnt_brand
  FROM seed GROUP BY campaign, customer_id
), aff AS (
  SELECT * FROM raw
  WHERE rto_cat >= 0 AND prd_cnt_cat >= 0 AND trn_cnt_cat >= 0
    AND rto_brand >= 0 AND prd_cnt_brand >= 0 AND trn_cnt_brand >= 0
), thr AS (
  SELECT campaign, quantile_cont(rto_brand, 0.3) FILTER (WHERE rto_brand > 0) AS threshold FROM aff GROUP BY campaign
),
rec AS (
  SELECT DISTINCT r.customer_id, r.receipt_id, r.amount, CAST(r.ts AS DATE) AS day, s.store_format
  FROM receipts r JOIN stores s ON s.store_id = r.store_id
  WHERE r.customer_id > 0 AND r.store_id > 0 AND r.operation_type = 1
    AND r.ts >= TIMESTAMP '2025-09-01' AND r.ts < TIMESTAMP '2025-12-01'
    AND s.store_format IN ('МД', 'МК', 'БФ') 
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
),
lab AS (
  SELECT aff.campaign, aff.customer_id,
         CAST(CASE WHEN thr.threshold IS NOT NULL AND aff.rto_brand >= thr.threshold THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM aff JOIN thr ON thr.campaign = aff.campaign
)
SELECT lab.campaign, lab.customer_id, lab.target FROM lab
WHERE lab.customer_id IN (SELECT customer_id FROM customers)
  AND lab.customer_id IN (SELECT customer_id FROM ok WHERE slice = '3m')
