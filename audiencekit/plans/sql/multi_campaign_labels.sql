-- campaigns A, B and C labelled on rto_brand at the 30th percentile of positive values, each on its own
WITH cats(campaign, category_l2) AS (
  VALUES ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Shampoo'),
         ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Hair treatment'),
         ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Conditioner'),
         ('cat_hair dye_brand_colorwave, колорвейв', 'Hair dye'),
         ('cat_shampoo, hair treatment, conditioner_brand_velisse, велисс', 'Shampoo'),
         ('cat_shampoo, hair treatment, conditioner_brand_velisse, велисс', 'Hair treatment'),
         ('cat_shampoo, hair treatment, conditioner_brand_velisse, велисс', 'Conditioner')
), brands(campaign, brand) AS (
  VALUES ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Lumera'),
         ('cat_shampoo, hair treatment, conditioner_brand_lumera, лумера', 'Лумера'),
         ('cat_hair dye_brand_colorwave, колорвейв', 'Colorwave'),
         ('cat_hair dye_brand_colorwave, колорвейв', 'Колорвейв'),
         ('cat_shampoo, hair treatment, conditioner_brand_velisse, велисс', 'Velisse'),
         ('cat_shampoo, hair treatment, conditioner_brand_velisse, велисс', 'Велисс')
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
)
SELECT aff.campaign, aff.customer_id, aff.rto_brand,
       CAST(CASE WHEN thr.threshold IS NOT NULL AND aff.rto_brand >= thr.threshold THEN 1 ELSE 0 END AS INTEGER) AS target,
       thr.threshold
FROM aff JOIN thr ON thr.campaign = aff.campaign
