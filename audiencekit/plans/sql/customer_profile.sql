-- gender, home region, age in years and tenure in days of audience customers at 2025-12-01
WITH rec AS (
  SELECT DISTINCT r.customer_id, r.receipt_id, s.region
  FROM receipts r JOIN stores s ON s.store_id = r.store_id
  WHERE r.store_id > 0 AND r.operation_type = 1
    AND r.ts >= TIMESTAMP '2025-10-02' AND r.ts < TIMESTAMP '2025-12-01'
    AND r.customer_id IN (SELECT customer_id FROM audience)
), counts AS (
  SELECT customer_id, region, COUNT(*) AS receipts FROM rec GROUP BY customer_id, region
), home AS (
  SELECT customer_id, region, receipts FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY receipts DESC, region ASC NULLS LAST) AS rn
    FROM counts) WHERE rn = 1
)
SELECT c.customer_id, c.gender_code, h.region,
       CAST(round((DATE '2025-12-01' - c.birth_date) / 365.5) AS BIGINT) AS cus_age,
       CAST(DATE '2025-12-01' - c.registration_date AS BIGINT) AS enrollment_days
FROM customers c LEFT JOIN home h ON h.customer_id = c.customer_id
WHERE c.customer_id IN (SELECT customer_id FROM audience)
