-- clean receipt headers (amount present, known operation type), latest load per receipt id
WITH clean AS (
  SELECT DISTINCT receipt_id, customer_id, store_id, ts, amount, operation_type, loaded_at FROM receipts
  WHERE amount IS NOT NULL AND operation_type IN (1, 2, 3)
)
SELECT receipt_id, customer_id, store_id, ts, amount, operation_type, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY receipt_id ORDER BY loaded_at DESC, customer_id DESC, store_id DESC,
                                ts DESC, amount DESC, operation_type DESC) AS rn
  FROM clean) WHERE rn = 1
