-- receipt headers whose customer, store, amount and operation type are all present and >= 0
SELECT * FROM receipts
WHERE customer_id >= 0 AND store_id >= 0 AND amount >= 0 AND operation_type >= 0
