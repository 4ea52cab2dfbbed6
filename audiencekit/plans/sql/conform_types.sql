-- receipt lines with customer_id bigint, store_id int, operation_type bigint, amount double
SELECT CAST(customer_id AS BIGINT) AS customer_id, receipt_id, CAST(store_id AS INTEGER) AS store_id, ts,
       CAST(operation_type AS BIGINT) AS operation_type, product_id, CAST(amount AS DOUBLE) AS amount, loaded_at
FROM receipt_lines
