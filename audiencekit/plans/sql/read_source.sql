-- receipt lines in the library's column order and types
SELECT customer_id, receipt_id, store_id, ts, operation_type, product_id, amount FROM receipt_lines
