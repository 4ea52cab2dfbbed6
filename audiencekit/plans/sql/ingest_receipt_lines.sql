-- raw receipt lines counted per purchase day and first failed check ('ok' when none fails)
SELECT CAST(ts AS DATE) AS day,
       CASE WHEN customer_id IS NULL THEN 'customer_null'
            WHEN product_id IS NULL THEN 'product_null'
            WHEN amount IS NULL THEN 'amount_null'
            WHEN operation_type IS NULL OR operation_type NOT IN (1, 2, 3) THEN 'bad_operation'
            ELSE 'ok' END AS reason,
       COUNT(*) AS rows
FROM receipt_lines GROUP BY ALL
