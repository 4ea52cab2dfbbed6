-- receipts whose header total differs from the sum of their lines, or that lack lines or a header
WITH h AS (SELECT receipt_id, MAX(amount) AS header_amount FROM (SELECT DISTINCT * FROM receipts) GROUP BY receipt_id),
l AS (SELECT receipt_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS line_amount, COUNT(*) AS line_count
      FROM receipt_lines GROUP BY receipt_id)
SELECT COALESCE(h.receipt_id, l.receipt_id) AS receipt_id, h.header_amount, l.line_amount,
       COALESCE(l.line_count, 0) AS line_count,
       CASE WHEN h.receipt_id IS NULL THEN 'no_header' WHEN l.receipt_id IS NULL THEN 'no_lines' ELSE 'mismatch' END AS status
FROM h FULL OUTER JOIN l ON h.receipt_id = l.receipt_id
WHERE h.receipt_id IS NULL OR l.receipt_id IS NULL OR h.header_amount IS DISTINCT FROM l.line_amount
