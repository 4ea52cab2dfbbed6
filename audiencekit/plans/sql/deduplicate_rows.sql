-- receipt headers, each distinct row once
SELECT DISTINCT * FROM receipts
