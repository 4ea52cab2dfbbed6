-- per purchase day, lines loaded more than two days (172,800 s) after purchase, ts read as UTC
WITH d AS (
  SELECT CAST(ts AS DATE) AS day, amount, (epoch_us(loaded_at) - epoch_us(ts)) / 1000000.0 AS delay
  FROM receipt_lines
)
SELECT day, COUNT(*) AS late_lines, SUM(amount) AS late_amount, CAST(MAX(floor(delay / 86400)) AS BIGINT) AS max_delay_days
FROM d WHERE delay > 172800 GROUP BY day
