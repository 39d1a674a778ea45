SELECT sensor, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM report_rows WHERE sensor IS NOT NULL GROUP BY sensor
QUALIFY estimated_rows >= 0.0025 * total_rows
