WITH due AS (
    SELECT DISTINCT board_id, facility_id, epoch_ms(forecast_ms) AS due_at
    FROM live JOIN summaries USING (sensor) WHERE forecast_ms > 0
),
months AS (
    SELECT facility_id,
           date_trunc('month', greatest(due_at, TIMESTAMP '2024-01-31 01:00') - INTERVAL 3 HOUR)::DATE
               AS due_month,
           count(*) AS boards, count(*) FILTER (due_at < TIMESTAMP '2024-01-31 01:00') AS overdue
    FROM due GROUP BY ALL
)
SELECT *, (sum(boards) OVER (PARTITION BY facility_id ORDER BY due_month))::BIGINT AS boards_to_date
FROM months
