WITH judged AS (
    SELECT company_id, facility_id, acquisition_count,
           date_diff('minute', activated_at, last_signal_at) / interval_minutes AS due
    FROM live JOIN summaries USING (sensor)
    WHERE last_signal_at >= activated_at + INTERVAL 1 DAY AND acquisition_count >= 0 AND interval_minutes > 0
)
SELECT company_id, facility_id, count(*) AS positions,
       count(*) FILTER (acquisition_count < 0.75 * due) AS poor_positions, sum(due) AS owed,
       sum(least(acquisition_count, due)) / sum(due) AS yield_share
FROM judged GROUP BY company_id, facility_id
