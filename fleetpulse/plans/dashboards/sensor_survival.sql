WITH lives AS (
    SELECT hardware, lifetime_days, silent,
           count(*) OVER (PARTITION BY hardware ORDER BY lifetime_days DESC) AS at_risk
    FROM live LEFT JOIN summaries USING (sensor) WHERE lifetime_days IS NOT NULL
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY hardware ORDER BY lifetime_days) AS survival
FROM (SELECT hardware, lifetime_days, at_risk, count(*) AS failures FROM lives WHERE silent GROUP BY ALL)
