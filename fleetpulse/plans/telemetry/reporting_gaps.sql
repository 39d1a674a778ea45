WITH reported AS (SELECT DISTINCT sensor, report_day FROM daily WHERE report_day <= DATE '2024-01-30'),
expected AS (
    SELECT sensor, unnest(range(min(report_day), DATE '2024-01-30', INTERVAL 1 DAY))::DATE AS report_day
    FROM reported GROUP BY sensor
),
missed AS (
    SELECT *, report_day - (row_number() OVER (PARTITION BY sensor ORDER BY report_day))::INT AS run
    FROM expected ANTI JOIN reported USING (sensor, report_day)
),
gaps AS (
    SELECT sensor, min(report_day) AS first_day, max(report_day) AS last_day, count(*) AS missed_days
    FROM missed GROUP BY sensor, run
)
SELECT *,
       EXISTS (FROM reported WHERE reported.sensor = gaps.sensor AND report_day = last_day + 1) AS recovered
FROM gaps
