SELECT summary_id, sensor, reported_at, degrees AS temperature, median(degrees) OVER recent AS baseline
FROM (SELECT *, round_even(temperature, 0) AS degrees FROM daily WHERE temperature IS NOT NULL)
WINDOW recent AS (PARTITION BY sensor ORDER BY reported_at, summary_id
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 7 AND abs(degrees - baseline) >= 10
