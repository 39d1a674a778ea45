WITH used AS (SELECT * FROM live JOIN summaries USING (sensor) WHERE batch IS NOT NULL)
SELECT batch, count(*) AS positions, count(*) FILTER (silent) AS silent,
       avg(used.silent::INT) AS silent_share,
       silent_share / nullif((SELECT avg(silent::INT) FROM used), 0) AS lift,
       median(consumption) AS median_consumption
FROM used GROUP BY batch
