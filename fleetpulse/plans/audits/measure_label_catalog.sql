SELECT label, measure_type AS sensor_type, count(*) AS uses, count(*) FILTER (place = 1) AS first_uses,
       count(DISTINCT position_id) AS positions
FROM measures WHERE label IS NOT NULL GROUP BY label, measure_type
