SELECT grouping(sensor_type, version, deployed_by)::INT AS summed, sensor_type, version, deployed_by,
       count(*) AS positions, count(*) FILTER (connected = 'Não') AS silent,
       count(DISTINCT company_id) AS companies
FROM health_report GROUP BY CUBE (sensor_type, version, deployed_by) HAVING count(*) > 0
