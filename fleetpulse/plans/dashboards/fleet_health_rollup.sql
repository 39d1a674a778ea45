SELECT CASE WHEN company_id IS NULL THEN 'fleet' WHEN facility_id IS NULL THEN 'company'
            ELSE 'facility' END AS level,
       company_id, facility_id, count(*) AS positions, count(*) FILTER (NOT silent) AS connected,
       count(*) FILTER (explained) AS gateway_offline,
       count(*) FILTER (silent AND NOT explained) AS unexplained, connected / count(*) AS connected_share
FROM diagnosed GROUP BY ROLLUP (company_id, facility_id) HAVING count(*) > 0
