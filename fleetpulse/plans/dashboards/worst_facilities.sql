WITH counted AS (
    SELECT representative_id, facility_id, facility, company_id, count(*) AS positions,
           count(*) FILTER (silent AND NOT explained) AS unexplained
    FROM diagnosed GROUP BY ALL
)
SELECT representative_id,
       (row_number() OVER (PARTITION BY representative_id ORDER BY unexplained DESC, facility_id))::INT
           AS place,
       facility_id, facility, company_id, positions, unexplained
FROM counted WHERE unexplained > 0 QUALIFY place <= 5
