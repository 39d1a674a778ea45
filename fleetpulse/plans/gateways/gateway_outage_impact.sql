WITH causes AS (SELECT *, count(*) OVER (PARTITION BY position_id) AS causes FROM explanations)
SELECT facility_id, outage_at, count(DISTINCT gateway_id) AS gateways,
       count(DISTINCT position_id) AS explained,
       count(DISTINCT position_id) FILTER (causes = 1) AS solely_explained
FROM outages LEFT JOIN causes USING (facility_id, outage_at) GROUP BY facility_id, outage_at
