WITH active AS (
    SELECT DISTINCT tenant_id AS company_id, report_day, sensor
    FROM reports
    JOIN boards ON activator_id = sensor JOIN assets USING (asset_id) JOIN facilities USING (facility_id)
    WHERE tenant_id IS NOT NULL AND report_day IS NOT NULL
)
SELECT company_id, days.report_day,
       count(*) FILTER (active.report_day = days.report_day) AS active_1d, count(DISTINCT sensor) AS active_7d
FROM (SELECT DISTINCT company_id, report_day FROM active) days JOIN active USING (company_id)
WHERE active.report_day BETWEEN days.report_day - 6 AND days.report_day
GROUP BY company_id, days.report_day
