WITH lists AS (
    SELECT facility_id, string_agg(strftime(outage_at, '%Y-%m-%d %H:%M'), ', ' ORDER BY outage_at) AS times
    FROM (SELECT DISTINCT facility_id, outage_at FROM outages) GROUP BY facility_id
)
SELECT facility_id, count(*) FILTER (live.silent) AS silent, count(*) FILTER (NOT live.silent) AS connected,
       coalesce(times, '') AS outage_times
FROM live LEFT JOIN lists USING (facility_id)
GROUP BY facility_id, times HAVING bool_or(live.silent)
