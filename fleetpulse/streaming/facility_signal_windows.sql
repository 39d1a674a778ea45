WITH sites AS (
    SELECT DISTINCT activator_id AS sensor, facility_id
    FROM boards JOIN assets USING (asset_id) WHERE facility_id IS NOT NULL
),
windowed AS (
    SELECT facility_id, unnest([report_day - 2, report_day - 1, report_day]) AS window_start, rssi
    FROM daily JOIN sites USING (sensor)
)
SELECT facility_id, window_start, count(*) AS reports, avg(rssi) FILTER (rssi < 0) AS mean_rssi,
       count(*) FILTER (rssi < -90) AS weak_reports
FROM windowed GROUP BY facility_id, window_start
