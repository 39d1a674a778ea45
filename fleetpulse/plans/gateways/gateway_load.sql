SELECT gateway_id, count(*) AS sensors,
       coalesce(sum(1440 / interval_minutes) FILTER (interval_minutes > 0), 0) AS acquisitions_per_day,
       median(rssi) FILTER (rssi < 0) AS median_rssi, min(rssi) FILTER (rssi < 0) AS worst_rssi
FROM summaries WHERE gateway_id IS NOT NULL GROUP BY gateway_id
