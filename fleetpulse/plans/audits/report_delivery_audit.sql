WITH deliveries AS (
    SELECT gateway_id, count(*) AS sent, count(DISTINCT summary_id) AS ids,
           CASE WHEN report_type = 'DAILY' THEN
               (epoch_us(max(reported_at) OVER (PARTITION BY sensor, report_type ORDER BY max(summary_id)))
                - epoch_us(reported_at)) / 3600e6 END AS lag_hours
    FROM report_rows WHERE sensor IS NOT NULL AND reported_at IS NOT NULL
    GROUP BY sensor, report_type, gateway_id, reported_at, document
)
SELECT gateway_id, count(*) AS reports, sum(sent - ids)::BIGINT AS repeated, sum(ids - 1)::BIGINT AS resent,
       count(*) FILTER (lag_hours > 0) AS overtaken, max(lag_hours) AS worst_lag_hours
FROM deliveries WHERE gateway_id IS NOT NULL GROUP BY gateway_id
