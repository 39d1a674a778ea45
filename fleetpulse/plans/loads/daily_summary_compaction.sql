SELECT sensor, report_day, max(summary_id) AS summary_id,
       arg_max(reported_at, daily.summary_id) AS reported_at, count(*) AS reports
FROM daily GROUP BY sensor, report_day
