SELECT if(reported_at IS NULL OR sensor IS NULL OR report_type IS NULL, 'quarantined', 'accepted') AS outcome,
       report_day, count(*) AS reports, count(DISTINCT sensor) AS sensors, max(summary_id) AS max_summary_id
FROM reports GROUP BY outcome, report_day
