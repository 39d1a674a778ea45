SELECT company_id, company,
       count(*) FILTER (age < 3) AS connected,
       count(*) FILTER (age >= 3 AND age < 24) AS under_1d,
       count(*) FILTER (age >= 24 AND age < 168) AS under_7d,
       count(*) FILTER (age >= 168 AND age < 720) AS under_30d,
       count(*) FILTER (age >= 720) AS older,
       count(*) FILTER (age IS NULL) AS never
FROM (SELECT *, date_diff('minute', last_signal_at, TIMESTAMP '2024-01-30 22:00') / 60 AS age FROM live)
GROUP BY company_id, company
