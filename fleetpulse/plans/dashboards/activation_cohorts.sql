WITH cohorts AS (
    SELECT deployed_by, date_trunc('month', activated_at)::DATE AS cohort, count(*) AS positions,
           count(*) FILTER (NOT silent) AS connected, avg((NOT silent)::INT) AS connected_share
    FROM described WHERE activated_at IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(positions) OVER (PARTITION BY deployed_by ORDER BY cohort))::BIGINT AS installed_base
FROM cohorts
