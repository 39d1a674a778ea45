WITH fleet AS (
    SELECT *, avg(silent::INT) OVER (PARTITION BY portfolio) AS portfolio_silent_share
    FROM live JOIN notes USING (company_id)
)
SELECT portfolio, representative_id, name AS representative, count(DISTINCT company_id) AS companies,
       count(DISTINCT facility_id) AS facilities, count(*) AS positions, count(*) FILTER (silent) AS silent,
       avg(fleet.silent::INT) AS silent_share, portfolio_silent_share
FROM fleet LEFT JOIN lookups ON kind = 'representative' AND lookup_id = representative_id
GROUP BY ALL
