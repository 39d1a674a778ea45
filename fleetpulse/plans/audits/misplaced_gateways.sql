WITH ballots AS (
    SELECT gateway_id, facility_id, count(DISTINCT sensor) AS votes,
           (sum(votes) OVER (PARTITION BY gateway_id))::BIGINT AS all_votes
    FROM live JOIN summaries USING (sensor) GROUP BY gateway_id, facility_id
)
SELECT gateway_id,
       first(r.facility_id ORDER BY heartbeat DESC, r.facility_id DESC) AS registered_facility_id,
       b.facility_id AS likely_facility_id, votes, all_votes
FROM ballots b JOIN registry r USING (gateway_id)
WHERE votes >= 2 AND votes > all_votes / 2
GROUP BY ALL HAVING count(*) FILTER (r.facility_id = b.facility_id) = 0
