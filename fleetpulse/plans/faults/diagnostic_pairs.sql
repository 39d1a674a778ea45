WITH given AS (
    SELECT occurrence_id, diagnostic, count(*) OVER (PARTITION BY diagnostic) AS uses
    FROM diagnoses JOIN tickets USING (occurrence_id)
)
SELECT a.diagnostic AS diagnostic_a, b.diagnostic AS diagnostic_b, count(*) AS together,
       a.uses AS count_a, b.uses AS count_b,
       count(*) * (SELECT count(DISTINCT occurrence_id) FROM given) / (a.uses * b.uses) AS lift
FROM given a JOIN given b USING (occurrence_id) WHERE a.diagnostic < b.diagnostic
GROUP BY a.diagnostic, b.diagnostic, a.uses, b.uses HAVING count(*) >= 3
