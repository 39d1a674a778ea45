WITH members AS (
    SELECT reported_at, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM reports, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY summary_id, member.key ORDER BY member.id DESC) = 1
)
SELECT field, json_type, count(*) AS reports, count(*) / (SELECT count(document) FROM reports) AS share,
       min(reported_at) AS first_seen, max(reported_at) AS last_seen
FROM members GROUP BY field, json_type
