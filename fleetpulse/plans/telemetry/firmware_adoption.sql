WITH used AS (
    SELECT * REPLACE (if(regexp_matches(firmware, '\pL'), firmware, 'Indefinido') AS firmware)
    FROM daily WHERE firmware IS NOT NULL
),
held AS (
    SELECT days.report_day, firmware
    FROM (SELECT DISTINCT report_day FROM used) days JOIN used ON used.report_day <= days.report_day
    QUALIFY row_number() OVER (
        PARTITION BY days.report_day, sensor ORDER BY reported_at DESC, summary_id DESC) = 1
)
SELECT report_day, firmware, count(*) AS sensors,
       count(*) / sum(count(*)) OVER (PARTITION BY report_day) AS share
FROM held GROUP BY report_day, firmware
