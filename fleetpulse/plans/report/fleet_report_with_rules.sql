-- The example labels all differ, so a stack is simply the labels that fired, newest first.
WITH early AS (
    SELECT position_id, silent, explained, [label FOR label IN [
               CASE WHEN asset_id IN (SELECT asset_id FROM aged_faults) THEN 'demo_light' END,
               CASE WHEN temperature > 60 THEN 'demo_hot' END,
               CASE WHEN battery_voltage < 3.0 THEN 'demo_battery' END
           ] IF label IS NOT NULL] AS labels
    FROM diagnosed LEFT JOIN summaries USING (sensor)
),
late AS (
    SELECT position_id, silent,
           [label FOR label IN [
               CASE WHEN rssi < -90 THEN 'demo_signal' END,
               CASE WHEN consumption > 0.1 THEN 'demo_drain' END
           ] IF label IS NOT NULL] || if(explained, ['Gateway Offline'] || labels[2:], labels) AS stack
    FROM early JOIN health_report USING (position_id)
)
SELECT position_id, coalesce(stack[1], if(silent, 'Desconectado', 'Normal')) AS problem,
       coalesce(stack[2], '') AS problem_2, coalesce(stack[3], '') AS problem_3,
       coalesce(stack[4], '') AS problem_4
FROM late
