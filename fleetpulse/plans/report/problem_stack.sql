WITH fired AS (
    SELECT position_id, [[label] FOR label IN [
               'Normal',
               CASE WHEN silent THEN 'Desconectado' END,
               CASE WHEN battery_voltage < 3.0 THEN 'demo_battery' END,
               CASE WHEN consumption > 0.1 THEN 'demo_battery' END,
               CASE WHEN temperature > 60 THEN 'demo_hot' END,
               CASE WHEN rssi < -90 THEN 'demo_signal' END,
               CASE WHEN regexp_matches(firmware, '\pL') IS NOT TRUE THEN 'demo_firmware' END,
               CASE WHEN lifetime_days < 5 THEN 'demo_new' END
           ] IF label IS NOT NULL] AS pushes
    FROM live LEFT JOIN summaries USING (sensor)
),
stacked AS (
    SELECT position_id, list_reduce(pushes, lambda stack, pushed: pushed || CASE
               WHEN stack[1] IN ('Normal', 'Desconectado') THEN stack[2:]
               ELSE list_filter(stack, lambda label, slot: list_position(stack, label) = slot)[:3] END)
                   AS stack
    FROM fired
)
SELECT position_id, stack[1] AS problem, coalesce(stack[2], '') AS problem_2,
       coalesce(stack[3], '') AS problem_3, coalesce(stack[4], '') AS problem_4
FROM stacked
