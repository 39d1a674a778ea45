WITH items AS (
    SELECT facility_id, date_trunc('minute', greatest(heartbeat, heard)) AS beat
    FROM registry
    LEFT JOIN (SELECT gateway_id, max(heartbeat) AS heard FROM feed GROUP BY gateway_id) USING (gateway_id)
)
SELECT position_id, facility_id,
       CASE WHEN EXISTS (
           FROM items
           WHERE items.facility_id = live.facility_id AND beat < TIMESTAMP '2024-01-31 00:30'
             AND abs(date_diff('minute', last_signal_at + INTERVAL 3 HOUR, beat)) <= 720
       ) THEN 'Gateway Offline' ELSE 'Normal' END AS problem
FROM live WHERE silent
