WITH strangers AS (
    SELECT sensor, count(*) AS reports, max(reported_at) AS last_reported_at,
           first(gateway_id ORDER BY summary_id DESC) AS gateway_id
    FROM reports ANTI JOIN boards ON activator_id = sensor
    WHERE sensor IS NOT NULL
    GROUP BY sensor
)
SELECT strangers.*, min(board_id) AS likely_board_id
FROM strangers LEFT JOIN boards
    ON translate(trim(activator_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
     = translate(trim(sensor, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
