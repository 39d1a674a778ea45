WITH sensor_days AS (
    SELECT sensor, report_day, bool_or(temperature > 60) AS hot, bool_or(consumption > 0.1) AS drain,
           bool_or(rssi < -90) AS weak
    FROM daily GROUP BY sensor, report_day
),
followed AS (
    SELECT *,
           NOT EXISTS (
               FROM sensor_days later
               WHERE later.sensor = this.sensor AND later.report_day - this.report_day BETWEEN 1 AND 3
           ) AS silence,
           EXISTS (
               FROM boards JOIN occurrences USING (asset_id)
               WHERE activator_id = this.sensor AND deleted_at IS NULL
                 AND (created_at - INTERVAL 3 HOUR)::DATE - this.report_day BETWEEN 1 AND 3
           ) AS ticket
    FROM sensor_days this WHERE report_day + 3 < DATE '2024-01-30'
),
judged AS (
    SELECT rule, outcome, sensor,
           CASE rule WHEN 'demo_hot' THEN hot WHEN 'demo_drain' THEN drain ELSE weak END AS fired,
           CASE outcome WHEN 'silence' THEN silence ELSE ticket END AS happened
    FROM (SELECT rule, unnest(['silence', 'ticket']) AS outcome
          FROM (VALUES ('demo_hot'), ('demo_drain'), ('demo_signal')) rules(rule))
    LEFT JOIN followed ON true
)
SELECT rule, outcome, count(sensor) AS cases, count(*) FILTER (fired) AS flagged,
       count(*) FILTER (happened) AS positives, count(*) FILTER (fired AND happened) AS hits,
       hits / nullif(flagged, 0) AS "precision", hits / nullif(positives, 0) AS recall
FROM judged GROUP BY rule, outcome
