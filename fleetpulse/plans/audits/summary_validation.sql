WITH fields AS (
    SELECT summary_id, document,
           unnest(['temperature', 'lastCollectRSSI', 'batteryConsumption', 'initialBatteryVoltage',
                   'spectralWindow', 'batteryLifeForecast']) AS field,
           unnest([temperature, rssi, consumption, initial_voltage, spectral_window, forecast_ms]) AS value
    FROM reports
)
SELECT summary_id, field AS fault,
       -- DuckDB drops the spaces in a nested value, so that is cut from the text.
       CASE WHEN json_type(document, '$.' || field) = 'OBJECT'
            THEN regexp_extract(document, '"' || field || '":\s*(\{[^}]*\})', 1)
            ELSE document ->> field END AS bad_value
FROM fields WHERE value IS NULL AND (document ->> field) IS NOT NULL
UNION ALL SELECT summary_id, 'unreadable', NULL FROM reports WHERE document IS NULL
UNION ALL SELECT summary_id, 'no_id', NULL FROM reports WHERE document IS NOT NULL AND sensor IS NULL
UNION ALL SELECT summary_id, 'no_type', NULL FROM reports WHERE document IS NOT NULL AND report_type IS NULL
UNION ALL SELECT summary_id, 'no_time', NULL FROM reports WHERE document IS NOT NULL AND reported_at IS NULL
