WITH cuts AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-11 01:00', TIMESTAMP '2024-01-31 01:00', INTERVAL 1 DAY))
        AS cut_at
),
heard AS (
    SELECT cut_at, sensor, max(summary_id) AS summary_id, max(reported_at) AS heard_at
    FROM cuts JOIN reports ON (reported_at > cut_at) IS NOT TRUE
    WHERE report_type = 'DAILY' GROUP BY cut_at, sensor
),
live_then AS (
    SELECT cuts.cut_at, position_id, asset_id, facility_id, summary_id,
           (last_acquisition_date > cuts.cut_at) IS TRUE AS later,
           if(later OR isnan(battery_voltage), NULL, battery_voltage) AS voltage,
           date_trunc('minute', if(later, heard_at, last_acquisition_date)) AS signal_at,
           (signal_at > cuts.cut_at - to_hours(if(later, 27, 3))) IS NOT TRUE AS silent
    FROM positions p
    JOIN boards b USING (board_id)
    JOIN assets a USING (asset_id)
    JOIN facilities f USING (facility_id)
    JOIN companies c ON c.company_id = f.tenant_id
    JOIN cuts ON (b.updated_at > cuts.cut_at) IS NOT TRUE AND (p.deleted_at <= cuts.cut_at) IS NOT TRUE
    LEFT JOIN heard ON heard.sensor = b.activator_id AND heard.cut_at = cuts.cut_at
    WHERE p.visible AND b.activator_id IS NOT NULL AND NOT c.skip_metrics
),
aged_then AS (
    SELECT cut_at, asset_id
    FROM cuts, occurrences o
    JOIN occurrence_diagnostics d USING (occurrence_id)
    JOIN assets a USING (asset_id)
    JOIN lookups ON kind = 'asset_type' AND lookup_id = asset_type_id
    WHERE lookups.name = 'Luminária Pública' AND diagnostic = 'Provável defeito na Luminária'
      AND created_at <= cut_at::DATE - 5
      AND (closed_at <= cut_at OR o.deleted_at <= cut_at OR d.deleted_at <= cut_at OR a.deleted_at <= cut_at)
          IS NOT TRUE
),
fired_then AS (
    -- In the order of their pushing, so that the last is the top problem.
    SELECT cut_at, position_id, summary_id, silent, [found FOR found IN [
        if(silent, 'Desconectado', NULL),
        if(NOT silent AND summary_id IS NOT NULL AND regexp_matches(firmware, '\pL') IS NOT TRUE,
           'Firmware desconhecido', NULL),
        if(NOT silent AND consumption > 0.15, 'Consumo elevado', NULL),
        if(NOT silent AND temperature NOT BETWEEN -55 AND 125, 'Sonda com defeito', NULL),
        if(forecast_ms BETWEEN 1 AND epoch_ms(cut_at + INTERVAL 30 DAY), 'Bateria no fim', NULL),
        if(rssi < -90, 'Sinal fraco', NULL),
        if(voltage > 0 AND voltage < 2.9, 'Bateria baixa', NULL),
        if(signal_at IS NULL, 'Nunca transmitiu', NULL),
        if(silent AND EXISTS (
            FROM registry
            WHERE registry.facility_id = this.facility_id AND heartbeat < cut_at - INTERVAL 30 MINUTE
              AND abs(date_diff('minute', signal_at, date_trunc('minute', heartbeat))) <= 720
        ), 'Gateway Offline', NULL),
        if(EXISTS (FROM aged_then aged WHERE aged.cut_at = this.cut_at AND aged.asset_id = this.asset_id),
           'Luminária com defeito', NULL),
        if(NOT silent AND round_even(temperature, 0) BETWEEN 61 AND 125, 'Superaquecimento', NULL)
    ] IF found IS NOT NULL] AS fired
    FROM live_then this LEFT JOIN reports USING (summary_id)
)
SELECT cut_at, position_id, summary_id, if(silent, 'Não', 'Sim') AS connected,
       coalesce(fired[-1], 'Normal') AS problem, list_sort(fired) AS findings,
       arg_min(action, priority) AS action, min(priority) AS priority
FROM fired_then LEFT JOIN house_actions ON list_contains(fired, finding)
GROUP BY cut_at, position_id, summary_id, silent, fired
