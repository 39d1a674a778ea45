-- Plain restatements of the shared operators, with the default settings, for the cross-checks.
report_texts AS (
    SELECT summary_id, reported_at, document,
           document ->> 'id' AS sensor,
           document ->> 'type' AS report_type,
           document ->> 'gatewayId' AS gateway_id,
           document ->> 'hardwareVersion' AS hardware,
           document ->> 'isRetrofit' AS retrofit,
           document ->> 'batch' AS batch,
           -- DuckDB drops the spaces in a nested value, so that is cut from the text.
           CASE WHEN json_type(document, 'acquisitionInterval') = 'OBJECT'
                THEN regexp_extract(document, '"acquisitionInterval":\s*(\{[^}]*\})', 1)
                ELSE document ->> 'acquisitionInterval' END AS acquisition_interval,
           document ->> 'isGatewayOnFacility' AS gateway_on_facility,
           document ->> 'isGatewayConnected' AS gateway_online,
           document ->> 'firmware' AS firmware,
           document ->> 'batteryLifeForecast' AS forecast_text,
           list_transform(
               [document ->> 'initialBatteryVoltage', document ->> 'batteryConsumption',
                document ->> 'temperature', document ->> 'lastCollectRSSI', acquisition_interval],
               lambda t: CASE
                   WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(try_cast(t AS DOUBLE))
                   THEN try_cast(t AS DOUBLE) END) AS numbers,
           list_transform(
               [document ->> 'spectralWindow', forecast_text],
               lambda t: CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *')
                              THEN try_cast(t AS BIGINT) END) AS integers
    FROM (SELECT *, CASE WHEN json_valid(report) AND regexp_matches(report, '^\s*\{')
                         THEN report END AS document
          FROM endpoint_summaries)
),
report_rows AS (
    SELECT * EXCLUDE (numbers, integers),
           numbers[1] AS initial_voltage, numbers[2] AS consumption, numbers[3] AS temperature,
           numbers[4] AS rssi, numbers[5] AS interval_minutes, integers[1] AS spectral_window,
           CASE WHEN integers[2] >= epoch_ms(TIMESTAMP '1678-01-01')
                 AND integers[2] < epoch_ms(TIMESTAMP '2262-01-01') THEN integers[2] END AS forecast_ms,
           (reported_at - INTERVAL 3 HOUR)::DATE AS report_day
    FROM report_texts
),
reports AS (SELECT DISTINCT * FROM report_rows),
daily AS (
    SELECT * FROM reports
    WHERE report_type = 'DAILY' AND sensor IS NOT NULL AND reported_at IS NOT NULL
),
summaries AS (
    SELECT * FROM reports
    WHERE report_type = 'DAILY' AND sensor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY summary_id DESC) = 1
),
readings AS (
    SELECT summary_id, sensor, report_type, gateway_id, hardware, retrofit, batch,
           acquisition_interval, gateway_on_facility, gateway_online,
           CASE WHEN regexp_matches(firmware, '\pL') THEN firmware ELSE 'Indefinido' END AS firmware,
           round_even(initial_voltage * 100, 0) / 100 AS initial_voltage,
           round_even(consumption * 1000, 0) / 1000 AS consumption,
           round_even(temperature, 0) AS temperature,
           CASE WHEN list_contains([n / 10 FOR n IN range(100)], rssi) THEN rssi * 10
                ELSE coalesce(rssi, 0) END AS rssi,
           spectral_window // 2 AS spectral_window,
           date_trunc('minute', epoch_ms(if(forecast_text IS NULL, 0, forecast_ms)) - INTERVAL 3 HOUR)
               AS battery_forecast_at
    FROM report_rows
),
gateway_rows AS (
    SELECT gateway_id, received_at, in_registry,
           try_cast(regexp_extract(facility_id, '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT) AS facility_id,
           CASE WHEN health_check_date >= epoch_ms(TIMESTAMP '1678-01-01')
                 AND health_check_date < epoch_ms(TIMESTAMP '2262-01-01')
                THEN epoch_ms(health_check_date) END AS heartbeat
    FROM (SELECT array_to_string(regexp_extract_all(gateway_id, '[^\pC\pZ]| '), '') AS gateway_id,
                 facility_id, health_check_date, NULL AS received_at, true AS in_registry
          FROM gateways
          UNION ALL
          SELECT *, false FROM gateway_heartbeats)
),
registry AS (SELECT gateway_id, facility_id, heartbeat FROM gateway_rows WHERE in_registry),
feed AS (SELECT gateway_id, facility_id, heartbeat, received_at FROM gateway_rows WHERE NOT in_registry),
outages AS (
    SELECT gateway_id, facility_id, date_trunc('minute', heartbeat) - INTERVAL 3 HOUR AS outage_at
    FROM registry
    WHERE facility_id IS NOT NULL AND heartbeat < TIMESTAMP '2024-01-31 00:30'
),
live AS (
    SELECT p.position_id, p.name AS point, p.count_acquisitions AS acquisition_count,
           p.sys_sensor_type_id, if(isnan(p.battery_voltage), NULL, p.battery_voltage) AS battery_voltage,
           b.board_id, b.activator_id AS sensor, b.updated_by, b.sys_board_type_id,
           a.asset_id, a.name AS asset, a.sys_asset_type_id, a.facility_sector_id,
           f.facility_id, f.name AS facility, c.company_id, c.name AS company, c.representative_id,
           date_trunc('minute', b.updated_at) - INTERVAL 3 HOUR AS activated_at,
           date_trunc('minute', p.last_acquisition_date) - INTERVAL 3 HOUR AS last_signal_at,
           coalesce(p.last_acquisition_date < TIMESTAMP '2024-01-30 22:01', true) AS silent,
           if(last_signal_at < activated_at, 0, date_diff('minute', activated_at, last_signal_at) // 1440)
               AS lifetime_days
    FROM positions p
    JOIN boards b USING (board_id)
    JOIN assets a USING (asset_id)
    JOIN facilities f USING (facility_id)
    JOIN companies c ON c.company_id = f.tenant_id
    WHERE p.deleted_at IS NULL AND p.visible AND b.activator_id IS NOT NULL AND NOT c.skip_metrics
),
explanations AS (
    SELECT DISTINCT position_id, facility_id, outage_at
    FROM live JOIN outages USING (facility_id)
    WHERE silent AND abs(date_diff('minute', last_signal_at, outage_at)) <= 720
),
diagnosed AS (SELECT *, position_id IN (SELECT position_id FROM explanations) AS explained FROM live),
measures AS (
    SELECT position_id, place, measure ->> 'label' AS label,
           CASE WHEN regexp_matches(lower(label), 'vazão|velocidade|volume|consumo') THEN 'Vazão / Hidrômetro'
                WHEN regexp_matches(lower(label), 'nível') THEN 'Nível'
                WHEN regexp_matches(lower(label), 'status') THEN 'ON/OFF'
                WHEN regexp_matches(lower(label), 'pressão') THEN 'Pressão'
                WHEN regexp_matches(lower(label), 'temperatura') THEN 'Temperatura Mod Bus'
                WHEN regexp_matches(lower(label), 'tensão|totalizador|corrente') THEN 'Multimedidor'
                ELSE 'Outro' END AS measure_type
    FROM (SELECT position_id, unnest(listed) AS measure, generate_subscripts(listed, 1) AS place
          FROM (SELECT position_id,
                       json_extract(if(json_valid(details), details, NULL), '$.measures[*]') AS listed
                FROM positions JOIN lookups ON lookup_id = sys_sensor_type_id
                WHERE kind = 'sys_sensor_type' AND lookups.name = 'Mod Bus'))
),
notes AS (
    SELECT company_id,
           coalesce([name FOR name IN ['Carteira 1', 'Carteira 2', 'Carteira 3', 'Carteira']
                     IF contains(lower(complement), lower(name))][1], 'Vazio') AS portfolio,
           -- DuckDB knows neither title case nor the Cased property; this is right for Latin-1 letters.
           coalesce(nullif(array_to_string(
               [if(run[1] = 'ß', 'Ss', upper(run[1])) || run[2:]
                FOR run IN regexp_extract_all(remark, '[\p{Ll}\p{Lu}ªº]+|[^\p{Ll}\p{Lu}ªº]+')],
               ''), ''), 'Vazio') AS company_note
    FROM (SELECT *, regexp_replace(
                     list_reduce(['carteira 1', 'carteira 2', 'carteira 3', 'carteira', ','],
                                 lambda text, phrase: replace(text, phrase, ''), lower(complement)),
                     '^[\pZ\t-\r\x1C-\x1F\x85]+|[\pZ\t-\r\x1C-\x1F\x85]+$', '', 'g') AS remark
          FROM companies)
),
described AS (
    SELECT l.*, l.sensor AS uuid, right(l.sensor, 6) AS qr_code, if(l.silent, 'Não', 'Sim') AS connected,
           round_even(l.battery_voltage * 100, 0) / 100 AS voltage,
           'https://example.com/positions/' || l.position_id || '?tab=global' AS link,
           n.portfolio, n.company_note, u.name AS activated_by, u.profile AS user_profile,
           asset_types.name AS asset_type, sectors.name AS sector,
           sellers.name AS representative, employers.name AS user_representative,
           CASE WHEN board_types.lookup_id = 5 AND sensor_types.lookup_id = 1 THEN 'Variante EX'
                WHEN sensor_types.name = 'Mod Bus' THEN coalesce(m.measure_type, 'Outro')
                ELSE sensor_types.name END AS sensor_type,
           CASE WHEN u.profile IN ('MESA_MASTER', 'EXECUTIVO_MASTER') THEN 'Fabricante'
                WHEN u.profile IN ('CLIENTE_MASTER_VIEW', 'CLIENTE_MASTER', 'CLIENTE_COMUM', 'MESA_ANALISTA')
                THEN 'Cliente' ELSE 'Representante' END AS deployed_by
    FROM live l
    JOIN notes n USING (company_id)
    LEFT JOIN app_users u ON u.user_id = l.updated_by
    LEFT JOIN measures m ON m.position_id = l.position_id AND m.place = 1
    LEFT JOIN lookups asset_types
        ON asset_types.kind = 'sys_asset_type' AND asset_types.lookup_id = l.sys_asset_type_id
    LEFT JOIN lookups sectors
        ON sectors.kind = 'facility_sector' AND sectors.lookup_id = l.facility_sector_id
    LEFT JOIN lookups sellers
        ON sellers.kind = 'representative' AND sellers.lookup_id = l.representative_id
    LEFT JOIN lookups employers
        ON employers.kind = 'representative' AND employers.lookup_id = u.representative_id
    LEFT JOIN lookups sensor_types
        ON sensor_types.kind = 'sys_sensor_type' AND sensor_types.lookup_id = l.sys_sensor_type_id
    LEFT JOIN lookups board_types
        ON board_types.kind = 'sys_board_type' AND board_types.lookup_id = l.sys_board_type_id
),
inventory AS (
    SELECT company, facility, asset, point, position_id, connected, coalesce(r.rssi, 0) AS rssi,
           if(summary_id IS NULL, TIMESTAMP '1969-12-31 21:00', r.battery_forecast_at) AS battery_forecast_at,
           initial_voltage, voltage, consumption, temperature, sensor_type, qr_code, activated_at,
           last_signal_at, gateway_id, coalesce(r.firmware, 'Indefinido') AS firmware, representative,
           company_id, facility_id, asset_id, uuid, acquisition_count, sector, company_note, portfolio,
           hardware, retrofit, batch, acquisition_interval, spectral_window, gateway_on_facility,
           lifetime_days, gateway_online, activated_by, user_representative, user_profile, asset_type,
           CASE WHEN sensor_type IS DISTINCT FROM 'Vibração e temperatura' THEN 'Indefinido'
                WHEN hardware = '1.3' THEN '1.3'
                WHEN r.firmware IN ('FwC-1.7', 'FwC-1.6', 'FwC-1.7-rc0') THEN '1.2'
                ELSE '1.1' END AS version,
           deployed_by, summary_id
    FROM described LEFT JOIN (FROM readings WHERE report_type = 'DAILY') r USING (sensor)
),
health_report AS (
    SELECT inventory.* EXCLUDE (summary_id),
           if(position_id IN (SELECT position_id FROM explanations), 'Gateway Offline', 'Normal') AS problem,
           '' AS problem_2, '' AS problem_3, '' AS problem_4, link
    FROM inventory JOIN described USING (position_id)
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY summary_id DESC) = 1
),
tickets AS (SELECT * EXCLUDE (deleted_at) FROM occurrences WHERE deleted_at IS NULL),
diagnoses AS (
    SELECT DISTINCT occurrence_id, diagnostic FROM occurrence_diagnostics
    WHERE deleted_at IS NULL AND diagnostic IS NOT NULL
),
aged_faults AS (
    SELECT DISTINCT asset_id, strftime(created_at - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') AS created_local,
           diagnostic
    FROM tickets
    JOIN diagnoses USING (occurrence_id)
    JOIN assets USING (asset_id)
    JOIN lookups ON kind = 'asset_type' AND lookup_id = asset_type_id
    WHERE closed_at IS NULL AND created_at <= TIMESTAMP '2024-01-26' AND assets.deleted_at IS NULL
      AND lookups.name = 'Luminária Pública' AND diagnostic = 'Provável defeito na Luminária'
),
house_actions(priority, finding, action) AS (
    VALUES (1, 'Superaquecimento', 'Inspecionar o equipamento'),
           (2, 'Gateway Offline', 'Restabelecer o gateway'),
           (3, 'Luminária com defeito', 'Reparar a luminária'),
           (4, 'Nunca transmitiu', 'Refazer a ativação'),
           (5, 'Bateria baixa', 'Trocar a bateria'),
           (6, 'Desconectado', 'Verificar o sensor no local'),
           (7, 'Sonda com defeito', 'Substituir o sensor'),
           (8, 'Sinal fraco', 'Reposicionar o sensor ou o gateway'),
           (9, 'Bateria no fim', 'Programar a troca da bateria'),
           (10, 'Consumo elevado', 'Aumentar o intervalo de coleta'),
           (11, 'Firmware desconhecido', 'Atualizar o firmware')
)
