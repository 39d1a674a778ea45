"""Schema and table definition for the fleet health report."""

from pyspark.sql import SparkSession

from fleetpulse.sources.stored import KeyedTable

# (column name, data type, header that the dashboards depend on), in report column order.
_LAYOUT = (
    ("company", "string", "Empresa"),
    ("facility", "string", "Unidade"),
    ("asset", "string", "Equipamento"),
    ("point", "string", "Ponto"),
    ("position_id", "bigint", "Position"),
    ("connected", "string", "Conectado"),
    ("rssi", "double", "RSSI"),
    ("battery_forecast_at", "timestamp_ntz", "Data Bateria"),
    ("initial_voltage", "double", "Tensão Inicial"),
    ("voltage", "double", "Tensão Atual"),
    ("consumption", "double", "Consumo"),
    ("temperature", "double", "Temperatura"),
    ("sensor_type", "string", "SensorType"),
    ("qr_code", "string", "QR Code"),
    ("activated_at", "timestamp_ntz", "Ativado"),
    ("last_signal_at", "timestamp_ntz", "Ultimo Sinal"),
    ("gateway_id", "string", "GatewayId"),
    ("firmware", "string", "Firmware"),
    ("representative", "string", "Representante"),
    ("company_id", "bigint", "CompanyId"),
    ("facility_id", "bigint", "FacilityId"),
    ("asset_id", "bigint", "AssetId"),
    ("uuid", "string", "UUID"),
    ("acquisition_count", "bigint", "N° Coletas"),
    ("sector", "string", "Setor"),
    ("company_note", "string", "Observação Empresa"),
    ("portfolio", "string", "Carteira"),
    ("hardware", "string", "Hardware"),
    ("retrofit", "string", "Retrofit"),
    ("batch", "string", "Lote"),
    ("acquisition_interval", "string", "Tempo de Coleta"),
    ("spectral_window", "bigint", "Janela Spectral"),
    ("gateway_on_facility", "string", "Gateway na Unidade"),
    ("lifetime_days", "bigint", "Tempo de Vida (dias)"),
    ("gateway_online", "string", "Gateway Online"),
    ("activated_by", "string", "User Ativação"),
    ("user_representative", "string", "User Representante"),
    ("user_profile", "string", "User Profile"),
    ("asset_type", "string", "Tipo de Equipamento"),
    ("version", "string", "Versão"),
    ("deployed_by", "string", "Implantação"),
    ("problem", "string", "Problema"),
    ("problem_2", "string", "Problema Secundário"),
    ("problem_3", "string", "Problema Terciário"),
    ("problem_4", "string", "Problema Quaternário"),
    ("link", "string", "Link"),
)

# Columns appended when the report includes recommended actions.
_ACTION_LAYOUT = (
    ("priority", "int", "Prioridade"),
    ("cause", "string", "Causa"),
    ("action", "string", "Ação"),
    ("site_visit", "boolean", "Visita"),
)

REPORT_COLUMNS = tuple(name for name, _, _ in _LAYOUT)
ACTION_COLUMNS = tuple(name for name, _, _ in _ACTION_LAYOUT)
HEADERS = {name: header for name, _, header in _LAYOUT + _ACTION_LAYOUT}
_COLUMN_TYPES = {name: data_type for name, data_type, _ in _LAYOUT + _ACTION_LAYOUT} | {
    "findings": "array<string>"
}


def get_schema_for_columns(*columns: str) -> str:
    """Return the DDL schema string for the given report columns."""
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)


def get_report_schema(with_actions: bool = False) -> str:
    """Return the report's DDL schema string, optionally including the action columns."""
    return get_schema_for_columns(
        *REPORT_COLUMNS, *(ACTION_COLUMNS if with_actions else ())
    )


def get_report_table(
    spark: SparkSession, output: str, with_actions: bool = False
) -> KeyedTable:
    """Return the report table under ``output``, keyed by ``position_id``."""
    return KeyedTable(
        spark,
        f"{output}/fleet_health_report",
        get_report_schema(with_actions),
        ["position_id"],
    )
