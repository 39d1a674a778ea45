"""Parse the sensors' JSON reports, by far the largest table.

Parsing dominates the cost of every job on this table, so callers request only the fields they need.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.documents import JsonFieldParser
from fleetpulse.functions.numbers import (
    read_integer,
    read_number,
    round_half_even,
    truncating_div,
)
from fleetpulse.functions.text import format_firmware_name, has_letter
from fleetpulse.functions.times import (
    epoch_minute_to_local_time,
    millis_to_epoch_minute,
    read_millis,
)
from fleetpulse.operators.joins import join_summary
from fleetpulse.operators.row_addresses import ROW_ADDRESS_COLUMN, Addressed
from fleetpulse.operators.sequences import Sequences
from fleetpulse.settings import Settings

# String fields: column name -> JSON key.
TEXT_FIELDS = {
    "sensor": "id",
    "report_type": "type",
    "gateway_id": "gatewayId",
    "hardware": "hardwareVersion",
    "retrofit": "isRetrofit",
    "batch": "batch",
    "acquisition_interval": "acquisitionInterval",
    "gateway_on_facility": "isGatewayOnFacility",
    "gateway_online": "isGatewayConnected",
    "firmware": "firmware",
}

# Typed fields: column name -> (JSON key, parser). Parsers return null for malformed values.
TYPED_FIELDS = {
    "initial_voltage": ("initialBatteryVoltage", read_number),
    "consumption": ("batteryConsumption", read_number),
    "temperature": ("temperature", read_number),
    "rssi": ("lastCollectRSSI", read_number),
    "spectral_window": ("spectralWindow", read_integer),
    "forecast_ms": ("batteryLifeForecast", read_millis),
}

# Fields derived from the same JSON keys. Only a negative RSSI is in dBm; old firmware sends a signal level.
_DERIVED_FIELDS = {
    "dbm": (
        "lastCollectRSSI",
        lambda text: F.when(read_number(text) < 0, text.try_cast("double")),
    ),
    "has_forecast": ("batteryLifeForecast", F.isnotnull),
}

_FIELD_PARSERS = TYPED_FIELDS | _DERIVED_FIELDS

# Input fields and output columns of with_readings.
READING_FIELDS = (
    *(name for name in TEXT_FIELDS if name not in ("sensor", "report_type")),
    *TYPED_FIELDS,
    "has_forecast",
)
READINGS_SCHEMA = """
    gateway_id string, hardware string, retrofit string, batch string, acquisition_interval string,
    gateway_on_facility string, gateway_online string, firmware string, initial_voltage double,
    consumption double, temperature double, rssi double, spectral_window bigint,
    battery_forecast_at timestamp_ntz"""
READING_COLUMNS = tuple(column.split()[0] for column in READINGS_SCHEMA.split(","))

# Source fields of each derived report column.
_COLUMN_DEPENDENCIES = {
    "firmware_missing": ("firmware",),
    "battery_forecast_at": ("forecast_ms", "has_forecast"),
    "version": ("hardware", "firmware"),
}

# Decimal places displayed in the report for each measure.
DISPLAY_DECIMALS = {
    "initial_voltage": 2,
    "voltage": 2,
    "consumption": 3,
    "temperature": 0,
}

IS_DAILY = "report_type = 'DAILY' AND sensor IS NOT NULL"

# Up to this many fields, parsing every report is cheaper than a second scan for only the latest ones.
_NARROW_PARSE_MAX_FIELDS = 6


def with_fields(reports: DataFrame, *names: str) -> DataFrame:
    """Parse the named fields of ``report`` into columns, without rounding numbers."""
    rough_parse, exact_parse, columns = _build_field_parsers(names)
    return (
        reports.withColumn("parsed", rough_parse)
        .withColumn("parsed", exact_parse)
        # Predicate pushdown inlines a projected expression into each filter that uses it, which would
        # reparse the document every time. The generator acts as a pushdown barrier.
        .withColumn("parsed", F.explode(F.array("parsed")))
        .withColumns(columns)
        .drop("parsed")
    )


@cache
def _build_field_parsers(
    names: tuple[str, ...],
) -> tuple[Column, Column, dict[str, Column]]:
    """Build both parse steps for ``report`` and the field columns. Cached for reuse across micro-batches."""
    text_fields = {name: TEXT_FIELDS[name] for name in names if name in TEXT_FIELDS}
    typed_fields = {
        name: _FIELD_PARSERS[name] for name in names if name not in text_fields
    }
    json_keys = [*text_fields.values(), *(key for key, _ in typed_fields.values())]
    columns = {name: F.col(f"parsed.{key}") for name, key in text_fields.items()}
    columns |= {
        name: parse(F.col(f"parsed.{key}"))
        for name, (key, parse) in typed_fields.items()
    }
    parser = JsonFieldParser(F.col("report"), json_keys, verbatim=text_fields.values())
    return parser.rough(), parser.exact(F.col("parsed")), columns


def get_required_fields(columns: Iterable[str]) -> list[str]:
    """Return the subset of ``READING_FIELDS`` required to compute the given report columns."""
    required = {
        field
        for column in columns
        for field in _COLUMN_DEPENDENCIES.get(column, [column])
    }
    return [field for field in READING_FIELDS if field in required]


def with_unread_fields(rows: DataFrame) -> DataFrame:
    """Add any ``READING_FIELDS`` that were not parsed, as if they were missing from the report."""
    null_string = F.lit(None).cast("string")
    missing_fields = [name for name in READING_FIELDS if name not in rows.columns]
    typed_defaults = {
        name: parse(null_string)
        for name, (_, parse) in _FIELD_PARSERS.items()
        if name in missing_fields
    }
    return rows.withColumns(dict.fromkeys(missing_fields, null_string) | typed_defaults)


def select_valid_daily_reports(reports: DataFrame, field: str) -> DataFrame:
    """Select the sensor, time, id and ``field`` of daily reports, keeping duplicates.

    Reports with a null sensor, time or ``field`` are dropped.
    """
    return (
        with_fields(
            reports.filter("reported_at IS NOT NULL"), "sensor", "report_type", field
        )
        .filter(f"{IS_DAILY} AND {field} IS NOT NULL")
        .select("sensor", "reported_at", "summary_id", field)
    )


def get_daily_series(reports: DataFrame, field: str) -> DataFrame:
    """Return each sensor's time series of ``field``: :func:`select_valid_daily_reports`, deduplicated."""
    return select_valid_daily_reports(reports, field).distinct()


def order_by_report_time(series_df: DataFrame) -> Sequences:
    """Order each sensor's distinct reports by event time, breaking ties by arrival order."""
    return Sequences.by_order(series_df, ["sensor"], ["reported_at", "summary_id"])


def build_sensor_sequences(reports: DataFrame, field: str) -> Sequences:
    """Return the :func:`get_daily_series` of ``field``, ordered with :func:`order_by_report_time`."""
    return order_by_report_time(get_daily_series(reports, field))


def latest_daily(reports: DataFrame, *fields: str) -> DataFrame:
    """Return each sensor's summary, meaning its last daily report to arrive, with the named fields.

    Partial aggregation emits one report per sensor per task, so a high-volume sensor causes no skew.
    However, files in arrival order contain each sensor about once, so it barely reduces the shuffle.
    When many fields are requested, the latest rows are therefore located first and the rest are filtered
    out without being shuffled. Streaming input is also supported, in a single pass.
    An existing ``ROW_ADDRESS_COLUMN`` is reused, in which case ``reports`` may be a union of several scans.
    """
    if len(fields) > _NARROW_PARSE_MAX_FIELDS and not reports.isStreaming:
        addressed = (
            Addressed(reports)
            if ROW_ADDRESS_COLUMN in reports.columns
            else Addressed.of(reports)
        )
        daily_df = with_fields(addressed.rows, "sensor", "report_type").filter(IS_DAILY)
        # Break ties by row address so that a retried task picks the same duplicate of a report.
        latest_address = F.max(F.struct("summary_id", ROW_ADDRESS_COLUMN))[
            ROW_ADDRESS_COLUMN
        ].alias(ROW_ADDRESS_COLUMN)
        reports = addressed.at(daily_df.groupBy("sensor").agg(latest_address))
    return get_latest_per_sensor(
        with_fields(reports, "sensor", "report_type", *fields).filter(IS_DAILY), *fields
    )


def get_latest_per_sensor(parsed_df: DataFrame, *fields: str) -> DataFrame:
    """Return the parsed report with the highest ``summary_id`` for each sensor."""
    latest_report = F.max_by(
        F.struct("summary_id", "reported_at", *fields), "summary_id"
    ).alias("last")
    return parsed_df.groupBy("sensor").agg(latest_report).select("sensor", "last.*")


def with_summary(fleet: DataFrame, reports: DataFrame, *fields: str) -> DataFrame:
    """Add the named fields from each position's latest daily report, or nulls if it has none."""
    return join_summary(fleet, latest_daily(reports, *fields), "sensor")


def with_readings(rows: DataFrame, settings: Settings) -> DataFrame:
    """Convert ``READING_FIELDS`` to ``READING_COLUMNS`` in the report's display format, without rounding.

    Missing firmware becomes "undefined" and sets ``firmware_missing``. A missing forecast defaults to
    the Unix epoch. A missing or malformed number stays null, so that no rule fires on it.
    """
    forecast = F.col("forecast_ms")
    if not settings.missing_forecast_as_null:
        forecast = F.when(F.col("has_forecast"), forecast).otherwise(0)
    return rows.withColumns(
        {
            "firmware": format_firmware_name(F.col("firmware"), settings.labels),
            "firmware_missing": ~has_letter(F.col("firmware")),
            "rssi": _scale_rssi(F.col("rssi"), settings),
            # A window of n samples gives n / 2 spectral lines.
            "spectral_window": truncating_div(F.col("spectral_window"), 2),
            "battery_forecast_at": epoch_minute_to_local_time(
                millis_to_epoch_minute(forecast), settings
            ),
        }
    )


def with_rounding(rows: DataFrame) -> DataFrame:
    """Round the measure columns that are present for display, and fill a null ``rssi`` with 0."""
    display_columns = {
        name: round_half_even(F.col(name), scale)
        for name, scale in DISPLAY_DECIMALS.items()
    }
    display_columns["rssi"] = F.coalesce("rssi", F.lit(0.0))
    return rows.withColumns(
        {
            name: display_columns[name]
            for name in rows.columns
            if name in display_columns
        }
    )


def parse_typed_reports(reports: DataFrame, settings: Settings) -> DataFrame:
    """Add ``sensor``, ``report_type`` and the cleaned, rounded ``READING_COLUMNS``."""
    return (
        with_fields(reports, "sensor", "report_type", *READING_FIELDS)
        .transform(with_readings, settings)
        .transform(with_rounding)
    )


def _scale_rssi(rssi: Column, settings: Settings) -> Column:
    """Convert the signal level sent by old firmware to a percentage."""
    if settings.integer_rssi:
        is_level = rssi.between(-99, 999) & (F.rint(rssi) == rssi)
    else:
        is_level = rssi.between(0, 9.9) & (round_half_even(rssi, 1) == rssi)
    return F.when(is_level, rssi * 10).otherwise(rssi)
