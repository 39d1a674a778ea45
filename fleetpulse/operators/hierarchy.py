"""Join measuring positions to the fleet hierarchy: position, board, asset, facility, company.

All joins here are many-to-one and have no join hints. These tables all grow with the fleet, so
Spark decides by size whether to broadcast them, and splits skewed keys in shuffle joins.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import classification
from fleetpulse.functions.documents import parse_first_measure
from fleetpulse.functions.numbers import truncating_div
from fleetpulse.functions.text import build_position_url, qr_code, format_yes_no
from fleetpulse.functions.times import epoch_minute, epoch_minute_to_local_time
from fleetpulse.operators.joins import get_lookup, filter_by_lookup_name, with_name
from fleetpulse.settings import DAY, MINUTE, Settings
from fleetpulse.sources.snapshot import Tables


def get_activated_positions(tables: Tables, settings: Settings) -> DataFrame:
    """Return visible, non-deleted positions on boards that have a serial number.

    The serial number is renamed to ``sensor``, and the :func:`with_signal` columns are added.
    """
    positions = (
        tables["positions"]
        .filter("deleted_at IS NULL AND visible")
        .drop("deleted_at", "visible")
    )
    boards = tables["boards"].filter("activator_id IS NOT NULL")
    return (
        positions.join(boards, "board_id")
        .withColumnsRenamed(
            {
                "name": "point",
                "activator_id": "sensor",
                "count_acquisitions": "acquisition_count",
            }
        )
        .transform(with_signal, settings.last_silent_minute)
    )


def with_signal(positions: DataFrame, last_silent_minute: Column | int) -> DataFrame:
    """Add the columns derived from each position's last signal, including its reported ``voltage``.

    ``signal_minute`` and ``activated_minute`` are epoch minutes, and ``lifetime_days`` is the number
    of whole days between them. ``silent`` is also true for positions that never sent a signal.
    """
    lifetime_minutes = F.col("signal_minute") - F.col("activated_minute")
    return positions.withColumns(
        {
            "signal_minute": epoch_minute(F.col("last_acquisition_date")),
            "activated_minute": epoch_minute(F.col("updated_at")),
            "voltage": F.nanvl("battery_voltage", F.lit(None)),
        }
    ).withColumns(
        {
            "silent": F.coalesce(
                F.col("signal_minute") <= last_silent_minute, F.lit(True)
            ),
            "lifetime_days": F.when(lifetime_minutes < 0, 0).otherwise(
                truncating_div(lifetime_minutes, DAY // MINUTE)
            ),
        }
    )


def in_reported_company(rows: DataFrame, tables: Tables) -> DataFrame:
    """Join rows to their facility and company via ``facility_id``, keeping only reportable companies."""
    facilities = tables["facilities"].withColumnsRenamed(
        {"name": "facility", "tenant_id": "company_id"}
    )
    return rows.join(facilities, "facility_id").join(
        _get_reportable_companies(tables), "company_id"
    )


def get_live_fleet(tables: Tables, settings: Settings) -> DataFrame:
    """Return the positions covered by fleet reports, joined to their asset, facility and company.

    Sensors on deleted assets are included because they still transmit.
    """
    assets = tables["assets"].drop("deleted_at").withColumnRenamed("name", "asset")
    return in_reported_company(
        get_activated_positions(tables, settings).join(assets, "asset_id"), tables
    )


def count_positions_by_company(
    tables: Tables, settings: Settings, **conditions: Column
) -> DataFrame:
    """Count ``facilities`` and the positions matching each condition, per company in :func:`get_live_fleet`.

    Aggregating before the facility and company joins leaves one row per key on both sides, which
    avoids skew regardless of session configuration.
    """
    return (
        get_activated_positions(tables, settings)
        .join(tables["assets"].select("asset_id", "facility_id"), "asset_id")
        .groupBy("facility_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .join(tables["facilities"], "facility_id")
        .groupBy(F.col("tenant_id").alias("company_id"))
        .agg(
            F.count("*").alias("facilities"),
            *(F.sum(name).alias(name) for name in conditions)
        )
        .join(_get_reportable_companies(tables), "company_id")
    )


def with_location_details(
    fleet: DataFrame, lookups: DataFrame, settings: Settings
) -> DataFrame:
    """Add the columns used to locate a sensor: asset type, sector, representative, UUID, QR code and link."""
    return (
        fleet.transform(with_name, lookups, "sys_asset_type", "asset_type")
        .transform(with_name, lookups, "facility_sector", "sector")
        .transform(with_name, lookups, "representative", "representative")
        .withColumns(
            {
                "uuid": F.col("sensor"),
                "qr_code": qr_code(F.col("sensor")),
                "link": build_position_url(F.col("position_id"), settings.link_base),
            }
        )
    )


def with_connectivity(fleet: DataFrame, settings: Settings) -> DataFrame:
    """Add ``connected`` and the local times ``activated_at`` and ``last_signal_at``."""
    return fleet.withColumns(
        {
            "connected": format_yes_no(~F.col("silent"), settings.labels),
            "activated_at": epoch_minute_to_local_time(
                F.col("activated_minute"), settings
            ),
            "last_signal_at": epoch_minute_to_local_time(
                F.col("signal_minute"), settings
            ),
        }
    )


def get_fleet_with_sensor_type(tables: Tables, settings: Settings) -> DataFrame:
    """Return :func:`get_live_fleet` with each position's ``sensor_type``.

    The type is the catalogue name, with two exceptions: Modbus adapters are classified by their
    ``measure_label``, and one combination of board type and sensor type is a separate product variant.
    """
    lookups = tables["lookups"]
    sensor_types = get_lookup(lookups, "sys_sensor_type", "catalogue_type").withColumn(
        "variant_sensor",
        F.col("sys_sensor_type_id") == classification.VARIANT_SENSOR_TYPE_ID,
    )
    board_types = get_lookup(lookups, "sys_board_type", "name").select(
        "sys_board_type_id",
        (F.col("sys_board_type_id") == classification.VARIANT_BOARD_TYPE_ID).alias(
            "variant_board"
        ),
    )
    is_adapter = F.col("catalogue_type") == classification.MODBUS_TYPE
    # Extract the label before the hierarchy joins to avoid shuffling the JSON details column.
    positions = (
        tables["positions"]
        .join(sensor_types, "sys_sensor_type_id", "left")
        .withColumn("measure_label", F.when(is_adapter, _measure_label_expr()))
    )
    sensor_type = (
        F.when(
            F.col("variant_sensor") & F.col("variant_board"),
            settings.labels.variant_type,
        )
        .when(
            is_adapter,
            classification.classify_measure_type(F.col("measure_label"), settings),
        )
        .otherwise(F.col("catalogue_type"))
    )
    return (
        get_live_fleet({**tables, "positions": positions}, settings)
        .join(board_types, "sys_board_type_id", "left")
        .withColumn("sensor_type", sensor_type)
    )


def with_installer(
    fleet: DataFrame, app_users: DataFrame, settings: Settings
) -> DataFrame:
    """Add the user who activated the board, and derive ``deployed_by`` from that user's profile."""
    installers = app_users.withColumnsRenamed(
        {"user_id": "updated_by", "name": "activated_by", "profile": "user_profile"}
    ).drop("representative_id")
    return fleet.join(installers, "updated_by", "left").withColumn(
        "deployed_by",
        classification.classify_deployment_party(F.col("user_profile"), settings),
    )


def get_users_with_representative(tables: Tables) -> DataFrame:
    """Return users with the name of the representative they work for, which may differ from the customer's."""
    return with_name(
        tables["app_users"], tables["lookups"], "representative", "user_representative"
    )


def with_portfolio_columns(companies: DataFrame, settings: Settings) -> DataFrame:
    """Split each company's note into ``portfolio`` and ``company_note``."""
    note = F.col("complement")
    return companies.withColumns(
        {
            "portfolio": classification.extract_portfolio(note, settings),
            "company_note": classification.extract_note_remark(note, settings),
        }
    )


def get_sensor_asset_pairs(tables: Tables) -> DataFrame:
    """Return ``(sensor, asset_id)`` for every board that has both. Serial numbers are not unique across boards."""
    return tables["boards"].selectExpr("activator_id AS sensor", "asset_id").dropna()


def get_sensor_facility_pairs(tables: Tables) -> DataFrame:
    """Return ``(sensor, facility_id)`` for every board that has both, including soft-deleted records."""
    return (
        get_sensor_asset_pairs(tables)
        .join(tables["assets"], "asset_id")
        .select("sensor", "facility_id")
        .dropna()
    )


def get_adapter_positions(tables: Tables) -> DataFrame:
    """Return all Modbus adapter positions, live or not. Only their labels identify what they measure."""
    return filter_by_lookup_name(
        tables["positions"],
        tables["lookups"],
        "sys_sensor_type",
        classification.MODBUS_TYPE,
    )


@cache
def _measure_label_expr() -> Column:
    """Return the measure label expression. Cached because building it takes hundreds of JVM calls."""
    return parse_first_measure(F.col("details"))["label"]


def _get_reportable_companies(tables: Tables) -> DataFrame:
    return (
        tables["companies"]
        .filter("NOT skip_metrics")
        .withColumnRenamed("name", "company")
    )
