"""Run configuration: the reference time, timeouts and report labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@dataclass(frozen=True)
class Labels:
    """Display labels used in reports. The dashboards are in Portuguese."""

    yes: str = "Sim"
    no: str = "Não"
    undefined: str = "Indefinido"
    empty: str = "Vazio"
    other_type: str = "Outro"
    variant_type: str = "Variante EX"
    maker: str = "Fabricante"
    customer: str = "Cliente"
    representative: str = "Representante"
    normal: str = "Normal"
    disconnected: str = "Desconectado"
    gateway_offline: str = "Gateway Offline"


@dataclass(frozen=True)
class Vocabulary:
    """Keywords and codes in the source data used to classify sensors, installers and companies."""

    # Label keywords that identify a bus adapter's measurement type, in order of precedence.
    measure_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "Vazão / Hidrômetro": ("vazão", "velocidade", "volume", "consumo"),
            "Nível": ("nível",),
            "ON/OFF": ("status",),
            "Pressão": ("pressão",),
            "Temperatura Mod Bus": ("temperatura",),
            "Multimedidor": ("tensão", "totalizador", "corrente"),
        }
    )
    # Firmware versions that identify a vibration sensor as generation 1.2 or later.
    newer_firmware: Sequence[str] = ("FwC-1.7", "FwC-1.6", "FwC-1.7-rc0")
    # Role codes for customer and manufacturer staff.
    customer_roles: Sequence[str] = (
        "CLIENTE_MASTER_VIEW",
        "CLIENTE_MASTER",
        "CLIENTE_COMUM",
        "MESA_ANALISTA",
    )
    maker_roles: Sequence[str] = ("MESA_MASTER", "EXECUTIVO_MASTER")
    # Account portfolios as sales staff write them in a company's note, in order of precedence.
    portfolios: Sequence[str] = ("Carteira 1", "Carteira 2", "Carteira 3", "Carteira")


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. No job reads the system clock, so runs are reproducible.

    Attributes:
        as_of: The UTC reference time for freshness checks. Defaults to the sample snapshot's
            timestamp; production runs pass the timestamp of their own snapshot.
        utc_offset: Local time minus UTC, fixed year-round.
        sensor_timeout: A sensor is silent once its last signal is at least this old.
        gateway_timeout: A gateway is offline once its last heartbeat is older than this.
        outage_window: Sensors that stopped at most this long before or after an outage are
            attributed to it.
        fault_age_days: Open faults count as aged if created by midnight UTC this many days ago.
        fault_asset_type: The asset type whose aged faults are tracked.
        fault_diagnostic: The diagnostic text that identifies those faults.
        link_base: Base URL of the web application that position links point to.
        integer_rssi: Multiply integer signal values from -99 to 999 by ten instead of reporting
            the levels 0.0 to 9.9, to match dashboards that receive only integers.
        missing_forecast_as_null: Show a missing battery forecast as null, not as epoch zero.
    """

    as_of: datetime = datetime(2024, 1, 31, 1, 0)
    utc_offset: timedelta = -3 * HOUR
    sensor_timeout: timedelta = 3 * HOUR
    gateway_timeout: timedelta = 30 * MINUTE
    outage_window: timedelta = 12 * HOUR
    fault_age_days: int = 5
    fault_asset_type: str = "Luminária Pública"
    fault_diagnostic: str = "Provável defeito na Luminária"
    link_base: str = "https://example.com"
    integer_rssi: bool = False
    missing_forecast_as_null: bool = False
    labels: Labels = Labels()
    vocabulary: Vocabulary = field(default_factory=Vocabulary)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a UTC time without a zone")
        if self.utc_offset % MINUTE:
            raise ValueError("utc_offset must be a whole number of minutes")
        for name in ("sensor_timeout", "gateway_timeout", "outage_window"):
            if getattr(self, name) < MINUTE:
                raise ValueError(f"{name} must be at least one minute")

    @property
    def last_silent_minute(self) -> int:
        """Cutoff in epoch minutes: a sensor last seen at or before it is silent."""
        return (self.as_of - self.sensor_timeout - EPOCH) // MINUTE

    @property
    def first_online_minute(self) -> int:
        """Cutoff in epoch minutes: a gateway with a heartbeat at or after it is online."""
        return (self.as_of - self.gateway_timeout - MICROSECOND - EPOCH) // MINUTE + 1

    @property
    def outage_window_minutes(self) -> int:
        return self.outage_window // MINUTE


DEFAULTS = Settings()
