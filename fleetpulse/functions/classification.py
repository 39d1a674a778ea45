"""Business rules for classifying sensors, installers and companies."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.text import capitalize_words, strip_whitespace
from fleetpulse.settings import Settings

# Catalog names of the generic bus adapter and of the only product with hardware generations.
MODBUS_TYPE = "Mod Bus"
VIBRATION_TYPE = "Vibração e temperatura"

# Catalog ids that together identify the product variant.
VARIANT_BOARD_TYPE_ID = 5
VARIANT_SENSOR_TYPE_ID = 1

# ASCII file, group, record and unit separators, treated as whitespace when trimming a note.
_SEPARATORS = r"\x1C-\x1F"


def first_matching_label(
    cases: Iterable[tuple[Column, str]], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching ``(condition, label)`` pair, or ``otherwise`` if none match."""
    return F.coalesce(
        *(F.when(condition, label) for condition, label in cases), F.lit(otherwise)
    )


def classify_measure_type(label: Column, settings: Settings) -> Column:
    """Classify a measure by keywords in its label. Matching is case-insensitive but accent-sensitive."""
    lower_label = F.lower(label)
    keywords = settings.vocabulary.measure_keywords
    cases = (
        (lower_label.contains(word.lower()), name)
        for name, words in keywords.items()
        for word in words
    )
    return first_matching_label(cases, settings.labels.other_type)


def classify_sensor_version(
    sensor_type: Column, hardware: Column, firmware: Column, settings: Settings
) -> Column:
    """Return a vibration sensor's generation. Older generations are distinguishable only by firmware."""
    return (
        F.when(~sensor_type.eqNullSafe(VIBRATION_TYPE), settings.labels.undefined)
        .when(hardware == "1.3", "1.3")
        .when(firmware.isin(*settings.vocabulary.newer_firmware), "1.2")
        .otherwise("1.1")
    )


def classify_deployment_party(user_role: Column, settings: Settings) -> Column:
    """Determine which party installed a sensor from the role of the user who activated it."""
    return (
        F.when(user_role.isin(*settings.vocabulary.maker_roles), settings.labels.maker)
        .when(
            user_role.isin(*settings.vocabulary.customer_roles),
            settings.labels.customer,
        )
        .otherwise(settings.labels.representative)
    )


def extract_portfolio(note: Column, settings: Settings) -> Column:
    """Extract the account portfolio named in a company note."""
    lower_note = F.lower(note)
    cases = (
        (lower_note.contains(name.lower()), name)
        for name in settings.vocabulary.portfolios
    )
    return first_matching_label(cases, settings.labels.empty)


def extract_note_remark(note: Column, settings: Settings) -> Column:
    """Return a company note in title case, with portfolio names and commas removed."""
    remark = F.lower(note)
    for phrase in (*settings.vocabulary.portfolios, ","):
        remark = F.replace(remark, F.lit(phrase.lower()))
    cleaned_remark = capitalize_words(
        F.nullif(strip_whitespace(remark, also=_SEPARATORS), F.lit(""))
    )
    return F.coalesce(cleaned_remark, F.lit(settings.labels.empty))
