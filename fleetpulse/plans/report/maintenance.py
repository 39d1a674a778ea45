"""Default rules that produce a diagnosis and a recommended action for every position."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.problems import (
    PROBLEM_SLOTS,
    Action,
    Actions,
    Rule,
    get_possible_problems,
)
from fleetpulse.plans.report.health import diagnose_fleet, read_report_sources
from fleetpulse.plans.report.layout import ACTION_COLUMNS
from fleetpulse.settings import DAY, DEFAULTS, MILLISECOND, Labels, Settings

UNKNOWN_FIRMWARE = "Firmware desconhecido"
HIGH_DRAIN = "Consumo elevado"
BATTERY_END_OF_LIFE = "Bateria no fim"
WEAK_SIGNAL = "Sinal fraco"
PROBE_FAULT = "Sonda com defeito"
LOW_BATTERY = "Bateria baixa"
NEVER_REPORTED = "Nunca transmitiu"
LIGHT_FAULT = "Luminária com defeito"
OVERHEATING = "Superaquecimento"


def build_sensor_rules(settings: Settings) -> list[Rule]:
    """Return the sensor fault rules in ascending severity, so the most severe match takes the top slot.

    The silence rule is applied first, so it is shown only when no other rule identifies a cause.
    """
    return [
        Rule("silent", settings.labels.disconnected),
        Rule(
            "NOT silent AND summary_id IS NOT NULL AND firmware_missing",
            UNKNOWN_FIRMWARE,
        ),
        Rule("NOT silent AND consumption > 0.15", HIGH_DRAIN),
        # The probes operate from -55 to 125 degrees and report -127 when their wire is cut.
        Rule("NOT silent AND temperature NOT BETWEEN -55 AND 125", PROBE_FAULT),
        Rule(
            f"forecast_ms BETWEEN 1 AND as_of_ms + {30 * DAY // MILLISECOND}",
            BATTERY_END_OF_LIFE,
        ),
        Rule("rssi < -90", WEAK_SIGNAL),
        # Zero volts means that the voltage was not measured.
        Rule("voltage > 0 AND voltage < 2.9", LOW_BATTERY),
        Rule("last_signal_at IS NULL", NEVER_REPORTED),
    ]


# Faults of the monitored asset. Applied after outage attribution so that an outage cannot mask them.
ASSET_RULES = (
    Rule("aged_fault_since IS NOT NULL", LIGHT_FAULT),
    Rule("NOT silent AND temperature > 60 AND temperature <= 125", OVERHEATING),
)


def build_default_actions(labels: Labels) -> dict[str, Action]:
    """Map each problem that the default rules can produce to its recommended action."""
    return {
        OVERHEATING: Action(1, "Inspecionar o equipamento", True),
        labels.gateway_offline: Action(2, "Restabelecer o gateway", False),
        LIGHT_FAULT: Action(3, "Reparar a luminária", True),
        NEVER_REPORTED: Action(4, "Refazer a ativação", True),
        LOW_BATTERY: Action(5, "Trocar a bateria", True),
        labels.disconnected: Action(6, "Verificar o sensor no local", True),
        PROBE_FAULT: Action(7, "Substituir o sensor", True),
        WEAK_SIGNAL: Action(8, "Reposicionar o sensor ou o gateway", True),
        BATTERY_END_OF_LIFE: Action(9, "Programar a troca da bateria", False),
        HIGH_DRAIN: Action(10, "Aumentar o intervalo de coleta", False),
        UNKNOWN_FIRMWARE: Action(11, "Atualizar o firmware", False),
    }


def house_rules(
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] | None = None,
    late_rules: Sequence[Rule] = ASSET_RULES,
    actions: Actions | None = None,
) -> dict[str, Any]:
    """Return the rule and action keyword arguments for report jobs, using defaults for any not provided."""
    early_rules = build_sensor_rules(settings) if early_rules is None else early_rules
    if not actions:
        possible_problems = get_possible_problems(
            [*early_rules, *late_rules], settings.labels
        )
        actions = {
            label: action
            for label, action in build_default_actions(settings.labels).items()
            if label in possible_problems
        }
    return {"early_rules": early_rules, "late_rules": late_rules, "actions": actions}


def maintenance_actions(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] | None = None,
    late_rules: Sequence[Rule] = ASSET_RULES,
    actions: Actions | None = None,
) -> DataFrame:
    """Diagnose every active position and recommend the most urgent action for its problems.

    ``cause`` is the problem that the action addresses, and ``site_visit`` indicates whether an on-site
    visit is required. Both are null when no action is needed. The cause may be a problem that does
    not appear in the four problem slots, such as silence on a sensor that also had a weak signal.
    ``findings`` lists every problem.
    """
    tables = read_report_sources(spark, source, with_rules=True)
    report_df = diagnose_fleet(
        tables, settings, **house_rules(settings, early_rules, late_rules, actions)
    )
    id_columns = ("position_id", "facility_id", "asset_id", "qr_code")
    return report_df.select(*id_columns, *PROBLEM_SLOTS, "findings", *ACTION_COLUMNS)


def facility_work_orders(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    early_rules: Sequence[Rule] | None = None,
    late_rules: Sequence[Rule] = ASSET_RULES,
    actions: Actions | None = None,
) -> DataFrame:
    """Aggregate the recommended actions into one work order per facility and type of work.

    ``step`` is the order in which a crew should complete a facility's work orders, most urgent first.
    """
    priority_window = Window.partitionBy("facility_id").orderBy("priority", "cause")
    return (
        maintenance_actions(spark, source, settings, early_rules, late_rules, actions)
        .groupBy("facility_id", "priority", "cause", "action", "site_visit")
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct("asset_id").alias("assets"),
        )
        .withColumn("step", F.count("action").over(priority_window).cast("int"))
        .filter("step > 0")
    )
