"""Evaluate problem rules, keep a stack of each position's four latest problems, and select an action."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import floor_div
from fleetpulse.functions.times import epoch_micros
from fleetpulse.settings import Labels
from fleetpulse.sources.schemas import create_empty_df

PROBLEM_SLOTS = ("problem", "problem_2", "problem_3", "problem_4")

_CANDIDATE_ACTIONS_TYPE = (
    "array<struct<priority: int, cause: string, action: string, site_visit: boolean>>"
)


class RuleError(ValueError):
    """Raised when a problem rule or an action cannot be applied."""


@dataclass(frozen=True)
class Rule:
    """Assign ``label`` to rows that satisfy ``condition``, a Column or SQL expression string."""

    condition: Column | str
    label: str

    def __post_init__(self) -> None:
        if not self.label:
            raise ValueError(
                "a rule needs a label, since an empty slot means no problem"
            )

    @property
    def fires(self) -> Column:
        return (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


class Action(NamedTuple):
    """The recommended action for a problem. Priority 1 is the most urgent."""

    priority: int
    action: str
    site_visit: bool


# Maps each problem label to its action.
Actions = Mapping[str, Action]


def validate_rules(rows: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise :class:`RuleError` if a rule's condition is not a valid row-level predicate on ``rows``."""
    empty_df = create_empty_df(rows.sparkSession, rows.schema)
    for rule in rules:
        try:
            empty_df.filter(rule.fires)
        except AnalysisException as error:
            reason = str(error).strip().splitlines()[0]
            raise RuleError(
                f"the rule {rule.label!r} cannot be applied: {reason}"
            ) from None


def get_referenced_columns(rows: DataFrame, rules: Sequence[Rule]) -> set[str]:
    """Return the lowercased columns of ``rows`` that the rules reference, as resolved by Spark's analyzer."""
    validate_rules(rows, rules)
    conditions_df = create_empty_df(rows.sparkSession, rows.schema).select(
        *(rule.fires for rule in rules)
    )
    attributes = conditions_df._jdf.queryExecution().analyzed().references().toSeq()
    return {attributes.apply(i).name().lower() for i in range(attributes.size())}


def with_clock(rows: DataFrame, as_of: Column) -> DataFrame:
    """Add the evaluation time as ``as_of`` and ``as_of_ms``, so that rules need not hard-code a date."""
    return rows.withColumns(
        {"as_of": as_of, "as_of_ms": floor_div(epoch_micros(as_of), 1000)}
    )


def get_possible_problems(rules: Sequence[Rule], labels: Labels) -> set[str]:
    """Return the labels that ``rules`` and outage attribution can assign."""
    return {labels.gateway_offline, *(rule.label for rule in rules)}


def validate_actions(actions: Actions, rules: Sequence[Rule], labels: Labels) -> None:
    """Raise :class:`RuleError` if an action's label can never be assigned, for example due to a typo."""
    if unknown_labels := sorted(actions.keys() - get_possible_problems(rules, labels)):
        raise RuleError(
            f"the actions for {unknown_labels} cannot be applied: no rule gives such a label"
        )


def without_problems(rows: DataFrame, labels: Labels) -> DataFrame:
    """Initialize the problem slots: the top one to normal and the other three to empty.

    ``fired`` accumulates every detected problem, including those no longer in a slot.
    """
    top_slot, *lower_slots = PROBLEM_SLOTS
    slots = {top_slot: F.lit(labels.normal), **dict.fromkeys(lower_slots, F.lit(""))}
    return rows.withColumns({**slots, "fired": F.array().cast("array<string>")})


def push_problems(rows: DataFrame, rules: Sequence[Rule], labels: Labels) -> DataFrame:
    """Push the label of every rule that fires onto the problem slots, in rule order.

    "Normal" and "disconnected" only mean that no cause is known, so a push replaces them. Otherwise
    the existing problems are deduplicated and shifted down, and the oldest is dropped on overflow.
    Conditions are evaluated against the slots as they were before this call.
    """
    if not rules:
        return rows
    validate_rules(rows, rules)
    num_lower_slots = len(PROBLEM_SLOTS) - 1

    def push(stack: Column, label: Column) -> Column:
        tail = F.when(
            stack[0].isin(labels.normal, labels.disconnected),
            F.slice(stack, 2, num_lower_slots),
        ).otherwise(
            F.slice(F.array_distinct(F.array_remove(stack, "")), 1, num_lower_slots)
        )
        return F.concat(F.array(label), tail)

    # A fold keeps the plan size linear in the number of rules; nested conditions would double it per rule.
    fired_labels = F.array_compact(
        F.array(*(F.when(rule.fires, rule.label) for rule in rules))
    )
    stack = F.aggregate("_fired", F.array(*PROBLEM_SLOTS).cast("array<string>"), push)
    slots = {
        slot: F.coalesce(F.get("_stack", i), F.lit(""))
        for i, slot in enumerate(PROBLEM_SLOTS)
    }
    return (
        rows.withColumn("_fired", fired_labels)
        .withColumn("_stack", stack)
        .withColumns({**slots, "fired": F.concat("fired", "_fired")})
        .drop("_fired", "_stack")
    )


def blame_gateway(rows: DataFrame, labels: Labels) -> DataFrame:
    """Set the top problem of ``explained`` positions to gateway offline, as the sensor is not at fault."""
    outage_label = F.when(F.col("explained"), labels.gateway_offline)
    return rows.withColumns(
        {
            "problem": F.coalesce(outage_label, "problem"),
            "fired": F.array_append("fired", outage_label),
        }
    )


def with_findings(rows: DataFrame) -> DataFrame:
    """Add ``findings``: all detected problems, deduplicated and sorted, including those not in a slot."""
    return rows.withColumn(
        "findings", F.sort_array(F.array_distinct(F.array_compact("fired")))
    )


def with_action(rows: DataFrame, actions: Actions) -> DataFrame:
    """Add ``priority``, ``cause``, ``action`` and ``site_visit`` for the most urgent detected problem.

    Every problem in ``fired`` is considered, so an additional fault never makes a position less urgent.
    """
    candidate_actions = (
        F.when(
            F.array_contains("fired", problem),
            F.struct(
                F.lit(action.priority).alias("priority"),
                F.lit(problem).alias("cause"),
                F.lit(action.action).alias("action"),
                F.lit(action.site_visit).alias("site_visit"),
            ),
        )
        for problem, action in actions.items()
    )
    most_urgent = F.array_min(F.array(*candidate_actions).cast(_CANDIDATE_ACTIONS_TYPE))
    return rows.withColumn("urgent", most_urgent).select(*rows.columns, "urgent.*")
