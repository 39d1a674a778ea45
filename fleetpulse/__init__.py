"""PySpark health analytics for wireless sensor fleets."""

from fleetpulse.operators.problems import Action, Rule, RuleError
from fleetpulse.session import build_session
from fleetpulse.settings import Labels, Settings

__all__ = ["Action", "Labels", "Rule", "RuleError", "Settings", "build_session"]
