"""Command-line interface: ``python -m fleetpulse JOB --source FOLDER --output FOLDER --as-of TIME``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.jobs import JOBS
from fleetpulse.operators.problems import Action, Rule
from fleetpulse.plans.loads.landing import extract_database
from fleetpulse.plans.report.maintenance import house_rules
from fleetpulse.session import build_session
from fleetpulse.settings import MINUTE, Labels, Settings, Vocabulary
from fleetpulse.sources.database import Database
from fleetpulse.sources.scratch import scratch_space
from fleetpulse.sources.stored import VersionedFolder, get_latest_version_paths
from fleetpulse.streaming.runner import Pace

# Job parameters that map directly to CLI options of the same name.
SIMPLE_CLI_OPTIONS = {
    "gateway_export": {"help": "JSON lines of the registry, to land as well"},
    "buckets": {"type": int, "help": "store positions and boards in this many buckets"},
    "keep_undeclared": {"action": "store_true", "help": "load unknown attributes too"},
    "incremental": {
        "action": "store_true",
        "help": "keep the summaries, and parse only new reports",
    },
    "reparse": {
        "action": "store_true",
        "help": "parse all reports, not only the new ones",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first UTC day to replay"},
    "last_day": {"type": date.fromisoformat, "help": "the last UTC day to replay"},
    "days_ahead": {"type": int, "help": "days to await an outcome"},
}
RULE_CONFIG_KEYS = {"rules", "early_rules", "late_rules"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the latest version path of each table it wrote."""
    options = build_parser().parse_args(argv)
    spark = build_session(options.master)
    existing_paths = get_latest_version_paths(spark, options.output)
    with scratch_space(spark):
        if options.job == extract_database.__name__:
            database = Database(**read_json(options.database))
            extract_database(
                spark, database, **build_job_kwargs(extract_database, options)
            )
        else:
            run_job(spark, options)
    for path in sorted(
        get_latest_version_paths(spark, options.output) - existing_paths
    ):
        print(path)


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and save its result. Jobs that write their own tables need ``--save-result`` to save it."""
    job = JOBS[options.job]
    job_kwargs = build_job_kwargs(job, options)
    result_df = job(spark, options.source, **job_kwargs)
    if "output" not in job_kwargs or options.save_result:
        with VersionedFolder(
            spark, f"{options.output}/results/{options.job}"
        ).new_version() as version:
            result_df.write.parquet(version.path)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="fleetpulse", description="Health analytics for a sensor fleet."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job in (*JOBS.values(), extract_database):
        description = inspect.getdoc(job).replace("``", "")
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        if "database" in parameters:
            subparser.add_argument(
                "--database", required=True, help="a JSON file with its url and options"
            )
        else:
            subparser.add_argument("--source", required=True, help="the folder to read")
        subparser.add_argument(
            "--output", required=True, help="the folder to write under"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if "settings" in parameters:
            subparser.add_argument(
                "--as-of",
                required=True,
                type=utc_time,
                help="an ISO time in UTC, or 'now'",
            )
            subparser.add_argument(
                "--config", help="a JSON file of settings, labels, rules and actions"
            )
        if "actions" in parameters:
            subparser.add_argument(
                "--house-rules",
                action="store_true",
                help="default to the built-in rules",
            )
        if "output" in parameters:
            subparser.add_argument(
                "--save-result",
                action="store_true",
                help="also store the returned rows",
            )
        for name, spec in SIMPLE_CLI_OPTIONS.items():
            if name in parameters:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameters[name].default,
                    **spec,
                )
        if "pace" in parameters:
            subparser.add_argument(
                "--every",
                help="keep running, with a batch this often, such as '5 minutes'",
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="the most files that a batch takes"
            )
    return parser


def build_job_kwargs(
    job: Callable[..., DataFrame], options: argparse.Namespace
) -> dict[str, Any]:
    """Build the keyword arguments for ``job`` from the parsed CLI options."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: getattr(options, name)
        for name in {"output", *SIMPLE_CLI_OPTIONS} & parameters.keys()
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(options.every, options.files_per_batch)
    if "settings" in parameters:
        config = read_json(options.config) if options.config else {}
        rules = parse_rules(config)
        if unsupported_keys := sorted(rules.keys() - parameters.keys()):
            raise SystemExit(
                f"{job.__name__} cannot apply the {' and '.join(unsupported_keys)} in {options.config}"
            )
        settings = parse_settings(
            {name: config[name] for name in config.keys() - rules.keys()}, options.as_of
        )
        if "actions" in parameters and options.house_rules:
            rules = house_rules(settings, **rules)
        job_kwargs |= {"settings": settings, **rules}
    return job_kwargs


def parse_rules(config: dict[str, Any]) -> dict[str, Any]:
    """Parse the rule lists and actions present in ``config``."""
    rules = {
        name: [Rule(**rule) for rule in config[name]]
        for name in RULE_CONFIG_KEYS & config.keys()
    }
    if "actions" in config:
        rules["actions"] = {
            problem: Action(**action) for problem, action in config["actions"].items()
        }
    return rules


def parse_settings(config: dict[str, Any], as_of: datetime) -> Settings:
    """Build ``Settings`` from a JSON config, with durations given in minutes."""
    duration_fields = {
        field.name for field in fields(Settings) if field.type is timedelta
    }
    values = {
        name: value * MINUTE if name in duration_fields else value
        for name, value in config.items()
    }
    values["labels"] = Labels(**config.get("labels", {}))
    values["vocabulary"] = Vocabulary(**config.get("vocabulary", {}))
    return Settings(as_of=as_of, **values)


def read_json(path: str) -> dict[str, Any]:
    """Read a JSON object from a local file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp or ``"now"`` into a naive UTC datetime."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
