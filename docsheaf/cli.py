"""Command-line interface: ``python -m docsheaf``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from docsheaf.errors import DocsheafError, SettingsError, check_choice
from docsheaf.jobs.registry import all_jobs
from docsheaf.plans.configured import ConfiguredJob
from docsheaf.runtime import build_session
from docsheaf.sources.store import Store

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except DocsheafError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "docsheaf", description="Document collections on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    override_kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}

    run_parser = subparsers.add_parser(
        "run", help="run a read, search and write job from settings"
    )
    run_parser.add_argument("--store", required=True, help="folder of the store")
    run_parser.add_argument("--settings", type=Path, help="JSON file of settings")
    run_parser.add_argument(
        "--set", help="a setting, such as write.id=trip_id", **override_kwargs
    )
    run_parser.set_defaults(command=_run_settings)

    job_parser = subparsers.add_parser("job", help="run a ready-made job")
    job_parser.add_argument("name")
    job_parser.add_argument("--data", required=True, help="folder of the input tables")
    job_parser.add_argument(
        "--result", help="new Parquet folder for the result; by default it is shown"
    )
    job_parser.add_argument(
        "--set", help="an argument of the job, such as out_dir=/lake", **override_kwargs
    )
    job_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _run_settings(arguments: argparse.Namespace) -> None:
    try:
        settings = (
            json.loads(arguments.settings.read_text("utf-8"))
            if arguments.settings
            else {}
        )
    except (OSError, ValueError) as error:
        raise SettingsError(f"cannot read {arguments.settings}: {error}") from error
    job = ConfiguredJob.from_settings(_apply_overrides(settings, arguments.set))
    report = job.run(Store(build_session(), arguments.store))
    print(json.dumps(report.counts()))


def _run_job(arguments: argparse.Namespace) -> None:
    jobs = all_jobs()
    options = _apply_overrides({}, arguments.set)
    check_choice("job", arguments.name, jobs)
    job = jobs[arguments.name]
    for name in options:
        check_choice("argument", name, list(inspect.signature(job).parameters)[2:])
    if "out_dir" in inspect.signature(job).parameters and "out_dir" not in options:
        log.warning(
            "without out_dir, the job writes to a work folder that may not outlast it"
        )
    result = job(build_session(), arguments.data, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _apply_overrides(settings: dict, overrides: Sequence[str]) -> dict:
    """Apply ``dotted.key=value`` overrides in place, parsing values as JSON where possible."""
    for override in overrides:
        name, separator, raw_value = override.partition("=")
        if not separator:
            raise SettingsError(f"expected NAME=VALUE, not {override!r}")
        *sections, key = name.split(".")
        section = settings
        for part in sections:
            section = section.setdefault(part, {})
        try:
            section[key] = json.loads(raw_value)
        except ValueError:
            section[key] = raw_value
    return settings
