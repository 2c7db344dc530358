"""Command-line entry point. Run `python -m cohortloom --help`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortloom import jobs
from cohortloom.plans.raw_import import import_extract
from cohortloom.plans.stages import StoredStudy
from cohortloom.session import build_session
from cohortloom.settings import CANCER_TYPES, StudySettings
from cohortloom.sources.outputs import write_table
from cohortloom.sources.raw_extract import RawExtract


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the modules in `cohortloom.jobs`, keyed by name."""
    module_infos = (
        info
        for info in pkgutil.iter_modules(jobs.__path__)
        if not info.ispkg and not info.name.startswith("_")
    )
    modules = [
        importlib.import_module(f"{jobs.__name__}.{info.name}") for info in module_infos
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Matched cohorts and event timelines on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "import", help="convert a raw extract into the input tables"
    )
    subparser.add_argument(
        "extract", help="TOML file with a folder or pattern for each kind of raw file"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--cancer-types",
        nargs="*",
        default=CANCER_TYPES,
        help="the 0/1 columns of the case list",
    )
    subparser.set_defaults(action=_import)

    subparser = subparsers.add_parser("run", help="run the stages of a study")
    subparser.add_argument(
        "settings", help="TOML file with the study's folders and design"
    )
    subparser.add_argument(
        "--stage",
        nargs="+",
        default=["all"],
        help="1, 2, 3, 3a, 3b, 3c, 4, 4a, 4b, 5 or all",
    )
    subparser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    subparser.set_defaults(action=_run)

    subparser = subparsers.add_parser(
        "job", help="run one job and store its result under <output_dir>/results"
    )
    subparser.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "settings", help="TOML file with the study's folders and design"
    )
    subparser.add_argument(
        "options",
        nargs="*",
        help="further arguments of the job in TOML, as 'subject_ids=[1, 2]'",
    )
    subparser.set_defaults(action=_job)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortloom").setLevel(logging.INFO)
    options.action(options)


def _import(options: argparse.Namespace) -> None:
    with open(options.extract, "rb") as file:
        folders = tomllib.load(file)
    import_extract(
        RawExtract(build_session(), folders, options.cancer_types), options.data_dir
    )


def _run(options: argparse.Namespace) -> None:
    StoredStudy(build_session(), StudySettings.from_toml(options.settings)).run(
        *options.stage, resume=options.resume
    )


def _job(options: argparse.Namespace) -> None:
    settings = StudySettings.from_toml(options.settings)
    job = discover_jobs()[options.name]
    available_kwargs = {
        "output_dir": settings.output_dir,
        "design": settings.design,
        "folders": settings.raw_folders,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    job_kwargs |= tomllib.loads("\n".join(options.options))
    write_table(
        job(build_session(), settings.data_dir, **job_kwargs),
        f"{settings.output_dir}/results/{options.name}",
    )


if __name__ == "__main__":
    main()
