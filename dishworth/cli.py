"""Command-line interface for running a job by name."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from dishworth import plans, streaming
from dishworth.operators.splitting import SplitRatios
from dishworth.plans import steps
from dishworth.session import build_session
from dishworth.storage.tables import StoredTable
from dishworth.streaming import runner

Job = Callable[..., DataFrame]


def available_jobs() -> dict[str, Job]:
    """Discover the public functions of the job modules and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            if module not in (steps, runner):
                jobs |= get_module_jobs(module)
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    defined = {
        name: job
        for name, job in functions.items()
        if job.__module__ == module.__name__
    }
    return {name: job for name, job in defined.items() if not name.startswith("_")}


def parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse `NAME=VALUE` settings into keyword arguments for `job`.

    Values are parsed as JSON, falling back to plain strings. A JSON object overrides fields of a
    dataclass default.
    """
    parameters = inspect.signature(job).parameters
    options = list(parameters)[2:]
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in options:
            raise ValueError(f"{job.__name__} has no option {name!r}; it has {options}")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        default = parameters[name].default
        if isinstance(default, SplitRatios):
            value = (
                SplitRatios(*value) if isinstance(value, list) else SplitRatios(value)
            )
        elif dataclasses.is_dataclass(default):
            value = dataclasses.replace(default, **value)
        elif parameters[name].annotation in (str, str | None):
            value = raw_value
        kwargs[name] = value
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or available_jobs()
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="dishworth",
        description="Run a job and show the first rows of its result.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("data_dir", metavar="DATA", help="the folder of input tables")
    parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="options of the job"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.add_argument(
        "--save", metavar="TABLE", help="also store the result as this table"
    )
    parser.add_argument("--show", type=int, default=20, metavar="ROWS")
    args = parser.parse_intermixed_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.settings)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("dishworth").setLevel(logging.INFO)
    spark = build_session(f"dishworth {args.job}", args.master)
    result = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result = StoredTable(spark, args.save).write(result).read()
    if args.show:
        result.show(args.show)
