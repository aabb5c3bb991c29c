"""Run a job from the command line: ``python -m tickloom JOB --data DIR [--out DIR] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom import plans, runtime
from tickloom.sources.logs import append_log, make_run_timestamp

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in :mod:`tickloom.plans` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and required == ["spark", "data_dir"]
                and not module.__name__.endswith(".inputs")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _apply_override(default: object, value: object) -> object:
    """Override a parameter's default with a JSON value, merging dataclasses and mappings recursively."""
    if isinstance(value, dict) and dataclasses.is_dataclass(default):
        return dataclasses.replace(
            default,
            **{k: _apply_override(getattr(default, k), v) for k, v in value.items()},
        )
    if isinstance(value, dict) and isinstance(default, Mapping):
        return {
            **default,
            **{k: _apply_override(default.get(k), v) for k, v in value.items()},
        }
    return value


def parse_job_arguments(
    job: Job, overrides: Sequence[str], out_dir: str | None
) -> dict:
    """Parse ``NAME=VALUE`` overrides into keyword arguments for a job. Values may be JSON or plain strings."""
    parameters = inspect.signature(job).parameters
    kwargs = {"out_dir": out_dir} if "out_dir" in parameters else {}
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it takes {', '.join(list(parameters)[2:])}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        kwargs[name] = _apply_override(parameters[name].default, value)
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """List the available jobs, or run one and show or write its result."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market time-series analytics on Spark."
    )
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="JOB", help="leave out to list the jobs"
    )
    parser.add_argument("--data", help="the folder of the input tables")
    parser.add_argument(
        "--out",
        help="the folder for the result and the job's tables; without it, rows are shown",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:28} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    if args.data is None:
        parser.error("--data is required to run a job")

    job = jobs[args.job]
    result = job(
        runtime.get_session(), args.data, **parse_job_arguments(job, args.set, args.out)
    )
    if args.out:
        append_log(result, f"{args.out}/results/{args.job}/run={make_run_timestamp()}")
    else:
        result.show(truncate=False)
