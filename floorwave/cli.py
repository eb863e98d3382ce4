"""CLI entry point: ``python -m floorwave JOB DATA_DIR [options]``. Options map to the job's keyword-only parameters."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from floorwave.plans import (
    analysis,
    auditing,
    coverage,
    fieldwork,
    heatmaps,
    ingest,
    learning,
    live,
    radio,
    reporting,
    trends,
)
from floorwave.runtime import RESULTS_DIR_CONF, default_settings
from floorwave.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = discover_jobs(
    ingest,
    analysis,
    reporting,
    coverage,
    heatmaps,
    fieldwork,
    trends,
    radio,
    auditing,
    live,
    learning,
)

OPTION_HELP = {
    "output": f"the folder to write to; a new one under {RESULTS_DIR_CONF} if left out",
    "network": "the name of the network to look at",
    "bssid": "the address of the access point to look at",
    "weak": "a point is weak below this signal",
    "blind": "a point is blind below this signal",
    "std": "a point is unstable above this mean deviation",
    "mode": "how access points are combined: max or mean",
    "attribution": "own, or carry to name networks as older scanners did",
    "batches": "how many batches to split the work into",
    "files_per_batch": "the most files in one micro-batch; all that have arrived if left out",
    "every": "keep running at this interval, such as '1 minute'; stop when caught up if left out",
    "with_open": "also return the sessions that more records may still join",
    "survey": "run the survey stage",
    "analysis": "run the analysis stage",
    "site_id": "the site to file the log under",
    "count": "the length of each list",
    "gap_seconds": "a longer pause ends a visit",
    "min_share": "the least share of all records",
    "reach": "the distance that a new access point serves",
    "clusters": "the number of clusters",
    "shards": "the number of shards",
    "sample_rows": "the most rows that a model is fitted on",
    "vocabulary": "a file of byte-level BPE ranks",
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Run the selected job, then show the first rows of its result or save it as Parquet."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("floorwave").setLevel(logging.INFO)
    job = jobs[args.job]
    spark = spark or build_session(args.master)
    with default_settings(
        spark, {RESULTS_DIR_CONF: spark.conf.get("spark.sql.warehouse.dir")}
    ):
        result = job(spark, args.data_dir, **_resolve_options(job, vars(args)))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="floorwave", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show if it is not saved",
        )
        for param in _get_keyword_params(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    option_type = next(iter(typing.get_args(annotation)), annotation)
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": option_type}
    )
    help_text = OPTION_HELP.get(name, "") + (
        "" if default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _resolve_options(job: Job, args: dict[str, object]) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(param.default):
            return type(param.default)(
                **{name: args[name] for name in vars(param.default)}
            )
        return args[param.name]

    return {param.name: resolve_value(param) for param in _get_keyword_params(job)}


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]
