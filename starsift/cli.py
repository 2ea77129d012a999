"""Command-line interface: ``python -m starsift <job> --data-dir <folder>``. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starsift import plans
from starsift.operators.cleaning import LANGUAGE_SETTING
from starsift.session import build_session
from starsift.sources.versioned import VersionedTable

# Option parsers, keyed by the leading type name in the parameter's annotation.
_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "Mapping": json.loads,
    "Sequence": json.loads,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions in ``starsift.plans``, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, job in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public_definition = (
                job.__module__ == module.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs().items()):
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir",
            help="write the result there, as a new version, instead of showing it",
        )
        subparser.add_argument(
            "--language",
            help="whose stop words and lemmas clean the texts; default: english",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{param.name.replace('_', '-')}"
            type_name = param.annotation.replace("[", " ").split()[0]
            if type_name == "bool":
                subparser.add_argument(option, action="store_true")
            elif type_name in _PARSERS:
                default = param.default
                subparser.add_argument(
                    option,
                    type=_PARSERS[type_name],
                    default=default,
                    help=f"default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    language = options.pop("language")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = build_session()
    if language is not None:
        spark.conf.set(LANGUAGE_SETTING, language)
    result_df = job(spark, **options)
    if result_dir is None:
        result_df.show(truncate=60)
    else:
        VersionedTable(spark, result_dir).write(result_df)
