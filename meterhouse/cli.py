"""Run any job from the command line: ``python -m meterhouse JOB FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from meterhouse.errors import InputError
from meterhouse.models import forecast, load_profiles, stolen_energy, theft, use_class
from meterhouse.plans import (
    appending,
    audits,
    energy,
    geography,
    holders,
    increments,
    ingest,
    losses,
    market,
    publishing,
    rebuilds,
    service,
    sketches,
    staging,
    typos,
    warehouse,
)
from meterhouse.session import create_cluster_session
from meterhouse.sources.tables import StoredTable
from meterhouse.streaming import readings, requests

PREPARATION_MODULES = (warehouse, rebuilds, staging, ingest, publishing, audits, typos)
UPDATE_MODULES = (appending, increments)
REPORT_MODULES = (energy, market, service, losses, geography, holders, sketches)
MODEL_MODULES = (theft, stolen_energy, use_class, load_profiles, forecast)
STREAMING_MODULES = (readings, requests)
DEFAULT_SHOW_ROWS = 20


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    modules = (
        *PREPARATION_MODULES,
        *UPDATE_MODULES,
        *REPORT_MODULES,
        *MODEL_MODULES,
        *STREAMING_MODULES,
    )
    return {job.__name__: job for module in modules for job in module.JOBS}


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per additional job parameter."""
    parser = argparse.ArgumentParser(
        prog="meterhouse", description="Run a meter data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.add_argument("folder", help="the folder that holds the input")
        subparser.add_argument(
            "--save", help="store the returned rows here instead of showing some"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named in ``argv``. Exit with a short message if it raises ``InputError``."""
    offered = offered or get_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    save_path = options.pop("save")
    if "theft_date_filler" in options:
        filler = options.pop("theft_date_filler") or None
        repairs = tuple(options.pop("request_repairs"))
        options["rules"] = staging.Rules(options.pop("strict"), filler, repairs)

    spark = create_cluster_session()
    try:
        result_df = job(spark, **options)
    except InputError as error:
        raise SystemExit(f"meterhouse: {error}") from error
    if save_path:
        StoredTable(spark, save_path).replace(result_df)
    else:
        result_df.show(DEFAULT_SHOW_ROWS, truncate=40)


def _cell_repair(text: str) -> staging.CellRepair:
    cell, value = text.split("=")
    split, row, column = cell.split(":")
    return staging.CellRepair(split, int(row), column, date.fromisoformat(value))


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "output":
        parser.add_argument(
            flag, required=True, help="the folder for the stored tables"
        )
    elif name == "strict":
        parser.add_argument(flag, action="store_true", help="fail on unreadable input")
    elif name == "file_format":
        parser.add_argument(flag, choices=["parquet", "feather"], default=default)
    elif name == "rules":
        _add_option(parser, "strict", default.strict)
        _add_option(parser, "theft_date_filler", default.theft_date_filler)
        parser.add_argument(
            "--request-repairs",
            nargs="*",
            type=_cell_repair,
            default=default.request_repairs,
            metavar="SPLIT:ROW:COLUMN=DATE",
            help="the request dates to correct instead of the known one; name none to correct none",
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )
