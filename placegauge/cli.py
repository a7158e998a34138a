"""Command-line interface: ``python -m placegauge JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import UTC, datetime
from importlib import import_module

from placegauge import plans, streaming
from placegauge.jobs import JOBS
from placegauge.schemas import EXTRACTS
from placegauge.session import create_session
from placegauge.settings import Settings
from placegauge.storage.tables import write_parquet


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Keyword arguments for ``add_argument``, keyed by job parameter name.
OPTIONS = {
    "out_dir": {"help": "root of the store that the job writes to"},
    "settings": {"type": Settings.from_file, "help": "TOML file of settings"},
    "force": {
        "action": "store_true",
        "help": "collect again even if collected tables exist",
    },
    "start_at": {"help": "first stage to run"},
    "count": {"type": int, "help": "how many of the first to list"},
    "year": {"type": int, "help": "the one year to list"},
    "places": {"nargs": "+", "help": "codes of the selected places"},
    "since": {
        "type": _moment,
        "help": "ISO date or time, in UTC unless it names an offset",
    },
    "optional": {"nargs": "+", "help": "further folders, which may be missing"},
    "extract": {
        "choices": list(EXTRACTS),
        "help": "which extract was delivered; by default the primary one",
    },
    "multiline": {"action": "store_true", "help": "allow line breaks within fields"},
    "place_dummies": {
        "action": "store_true",
        "help": "give the models one more input for each place",
    },
    "responses_dir": {"help": "folder of downloaded responses, one to a file"},
    "signed": {"nargs": "+", "help": "the indicators that may be negative"},
    "before": {"help": "name of the earlier run, as in the store's folder _runs"},
    "after": {"help": "name of the later run"},
    "strict": {
        "action": "store_true",
        "help": "end with an error unless every check passes",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving the options from each job's signature."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if not module.name.endswith("_sql"):
                import_module(module.name)

    parser = argparse.ArgumentParser(
        prog="placegauge", description="Run one job and show or save its rows."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(JOBS.items()):
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            help="new folder for the returned rows as Parquet; else some are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    job = JOBS[arguments.pop("job")]
    master = arguments.pop("master")
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placegauge").setLevel(logging.INFO)
    result_df = job(create_session(master), **arguments)
    if save_path:
        write_parquet(result_df, save_path)
    else:
        result_df.show()
