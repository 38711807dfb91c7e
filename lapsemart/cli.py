"""Command-line interface. Each job's options are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone

from lapsemart.jobs import JOBS
from lapsemart.session import build_session
from lapsemart.streaming.sink import Pace


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_CONVERTERS: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": _parse_timestamp,
    "Mapping[str, str]": json.loads,
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lapsemart", description="Run a job by name.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "data_dir", help="a landing folder, a warehouse or a folder of tables"
        )
        command.add_argument("--output", help="a new folder for the result, as Parquet")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "Pace":
        command.add_argument(
            "--files-per-batch", type=int, default=Pace.files_per_batch
        )
        command.add_argument(
            "--interval", help="keep looking for files, such as every '1 minute'"
        )
    elif type_name.startswith("Sequence["):
        converter = _CONVERTERS[type_name.removeprefix("Sequence[").removesuffix("]")]
        command.add_argument(flag, nargs="*", type=converter, default=parameter.default)
    elif type_name == "bool":
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        command.add_argument(
            flag,
            type=_CONVERTERS[type_name],
            default=parameter.default,
            help="default: %(default)s",
        )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job, then write its result to ``--output`` or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapsemart").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)
