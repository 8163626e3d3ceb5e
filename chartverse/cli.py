"""Command-line interface: `python -m chartverse JOB --input FOLDER [--output FOLDER] [options]`."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql.functions import to_json

from chartverse.jobs import discover_jobs
from chartverse.session import build_session
from chartverse.sources.csv_tables import write_csv
from chartverse.sources.tables import write_table


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    """Add a subcommand, using the job's docstring as help and its keyword-only parameters as options."""
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parameters = inspect.signature(job).parameters
    if "data_dir" in parameters:
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of the input tables"
        )
    needs_output = (
        "out_dir" in parameters
        and parameters["out_dir"].default is inspect.Parameter.empty
    )
    subparser.add_argument(
        "--output",
        required=needs_output,
        help="folder to write to, instead of printing some rows",
    )
    subparser.add_argument(
        "--csv",
        action="store_true",
        help="export the resulting rows to <output>/<JOB>.csv",
    )
    for parameter in parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job. Reports are written to `<output>/<name>`; jobs with `out_dir` write their own tables."""
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="chartverse", description="Spark jobs for song charts and lyrics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    out_dir = options.pop("output")
    as_csv = options.pop("csv")
    if as_csv and out_dir is None:
        parser.error("--csv needs --output")

    writes_tables = "out_dir" in inspect.signature(jobs[name]).parameters
    if writes_tables:
        options["out_dir"] = out_dir
    result_df = jobs[name](build_session(), **options)
    if out_dir is None:
        result_df.show(truncate=60)
    elif as_csv:
        json_columns = {
            column: to_json(column)
            for column, dtype in result_df.dtypes
            if dtype.startswith("array")
        }
        write_csv(result_df.withColumns(json_columns), f"{out_dir}/{name}.csv")
    elif not writes_tables:
        write_table(result_df, f"{out_dir}/{name}")
