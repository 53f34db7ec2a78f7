"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException

from rookery.catalog import Job, discover_jobs
from rookery.operators.constraints import RuleViolation
from rookery.session import build_session
from rookery.sources.csv_files import CSV_LAYOUT
from rookery.sources.tables import PARQUET_LAYOUT

log = logging.getLogger(__name__)

_LAYOUTS = {"parquet": PARQUET_LAYOUT, "csv": CSV_LAYOUT}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job named in ``argv``, looking it up in ``jobs`` (the full catalog by default).

    The exit code is 1 if the data violates an enforced rule, and 2 for an invalid option, path, column or query.
    """
    jobs = jobs or discover_jobs()
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rookery").setLevel(logging.INFO)
    try:
        _run_job(jobs[options.job], options)
    except RuleViolation as violation:
        log.error("%s", violation)
        return 1
    except (AnalysisException, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 2
    return 0


def _run_job(job: Job, options: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.explain:
        result_df.explain("formatted")
    elif options.save:
        layout = _LAYOUTS[options.format]
        result_df.write.format(layout.format).options(**layout.write_options).save(
            options.save
        )
    else:
        result_df.show(options.rows, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder that holds the input tables")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new folder instead",
    )
    common.add_argument(
        "--format",
        choices=list(_LAYOUTS),
        default="parquet",
        help="the format for --save",
    )
    common.add_argument(
        "--explain",
        action="store_true",
        help="print the plan of the job's last step instead",
    )

    parser = argparse.ArgumentParser(
        "rookery", description="Run one of the library's jobs on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        for parameter in _get_job_parameters(job):
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if parameter.name == "output_dir":
                subparser.add_argument(
                    flag,
                    help="where to store tables; by default a new folder in the shared one",
                )
            elif isinstance(default, bool):
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            else:
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]
