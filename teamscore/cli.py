"""Command-line interface: ``teamscore JOB ARCHIVE OUT`` runs a job and publishes its output."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from teamscore.jobs import JOBS
from teamscore.session import build_session
from teamscore.sources.archive import FORMATS, Archive, save_table
from teamscore.sources.catalog import create_temp_views, register_tables
from teamscore.sources.columns import ArchiveError
from teamscore.sources.schemas import SCHEMAS
from teamscore.sources.snapshots import Snapshot, SnapshotError, publish
from teamscore.streaming.runner import TriggerConfig


def positive_integer(text: str) -> int:
    """Parse an argument as a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def integer_list(text: str) -> list[int]:
    """Parse a comma-separated list of integer ids."""
    return [int(item) for item in text.split(",")]


def table_name(text: str) -> str:
    """Validate that an argument is the name of an archive table."""
    if text not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"must be one of {', '.join(SCHEMAS)}")
    return text


# Job-specific parameters other than input and output, as name -> (argument type, help text).
JOB_OPTIONS = {
    "since": (datetime.fromisoformat, "where the first run starts to read the feed"),
    "moment": (datetime.fromisoformat, "the past moment to rebuild"),
    "learn_before": (
        datetime.fromisoformat,
        "learn from what came before this moment, predict the rest",
    ),
    "ledger_from": (
        str,
        "an output folder whose ledger and paper scores, and for a report its feed scores, are used",
    ),
    "tournaments": (
        integer_list,
        "ids separated by commas; without them, the tournaments with new scores",
    ),
    "sheets": (integer_list, "upload ids of correction sheets, separated by commas"),
    "edits": (integer_list, "the seq of manual edits, separated by commas"),
    "log": (
        str,
        "the log of those edits, as the table ledger_entries names it; without it, the archive's own",
    ),
    "h_ruled": (float, "what each of those edits counts for home"),
    "v_ruled": (float, "what each of those edits counts for the visitors"),
    "snapshot": (positive_integer, "an earlier snapshot than the latest"),
    "against": (
        positive_integer,
        "the snapshot to compare with; without it, the one before",
    ),
    "earlier": (
        str,
        "the archive with the export to compare with; without it, the last one captured",
    ),
    "export": (
        str,
        "the archive whose team_matches are an export that directors may have edited",
    ),
    "logged_in": (
        str,
        "an archive whose change log may already hold some of the export's edits",
    ),
    "live_from": (
        str,
        "the output folder of the live rescore; without it, the one named last, or else OUT",
    ),
    "live_snapshot": (
        positive_integer,
        "the last snapshot of the live rescore that the export includes",
    ),
    "table": (table_name, "the table to salvage"),
    "buckets": (
        positive_integer,
        "how many; without it, as many as there are shuffle partitions",
    ),
    "one_in": (positive_integer, "draw one board in this many"),
    "seed": (int, "another seed draws another sample"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Archive and snapshot errors print a message and exit with status 1."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("teamscore").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (ArchiveError, SnapshotError) as error:
        parser.exit(1, f"teamscore: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with subcommands for each job and for managing output, using docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="teamscore", description="Score bridge team tournaments on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, func: Callable[..., object]) -> argparse.ArgumentParser:
        description = inspect.getdoc(func)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        return subparser

    for name, job in JOBS.items():
        _add_job_arguments(add_command(name, job), job)

    export = add_command("export", _export_tables)
    export.set_defaults(action=_export_tables)
    export.add_argument("out", help="a folder that jobs have published to")
    export.add_argument("archive", help="the folder to write the tables to")
    export.add_argument(
        "tables", nargs="+", metavar="table", help="the published tables to write"
    )
    export.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format to write"
    )
    export.add_argument(
        "--snapshot", type=int, help="an earlier snapshot than the latest"
    )
    export.add_argument(
        "--buckets",
        type=positive_integer,
        help="store the tables by match, in so many buckets",
    )

    sql = add_command("sql", _run_sql)
    sql.set_defaults(action=_run_sql)
    sql.add_argument("out", help="a folder that jobs have published to")
    sql.add_argument(
        "statement", help="a query that uses the names of the published tables"
    )
    sql.add_argument("--snapshot", type=int, help="an earlier snapshot than the latest")
    sql.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N rows of the result"
    )

    register = add_command("register", _register_tables)
    register.set_defaults(action=_register_tables)
    register.add_argument("out", help="a folder that jobs have published to")
    register.add_argument(
        "database", help="the database of the catalog; it is created if absent"
    )
    register.add_argument(
        "tables",
        nargs="*",
        metavar="table",
        help="the published tables to enter; by default all",
    )

    unused = add_command("unused", _list_unused_folders)
    unused.set_defaults(action=_list_unused_folders)
    unused.add_argument("out", help="a folder that jobs have published to")
    unused.add_argument(
        "--snapshot",
        type=int,
        help="the oldest snapshot to keep readable; by default the latest",
    )
    return parser


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(action=_run_job)
    subparser.add_argument("archive", help="the folder with the input tables")
    subparser.add_argument("out", help="the folder to publish to")
    subparser.add_argument(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="the format of the input tables",
    )
    subparser.add_argument(
        "--scores-from", metavar="OUT/TABLE", help="a table to read in place of scores"
    )
    subparser.add_argument(
        "--changes-from",
        metavar="OUT/TABLE",
        action="append",
        default=[],
        help="a further log",
    )
    subparser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="put damaged text records here instead of failing",
    )
    subparser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N rows of the result"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in JOB_OPTIONS:
            arg_type, help_text = JOB_OPTIONS[name]
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help=f"{help_text} (%(default)s)",
            )
        elif name == "pace":
            subparser.add_argument(
                "--every",
                help="keep running, with a batch at an interval such as '30 seconds'",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=positive_integer,
                help="the most input files in one batch",
            )


def _run_job(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a job. If it does not publish its own output, publish the result under the job name."""
    job = JOBS[given.command]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(given).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(given.every, given.files_per_batch)
    for name in filter(job_kwargs.get, ("earlier", "export", "logged_in")):
        job_kwargs[name] = Archive(job_kwargs[name], given.format)
    archive = Archive(
        given.archive,
        given.format,
        given.scores_from,
        given.changes_from,
        given.quarantine,
    )
    result_df = job(spark, archive, **job_kwargs)
    if "out" not in parameters:
        result_df = publish(result_df, given.out, given.command)
    if given.show:
        result_df.show(given.show, truncate=False)
    snapshot = Snapshot(spark, given.out)
    print(
        f"{snapshot.out} is at snapshot {snapshot.version}: {', '.join(sorted(snapshot.folders()))}"
    )


def _export_tables(spark: SparkSession, given: argparse.Namespace) -> None:
    """Export a snapshot's published tables as plain files for the tournament program or other tools."""
    snapshot = Snapshot(spark, given.out, given.snapshot)
    tables = {name: snapshot.read(name) for name in given.tables}
    for name, df in tables.items():
        save_table(df, Archive(given.archive, given.format), name, given.buckets)


def _run_sql(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a SQL query against a snapshot's published tables."""
    with create_temp_views(Snapshot(spark, given.out, given.snapshot)):
        spark.sql(given.statement).show(given.show, truncate=False)


def _register_tables(spark: SparkSession, given: argparse.Namespace) -> None:
    """Register the latest snapshot's tables in the session's configured catalog."""
    print(
        *register_tables(Snapshot(spark, given.out), given.database, given.tables),
        sep="\n",
    )


def _list_unused_folders(spark: SparkSession, given: argparse.Namespace) -> None:
    """List folders used only by older snapshots or interrupted jobs, so a retention policy can delete them."""
    for folder in Snapshot(spark, given.out, given.snapshot).unused_folders():
        print(folder)
