"""Command-line interface. Run as ``python -m riskloom <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import InputError
from riskloom.jobs import export, training
from riskloom.jobs.backfill import PaymentSnapshots
from riskloom.jobs.deliveries import merge_delivery
from riskloom.jobs.handover import import_sparse_text
from riskloom.jobs.incremental import MonthlyStatusStore, PaymentRollupStore
from riskloom.jobs.submission import publish_submission
from riskloom.models.risk import TreeParams, linear_design, stacked_design
from riskloom.operators.pruning import MISSING_THRESHOLD
from riskloom.operators.sparse import SparseFormat
from riskloom.plans.payments import payment_summary
from riskloom.queries.catalog import discover_queries
from riskloom.session import build_session
from riskloom.sources.dataset import load_table, read_table
from riskloom.sources.lines import read_lines
from riskloom.sources.versions import VersionedFolder
from riskloom.streaming import features
from riskloom.streaming.arrivals import read_landing_stream
from riskloom.tables import (
    BUREAU,
    BUREAU_BALANCE,
    CREDIT_CARD,
    RAW_FILE_SCHEMAS,
    PAYMENTS,
)

log = logging.getLogger("riskloom")

# A command handler runs its job and returns the output path.
Command = Callable[[SparkSession, argparse.Namespace], str]

# Streams that depend only on their own landing files, as name -> (source table, job factory).
_STREAMS = {
    "payments": (PAYMENTS, features.payments_rollup_job),
    "cards": (CREDIT_CARD, features.card_state_job),
    "missing": (CREDIT_CARD, features.missing_monitor_job),
}


def _run_export(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the feature matrix as sparse train and test text."""
    sparse_format = SparseFormat(args.entry_delimiter, args.value_delimiter)
    export.export_features(
        spark, args.input, args.output, args.missing_threshold, sparse_format
    )
    return VersionedFolder(spark, args.output).current()


def _run_matrix(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the feature matrix as train and test Parquet tables."""
    matrix = export.build_matrix_from_folder(spark, args.input, args.missing_threshold)
    export.publish_matrix(spark, matrix, args.output)
    return VersionedFolder(spark, args.output).current()


def _run_train(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train a default model on the matrix and score the test applications."""
    tree_params = TreeParams(
        **{name: getattr(args, name) for name in asdict(TreeParams())}
    )
    design = (
        partial(stacked_design, sizes=tree_params) if args.stacked else linear_design
    )
    training.publish_model(spark, args.input, args.output, design)
    return VersionedFolder(spark, args.output).current()


def _run_score(spark: SparkSession, args: argparse.Namespace) -> str:
    """Score the test applications with a stored model."""
    training.score_applications(spark, args.model, args.input, args.output)
    return VersionedFolder(spark, args.output).current()


def _run_score_terms(spark: SparkSession, args: argparse.Namespace) -> str:
    """Score the test applications with the newest model in a table of terms."""
    training.score_with_terms(spark, args.terms, args.input, args.output)
    return VersionedFolder(spark, args.output).current()


def _run_drop_redundant(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the feature matrix, dropping features highly correlated with an earlier one."""
    table = export.build_matrix_from_folder(spark, args.input).table
    export.publish_without_redundancy(spark, table, args.output, args.correlation)
    return VersionedFolder(spark, args.output).current()


def _run_import(spark: SparkSession, args: argparse.Namespace) -> str:
    """Read sparse train and test text back into tables, and quarantine bad lines."""
    sparse_format = SparseFormat(args.entry_delimiter, args.value_delimiter)
    import_sparse_text(spark, args.train, args.test, args.output, sparse_format)
    return VersionedFolder(spark, args.output).current()


def _run_submit(spark: SparkSession, args: argparse.Namespace) -> str:
    """Publish a score file keyed by test application id."""
    result = publish_submission(
        spark, args.applications, args.predictions, args.output, args.time
    )
    if result.path is None:
        raise InputError("The predictions do not belong to these applications.")
    return result.path


def _run_merge_delivery(spark: SparkSession, args: argparse.Namespace) -> str:
    """Validate a CSV delivery of external loans and merge it into the stored loans."""
    loans = load_table(spark, args.input, BUREAU)
    merge_delivery(spark, loans, read_lines(spark, args.delivery), args.output)
    return VersionedFolder(spark, f"{args.output}/loans").current()


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> str:
    """Build the missing yearly snapshots of payment features."""
    payments = load_table(spark, args.input, PAYMENTS)
    years = args.years
    PaymentSnapshots(spark, args.output).backfill(
        payments, years, years if args.rebuild else ()
    )
    return args.output


def _run_merge_payments(spark: SparkSession, args: argparse.Namespace) -> str:
    """Merge one numbered batch of payments into the stored roll-up."""
    payments = read_table(spark, args.batch, types=_get_column_types(PAYMENTS))
    PaymentRollupStore(spark, args.output, payment_summary(payments)).merge(
        payments, args.number
    )
    return args.output


def _run_merge_reports(spark: SparkSession, args: argparse.Namespace) -> str:
    """Merge one numbered batch of monthly reports into the stored statuses."""
    reports = read_table(spark, args.batch, types=_get_column_types(BUREAU_BALANCE))
    MonthlyStatusStore(spark, args.output).merge(reports, args.number)
    return args.output


def _get_column_types(table: str) -> dict[str, str]:
    """Return the declared column types, since schema inference could differ between batches."""
    return {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(RAW_FILE_SCHEMAS[table])
    }


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> str:
    """Update a stored table from the Parquet files in a landing folder."""
    table, make_job = _STREAMS[args.name]
    job = make_job(
        read_landing_stream(spark, args.landing, RAW_FILE_SCHEMAS[table]), args.output
    )
    job.start(args.interval).awaitTermination()
    return args.output


def _run_query(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the result of a named query as Parquet."""
    with VersionedFolder(spark, args.output).publish() as folder:
        discover_queries()[args.name](spark, args.input).write.parquet(folder)
    return folder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Credit-risk features on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in (*path_options, "output"):
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    export_parser = add_command("export", _run_export, "input")
    matrix_parser = add_command("matrix", _run_matrix, "input")
    for subparser in (export_parser, matrix_parser):
        subparser.add_argument(
            "--missing-threshold", type=float, default=MISSING_THRESHOLD
        )
    for subparser in (
        export_parser,
        add_command("import", _run_import, "train", "test"),
    ):
        subparser.add_argument(
            "--entry-delimiter", default=SparseFormat.entry_delimiter
        )
        subparser.add_argument(
            "--value-delimiter", default=SparseFormat.value_delimiter
        )
    drop_redundant_parser = add_command("drop-redundant", _run_drop_redundant, "input")
    drop_redundant_parser.add_argument(
        "--correlation", type=float, default=export.REDUNDANCY_THRESHOLD
    )
    train_parser = add_command("train", _run_train, "input")
    train_parser.add_argument("--stacked", action="store_true")
    for name, default in asdict(TreeParams()).items():
        train_parser.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=default
        )
    add_command("score", _run_score, "model", "input")
    add_command("score-terms", _run_score_terms, "terms", "input")
    submit_parser = add_command("submit", _run_submit, "applications", "predictions")
    submit_parser.add_argument(
        "--time", type=datetime.fromisoformat, help="names the output; default now"
    )
    add_command("merge-delivery", _run_merge_delivery, "input", "delivery")
    backfill_parser = add_command("backfill", _run_backfill, "input")
    backfill_parser.add_argument("--years", type=int, nargs="+", required=True)
    backfill_parser.add_argument(
        "--rebuild", action="store_true", help="also where they are finished"
    )
    for name, handler in (
        ("merge-payments", _run_merge_payments),
        ("merge-reports", _run_merge_reports),
    ):
        add_command(name, handler, "batch").add_argument(
            "--number", type=int, required=True
        )
    stream_parser = add_command("stream", _run_stream, "landing")
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    add_command("query", _run_query, "input").add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output path and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        print(args.run(SparkSession.getActiveSession() or build_session(), args))
    except (InputError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
