"""Turn monthly company-registry archives into a queryable data lake."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmlake.config import LakeConfig
from firmlake.datasets import COMPANIES, COMPANIES_DECIMAL, DATASETS, SOURCE_ENCODING
from firmlake.plans import layers, monthly, publish, quality
from firmlake.plans.cleansing import cleanse
from firmlake.plans.delivery import deliver_pages
from firmlake.plans.extract import extract
from firmlake.queries.index import discover_queries
from firmlake.session import build_session
from firmlake.sources import archives, bronze, folders
from firmlake.sources.catalog import register_profile_table
from firmlake.sources.download import DEFAULT_POLICY, DownloadPolicy, create_source
from firmlake.sources.tables import read_line_table
from firmlake.streaming.ingest import landing_outcomes_table, watch_folder
from firmlake.streaming.runner import StreamConfig


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def lake_file(path: str) -> LakeConfig:
    try:
        return LakeConfig.from_json(path)
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


_OPTIONS = {
    "dataset": {"choices": list(DATASETS)},
    "config": {"type": lake_file, "help": "JSON file that describes the lake"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--source": {"required": True, "help": "where to read from"},
    "--target": {"required": True, "help": "root of the layer to write"},
    "--output": {
        "required": True,
        "help": "the result goes to a new folder below this one",
    },
    "--companies": {"required": True, "help": "silver companies"},
    "--partners": {"required": True, "help": "silver partners"},
    "--gold": {"required": True, "help": "root of gold"},
    "--data": {
        "required": True,
        "help": "root of a lake, or a folder of packed tables",
    },
    "--database": {"default": LakeConfig.database},
    "--sql": {"required": True},
    "--run-date": {"required": True, "type": date.fromisoformat},
    "--snapshots": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "default: all that the input has",
    },
    "--first": {"type": month, "default": monthly.FIRST_RUN_DATE, "metavar": "YYYY-MM"},
    "--last": {"type": month, "default": date.today(), "metavar": "YYYY-MM"},
    "--pages": {"required": True, "nargs": "+", "type": int},
    "--requests": {"required": True, "help": "Parquet table of extract requests"},
    "--timeout": {
        "type": float,
        "default": DEFAULT_POLICY.timeout_seconds,
        "help": "seconds",
    },
    "--backoff": {"type": float, "default": DEFAULT_POLICY.backoff_factor},
    "--fields": {
        "required": True,
        "nargs": "+",
        "help": "names of the fields, in order",
    },
    "--encoding": {"default": SOURCE_ENCODING},
    "--exact-capital": {
        "action": "store_true",
        "help": "store capital as a decimal, not as a float",
    },
    "--strict": {"action": "store_true", "help": "fail on a corrupt archive"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream saves how far it has got",
    },
    "--every": {"help": "keep running and look this often, such as '5 minutes'"},
}


def _write_output(df: DataFrame, output_root: str) -> str:
    output_dir = folders.new_result_folder(output_root)
    df.write.parquet(output_dir)
    print(output_dir)
    return output_dir


def _print_report_summary(report: monthly.RunReport) -> bool:
    for snapshot in report.published:
        print(f"{snapshot}: published in {report.table}")
    for snapshot, reason in sorted(report.failed.items()):
        print(f"{snapshot}: failed: {reason}")
    return bool(report.failed)


def _run_extract(spark: SparkSession, given: Namespace) -> bool:
    """Download pages of a dataset and ingest their lines into bronze."""
    policy = DownloadPolicy(timeout_seconds=given.timeout, backoff_factor=given.backoff)
    report = extract(
        spark,
        given.dataset,
        given.run_date,
        given.pages,
        given.target,
        given.source,
        policy,
    )
    return not report.dropna(subset="error").isEmpty()


def _run_deliver(spark: SparkSession, given: Namespace) -> bool:
    """Write each requested page to its configured bucket and folder under the target, and save a report."""
    policy = DownloadPolicy(timeout_seconds=given.timeout, backoff_factor=given.backoff)
    report = deliver_pages(
        spark.read.parquet(given.requests),
        create_source(spark, given.source),
        given.target,
        policy,
    )
    _write_output(report, given.output)
    return not report.dropna(subset="error").isEmpty()


def _run_scan(spark: SparkSession, given: Namespace) -> bool:
    """Store the lines of a folder of ZIP files as Parquet, and beside them a report of all corrupt archives."""
    scan = archives.scan_archives(
        archives.list_archives(spark, given.source), given.strict
    )
    scan.corrupt.write.parquet(f"{_write_output(scan.lines, given.output)}-corrupt")
    return not scan.corrupt.isEmpty()


def _run_silver(spark: SparkSession, given: Namespace) -> None:
    """Parse a dataset's bronze text into typed Parquet."""
    use_decimal = given.exact_capital and given.dataset == COMPANIES.name
    dataset = COMPANIES_DECIMAL if use_decimal else DATASETS[given.dataset]
    layers.build_silver(
        spark, dataset, given.source, given.target, given.snapshots, given.encoding
    )


def _run_json(spark: SparkSession, given: Namespace) -> None:
    """Convert bronze text to JSON Lines with named fields."""
    layers.convert_to_json(
        spark, given.source, given.target, given.fields, given.snapshots, given.encoding
    )


def _run_gold(spark: SparkSession, given: Namespace) -> None:
    """Build the company profiles from the two silver tables."""
    layers.build_gold(
        spark, given.companies, given.partners, given.target, given.snapshots
    )


def _run_month_gold(spark: SparkSession, given: Namespace) -> None:
    """Build one month's profiles from two undated silver directories and write them directly to the target."""
    layers.build_month_gold(spark, given.companies, given.partners, given.target)


def _run_cleanse(spark: SparkSession, given: Namespace) -> None:
    """Cleanse bronze into another lake's silver and gold layers, and save target companies missed due to bad data."""
    line_dfs = (
        read_line_table(spark, given.data, dataset) for dataset in DATASETS.values()
    )
    _write_output(
        cleanse(*line_dfs, LakeConfig.under(given.target)).filter(
            "doc_alvo AND NOT was_target"
        ),
        given.output,
    )


def _run_publish(spark: SparkSession, given: Namespace) -> None:
    """Register gold as a catalog table, or add new snapshots to the existing table."""
    print(register_profile_table(spark, given.database, given.gold))


def _run_preview(spark: SparkSession, given: Namespace) -> None:
    """Export a 40-row preview of one snapshot of the published table."""
    register_profile_table(spark, given.database, given.gold)
    print(
        publish.export_preview(
            spark, given.database, given.run_date, given.output
        ).folder
    )


def _run_export(spark: SparkSession, given: Namespace) -> None:
    """Run SQL on the published table and export the result as CSV."""
    register_profile_table(spark, given.database, given.gold)
    print(publish.export_query(spark, given.sql, given.database, given.output).folder)


def _run_pipeline(spark: SparkSession, given: Namespace) -> bool:
    """Run the pipeline for one month, from the source archives to the published table."""
    return _print_report_summary(monthly.run_month(spark, given.config, given.run_date))


def _run_backfill(spark: SparkSession, given: Namespace) -> bool:
    """Backfill every incomplete month in a date range."""
    return _print_report_summary(
        monthly.backfill(spark, given.config, given.first, given.last)
    )


def _run_reload(spark: SparkSession, given: Namespace) -> None:
    """Rebuild silver and gold for snapshots with late-arriving bronze files."""
    for snapshot in monthly.reload_late_months(spark, given.config):
        print(f"{snapshot}: reloaded")


def _check(spark: SparkSession, given: Namespace) -> None:
    """Quarantine invalid bronze lines, and fail unless bronze, silver and gold reconcile."""
    reconciliation_df = quality.check_lake(spark, given.config, given.snapshots)
    reconciliation_df.show(n=reconciliation_df.count())


def _run_watch(spark: SparkSession, given: Namespace) -> None:
    """Watch a directory and ingest each new archive exactly once."""
    outcomes = landing_outcomes_table(spark, bronze.outcomes_folder(given.target))
    watch_folder(
        given.source, given.target, outcomes, StreamConfig(given.progress, given.every)
    ).awaitTermination()


def _run_query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    _write_output(discover_queries()[given.name](spark, given.data), given.output)


_COMMANDS = {
    "extract": (
        _run_extract,
        "dataset --run-date --source --target --pages --timeout --backoff",
    ),
    "deliver": (
        _run_deliver,
        "--requests --source --target --output --timeout --backoff",
    ),
    "scan": (_run_scan, "--source --output --strict"),
    "silver": (
        _run_silver,
        "dataset --source --target --snapshots --encoding --exact-capital",
    ),
    "json": (_run_json, "--source --target --fields --snapshots --encoding"),
    "gold": (_run_gold, "--companies --partners --target --snapshots"),
    "month-gold": (_run_month_gold, "--companies --partners --target"),
    "cleanse": (_run_cleanse, "--data --target --output"),
    "publish": (_run_publish, "--gold --database"),
    "preview": (_run_preview, "--gold --run-date --output --database"),
    "export": (_run_export, "--gold --sql --output --database"),
    "run": (_run_pipeline, "config --run-date"),
    "backfill": (_run_backfill, "config --first --last"),
    "reload": (_run_reload, "config"),
    "check": (_check, "config --snapshots"),
    "watch": (_run_watch, "--source --target --progress --every"),
    "query": (_run_query, "name --data --output"),
}
_EXPECTED_ERRORS = (
    archives.CorruptArchiveError,
    bronze.IncompleteLandingError,
    quality.ReconciliationError,
    FileNotFoundError,
    FileExistsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a page, a monthly run or a check failed."""
    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"firmlake {args.command}")
    try:
        return 1 if args.action(spark, args) else 0
    except _EXPECTED_ERRORS as exc:
        print(exc, file=sys.stderr)
        return 1
