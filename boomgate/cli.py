"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Jobs that modify the warehouse are recorded in its run log and print their results as JSON. The exit
status is 1 if a stage failed or its input is missing.
"""

import argparse
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from boomgate.jobs import nightly
from boomgate.jobs.corrections import merge_corrections, write_history
from boomgate.jobs.deletions import delete_documents, withdraw_files
from boomgate.jobs.export import export_executive_summary, export_report_pack
from boomgate.jobs.extract import extract
from boomgate.jobs.load import load, load_changes
from boomgate.jobs.quarantine import enforce_constraints
from boomgate.jobs.setup import add_observed_types_to_catalog, initialize
from boomgate.jobs.stages import FAILED, SUCCESS, JobRun, StageResult
from boomgate.jobs.star import load_star
from boomgate.jobs.transform import transform, transform_new_loads
from boomgate.jobs.validate import validate
from boomgate.reports.registry import REPORTS
from boomgate.session import build_session
from boomgate.sources.datasets import read_table
from boomgate.sources.deliveries import CSV_PATTERNS, require_landing
from boomgate.storage.sql import run_script, split_script
from boomgate.storage.warehouse import Warehouse
from boomgate.streaming import counts, duplicates, ingest
from boomgate.streaming.runner import StreamOptions, await_all

Arguments = argparse.Namespace
StageResults = Mapping[str, StageResult]

STREAMING_JOBS = {
    "bronze": ingest.start_bronze_ingest,
    "silver": ingest.start_silver_table,
    "cleaned": ingest.start_silver_clean,
    "hourly": counts.start_hourly_access,
    "daily": counts.start_daily_occupancy,
    "alerts": counts.start_capacity_alerts,
    "duplicates": duplicates.start_duplicate_groups,
}
OUTPUT_FORMATS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _run_logged_stages(
    warehouse: Warehouse,
    args: Arguments,
    stages: Mapping[str, Callable[[], StageResult]],
) -> StageResults:
    return JobRun(warehouse.run_log, args.command).execute(stages)


def _write_or_show(df: DataFrame, args: Arguments, subfolder: str = "") -> None:
    if args.output:
        df.write.save(
            args.output + subfolder, args.format, **OUTPUT_FORMATS[args.format]
        )
    else:
        df.show(args.rows, truncate=False)


def _init(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Create missing tables and seed the vehicle catalog. Safe to rerun."""
    seed_df = (
        read_table(warehouse.spark, args.catalog, "vehicle_catalog")
        if args.catalog
        else None
    )
    return _run_logged_stages(
        warehouse,
        args,
        {
            "set_up": lambda: StageResult(
                SUCCESS, inserted=initialize(warehouse, seed_df)
            )
        },
    )


def _nightly(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Extract, transform, load and validate the newly delivered files."""
    return nightly.run_nightly(
        warehouse,
        args.landing,
        execution_date=args.execution_date,
        patterns=args.pattern or CSV_PATTERNS,
        rebuild=args.rebuild,
        retries=args.retries,
        retry_delay=args.retry_delay,
    )


def _extract(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Append newly delivered CSV files to bronze."""
    require_landing(warehouse.spark, args.landing)
    patterns = args.pattern or CSV_PATTERNS
    return _run_logged_stages(
        warehouse,
        args,
        {nightly.EXTRACT: lambda: extract(warehouse, args.landing, patterns)},
    )


def _transform(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Clean and validate bronze into silver."""
    if args.incremental:
        return _run_logged_stages(
            warehouse, args, {nightly.TRANSFORM: lambda: transform_new_loads(warehouse)}
        )
    return _run_logged_stages(
        warehouse,
        args,
        {nightly.TRANSFORM: lambda: transform(warehouse, limit=args.limit)},
    )


def _load(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Aggregate silver into the gold tables."""
    job = load_changes if args.incremental else load
    return _run_logged_stages(warehouse, args, {nightly.LOAD: lambda: job(warehouse)})


def _validate(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Reconcile the layers and write the validation report."""
    return _run_logged_stages(
        warehouse, args, {nightly.VALIDATE: lambda: validate(warehouse)}
    )


def _correct(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Merge corrections into silver and propagate them to gold."""
    corrections_df = read_table(warehouse.spark, args.corrections, "access_corrections")
    stages = {
        "merge_corrections": lambda: merge_corrections(warehouse, corrections_df),
        nightly.LOAD: lambda: load_changes(warehouse),
    }
    return _run_logged_stages(warehouse, args, stages)


def _history(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Write every version of each access record with its validity interval (SCD Type 2)."""
    corrections_df = read_table(warehouse.spark, args.corrections, "access_corrections")

    def run_history_stage() -> StageResult:
        return StageResult(
            SUCCESS,
            inserted=write_history(
                warehouse, warehouse.read("records"), corrections_df
            ),
        )

    return _run_logged_stages(warehouse, args, {"write_history": run_history_stage})


def _delete(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Delete the requested bronze documents and clear silver's references to them."""
    requests_df = read_table(warehouse.spark, args.requests, "bronze_deletions")
    return _run_logged_stages(
        warehouse,
        args,
        {"delete_documents": lambda: delete_documents(warehouse, requests_df)},
    )


def _withdraw(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Remove incorrectly loaded files from bronze, silver and gold."""
    files_df = warehouse.spark.createDataFrame(zip(args.files), "source_file string")
    return _run_logged_stages(
        warehouse, args, {"withdraw_files": lambda: withdraw_files(warehouse, files_df)}
    )


def _compact(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Compact silver's amendments into its data files, for consumers that read the folder directly."""

    def run_compaction_stage() -> StageResult:
        warehouse.silver.compact()
        return StageResult(SUCCESS)

    return _run_logged_stages(warehouse, args, {"compact_silver": run_compaction_stage})


def _star(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Publish the fact table and its vehicle and date dimensions."""
    stages = {
        "load_star": lambda: load_star(
            warehouse, warehouse.read("silver"), warehouse.read("catalog")
        )
    }
    return _run_logged_stages(warehouse, args, stages)


def _quarantine(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Split silver into rows that satisfy its constraints and rows that violate them."""
    stages = {
        "enforce_constraints": lambda: enforce_constraints(
            warehouse, warehouse.read("silver")
        )
    }
    return _run_logged_stages(warehouse, args, stages)


def _catalog(warehouse: Warehouse, args: Arguments) -> StageResults:
    """Add the vehicle types seen in silver to the catalog."""

    def run_catalog_stage() -> StageResult:
        return StageResult(
            SUCCESS,
            inserted=add_observed_types_to_catalog(warehouse, warehouse.read("silver")),
        )

    return _run_logged_stages(warehouse, args, {"add_seen_types": run_catalog_stage})


def _report(warehouse: Warehouse, args: Arguments) -> None:
    """Run one report."""
    _write_or_show(REPORTS[args.name].run(warehouse), args)


def _sql(warehouse: Warehouse, args: Arguments) -> StageResults | None:
    """Run a SQL query or script against the tables and views."""
    script = args.file.read_text(encoding="utf-8") if args.file else args.statement
    is_multi_statement = len(split_script(script)) > 1
    results = run_script(
        warehouse,
        script,
        lambda number, df: _write_or_show(df, args, f"/{number}" * is_multi_statement),
    )
    failures = {
        f"statement_{result.number}": StageResult(FAILED, error=result.error)
        for result in results
        if result.error
    }
    return failures or None


def _export(warehouse: Warehouse, args: Arguments) -> None:
    """Export the standard reports and the executive summary, replacing the last export."""
    export_report_pack(warehouse, args.folder)
    export_executive_summary(warehouse.read("daily"), args.folder)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    options = StreamOptions(args.every, args.files_per_batch, args.state_partitions)
    await_all(STREAMING_JOBS[args.name](warehouse, args.landing, options))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boomgate", description="Process car-park access records on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, **options) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        command_parser.add_argument(
            "warehouse",
            help="folder of the warehouse, on any file system that Spark can write",
        )
        command_parser.set_defaults(handler=handler)
        return command_parser

    landing_kwargs = {"help": "a CSV file, or a folder of them"}
    incremental_kwargs = {
        "action": "store_true",
        "help": "process only what changed since the last run",
    }

    add_command("init", _init).add_argument(
        "--catalog", help="Parquet table to seed from, in place of the standard types"
    )

    nightly_parser = add_command("nightly", _nightly)
    nightly_parser.add_argument("landing", **landing_kwargs)
    nightly_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="derive silver and gold from all of bronze again",
    )
    nightly_parser.add_argument(
        "--execution-date",
        type=datetime.fromisoformat,
        help="names the run; repeat it to resume",
    )
    nightly_parser.add_argument(
        "--retries",
        type=int,
        default=nightly.RETRIES,
        help="further attempts of a failing stage",
    )
    nightly_parser.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds between attempts (default: 300)",
    )

    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument("landing", **landing_kwargs)
    for ingest_parser in (nightly_parser, extract_parser):
        ingest_parser.add_argument(
            "--pattern",
            action="append",
            help=f"names to load (default: {' '.join(CSV_PATTERNS)})",
        )
    scope_group = add_command("transform", _transform).add_mutually_exclusive_group()
    scope_group.add_argument("--incremental", **incremental_kwargs)
    scope_group.add_argument(
        "--limit",
        type=int,
        help="trial run on the first LIMIT documents, into the folder trial",
    )
    add_command("load", _load).add_argument("--incremental", **incremental_kwargs)
    add_command("validate", _validate)

    add_command("correct", _correct).add_argument(
        "corrections", help="Parquet table of corrected records"
    )
    add_command("history", _history).add_argument(
        "corrections", help="Parquet table of all corrections ever made"
    )
    add_command("delete", _delete).add_argument(
        "requests", help="Parquet table with a bronce_id column"
    )
    add_command("withdraw", _withdraw).add_argument(
        "files", nargs="+", help="names of loaded files, without a folder"
    )
    add_command("compact", _compact)
    add_command("star", _star)
    add_command("quarantine", _quarantine)
    add_command("catalog", _catalog)

    reports_help = "reports:\n" + "\n".join(
        f"  {name:31}{report.purpose}" for name, report in sorted(REPORTS.items())
    )
    report_parser = add_command(
        "report",
        _report,
        epilog=reports_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports listed below"
    )
    sql_parser = add_command("sql", _sql)
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("statement", nargs="?")
    source_group.add_argument(
        "--file", type=Path, help="read the statements from this local UTF-8 file"
    )
    for query_parser in (report_parser, sql_parser):
        query_parser.add_argument(
            "--rows", type=int, default=50, help="rows to print (default: 50)"
        )
        query_parser.add_argument(
            "--output", help="write all rows to this new folder instead of printing"
        )
        query_parser.add_argument(
            "--format",
            choices=OUTPUT_FORMATS,
            default="parquet",
            help="of the --output files",
        )
    add_command("export", _export).add_argument(
        "folder", help="gets one subfolder per report"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "landing",
        help="folder to watch: CSV files for bronze, Parquet files for the others",
    )
    stream_parser.add_argument(
        "--every",
        help='poll at an interval such as "1 minute"; by default catch up and stop',
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=StreamOptions.files_per_batch,
        help="a backlog takes several",
    )
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        default=StreamOptions.state_partitions,
        help="fixed by the first run",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        results = args.handler(Warehouse(build_session(), args.warehouse), args)
    except FileNotFoundError as error:
        print(f"boomgate: {error}", file=sys.stderr)
        return 1
    if results is None:
        return 0
    print(
        json.dumps(
            {stage: asdict(result) for stage, result in results.items()},
            indent=2,
            ensure_ascii=False,
        )
    )
    return int(any(result.status == FAILED for result in results.values()))
