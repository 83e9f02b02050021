"""Publish, update and report on power-plant data."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wattledger.catalog import QUERIES
from wattledger.errors import RejectedInputError
from wattledger.paths import glob_paths
from wattledger.plans.ingest.loading import build_data_folder
from wattledger.plans.ingest.preflight import ALL_FINDINGS, BLOCKING, run_preflight
from wattledger.plans.inventory.publication import run_inventory_job
from wattledger.plans.inventory.registry import GeneratorStore, PlantRegistry
from wattledger.plans.production.export import run_production_job
from wattledger.plans.production.refresh import SeriesStore
from wattledger.plans.production.series import load_code_lookup, load_series_inputs
from wattledger.plans.production.sync import sync_plant_files
from wattledger.session import build_session
from wattledger.sinks.plant_files import plant_folder
from wattledger.sinks.tables import publish_csv, publish_table
from wattledger.sources.locations import read_lookup
from wattledger.sources.plant_files import withdrawn_plants
from wattledger.sources.tables import read_table_at
from wattledger.streaming.load_monitor import LoadMonitor
from wattledger.streaming.runner import IncrementalStore, start_stream
from wattledger.streaming.stage_alerts import StageAlerts
from wattledger.streaming.workbook_ingest import WorkbookIngest
from wattledger.workspace import remove_working_folder

# Input table for each store type.
STORE_INPUTS = {
    "generators": "generator_snapshots",
    "plants": "generator_snapshots",
    "alerts": "generator_snapshots",
    "load-monitor": "generator_snapshots",
    "series": "production_reports",
    "workbooks": "workbook_files",
}

# Report-specific parameters and their argparse settings.
_REPORT_PARAMETERS = {
    "plant_id": {"type": int},
    "seed": {"type": int},
    "days": {"type": date.fromisoformat, "nargs": "+"},
    "month": {"type": date.fromisoformat},
    "cutoff": {"type": date.fromisoformat},
}

_CHECKPOINT = "checkpoint"
_WRITERS = {"parquet": publish_table, "csv": publish_csv}
_LOOKUPS_HELP = (
    "folder of lookup tables, or of energy.csv, mover.csv, mer.csv and states.json"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 if the input was rejected."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    _validate_options(parser, options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    caller_session = SparkSession.getActiveSession()
    spark = caller_session or build_session()
    try:
        options.run(spark, options)
    except RejectedInputError as error:
        print(f"Input rejected: {error}", file=sys.stderr)
        return 1
    finally:
        # Skip cleanup for a caller-owned session, whose DataFrames may still read from the working folder.
        if caller_session is None:
            remove_working_folder(spark)
    return 0


def _validate_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    if getattr(options, "kind", None) in ("plants", "series") and not options.lookups:
        parser.error(f"the {options.kind} store needs --lookups")
    if getattr(options, "raw", False) and options.kind != "workbooks":
        parser.error("only the workbooks store takes --raw")
    if getattr(options, "raw", False) and options.files_per_batch:
        parser.error("--raw takes all new files in one batch")
    for parameter in _get_supplied_parameters(options):
        if parameter not in _get_report_parameters(options.name):
            parser.error(f"{options.name} does not take {_to_cli_flag(parameter)}")


def _run_inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    fail_on = ALL_FINDINGS if options.strict else BLOCKING
    inventory = run_inventory_job(
        spark,
        options.pages,
        options.workbooks,
        options.lookups,
        options.output,
        fail_on,
    )
    _print_summary(inventory, "inventory rows", options.output)


def _run_production(spark: SparkSession, options: argparse.Namespace) -> None:
    series = run_production_job(
        spark,
        options.extracts,
        options.lookups,
        options.output,
        options.strict,
        options.xls,
    )
    _print_summary(series, "monthly values", options.output)
    if cell_count := spark.read.parquet(f"{options.output}/quarantined_cells").count():
        print(
            f"Set aside as unreadable cells: {cell_count}; see {options.output}/quarantined_cells.",
            file=sys.stderr,
        )


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> None:
    export_dir = plant_folder(options.output)
    if not glob_paths(spark, export_dir, "_SUCCESS"):
        raise RejectedInputError(
            f"{export_dir} holds no complete export to update; publish one first."
        )
    sync_plan = sync_plant_files(*load_series_inputs(spark, options.data), export_dir)
    actions = publish_table(sync_plan, options.output, "file_actions")
    for action, file_count in sorted(actions.groupBy("action").count().collect()):
        print(f"{action}: {file_count}")
    if file_count := publish_csv(
        withdrawn_plants(spark, export_dir), options.output, "withdrawn_plants"
    ).count():
        print(
            f"Withdrawn but not deleted: {file_count}; see {options.output}/withdrawn_plants.",
            file=sys.stderr,
        )


def _run_preflight(spark: SparkSession, options: argparse.Namespace) -> None:
    findings = run_preflight(
        spark,
        options.pages,
        options.workbooks,
        options.extracts,
        options.output,
        options.xls,
    )
    for job, finding, blocking, count in sorted(
        findings.groupBy("job", "finding", "blocking").count().collect()
    ):
        print(f"{job}: {count} {finding}{' (blocks publication)' if blocking else ''}")


def _print_summary(published_df: DataFrame, row_label: str, output_dir: str) -> None:
    """Print the published row count and error counts, so that skipped files do not go unnoticed."""
    print(f"Published {published_df.count()} {row_label} in {output_dir}.")
    error_counts = (
        published_df.sparkSession.read.parquet(f"{output_dir}/errors")
        .groupBy("problem")
        .count()
    )
    for problem, count in sorted(error_counts.collect()):
        print(
            f"Set aside as {problem}: {count}; see {output_dir}/errors.",
            file=sys.stderr,
        )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = _get_supplied_parameters(options)
    # Some jobs also write their own files and error tables.
    if "output_dir" in _get_report_parameters(options.name):
        kwargs["output_dir"] = options.output
    _WRITERS[options.format](
        QUERIES[options.name](spark, options.data, **kwargs), options.output, "result"
    )


def _get_report_parameters(report_name: str) -> list[str]:
    return list(inspect.signature(QUERIES[report_name]).parameters)


def _get_supplied_parameters(options: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name, value in vars(options).items()
        if name in _REPORT_PARAMETERS and value is not None
    }


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    build_data_folder(
        spark,
        options.output,
        options.lookups,
        now,
        options.inventory,
        options.production,
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    if glob_paths(spark, options.store, _CHECKPOINT):
        raise RejectedInputError(
            f"{options.store} is fed by a stream; put {options.rows} into its landing folder instead."
        )
    _open_store(spark, options).apply(
        read_table_at(spark, options.rows, STORE_INPUTS[options.kind]), options.delivery
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    start_stream(
        spark,
        table=STORE_INPUTS[options.kind],
        landing_dir=options.landing,
        store=_open_store(spark, options),
        checkpoint_dir=f"{options.store}/{_CHECKPOINT}",
        interval=options.every,
        files_per_batch=options.files_per_batch,
        raw=options.raw,
    ).awaitTermination()


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _open_store(spark, options)
    _WRITERS[options.format](store.read(), options.output, "result")
    if isinstance(store, PlantRegistry):
        _WRITERS[options.format](
            store.energy_types.read(), options.output, "energy_types"
        )


def _open_store(spark: SparkSession, options: argparse.Namespace) -> IncrementalStore:
    if options.kind == "series":
        return SeriesStore(
            spark, options.store, load_code_lookup(spark, options.lookups)
        )
    if options.kind == "plants":
        lookups = (
            read_lookup(spark, options.lookups, name)
            for name in ("energy_codes", "state_names")
        )
        return PlantRegistry(spark, options.store, *lookups)
    store_classes = {
        "generators": GeneratorStore,
        "alerts": StageAlerts,
        "load-monitor": LoadMonitor,
        "workbooks": WorkbookIngest,
    }
    return store_classes[options.kind](spark, options.store)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        required=True,
        help="folder in which the job replaces its own subfolders",
    )
    result = argparse.ArgumentParser(add_help=False, parents=[output])
    result.add_argument(
        "--format",
        choices=_WRITERS,
        default="parquet",
        help="format of <output>/result",
    )
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("kind", choices=STORE_INPUTS)
    store.add_argument("--store", required=True, help="folder of the stored tables")
    store.add_argument("--lookups", help=_LOOKUPS_HELP)
    registers = argparse.ArgumentParser(add_help=False)
    registers.add_argument(
        "--pages", required=True, help="folder or Parquet table of stored index pages"
    )
    registers.add_argument(
        "--workbooks",
        required=True,
        help="mirror of the site, or Parquet table of its files",
    )
    extracts = argparse.ArgumentParser(add_help=False)
    extracts.add_argument(
        "--extracts", required=True, help="folder or Parquet table of yearly workbooks"
    )
    extracts.add_argument(
        "--xls",
        action="store_true",
        help="also read binary .xls returns; else they are unreadable",
    )
    job = argparse.ArgumentParser(add_help=False, parents=[output])
    job.add_argument("--lookups", required=True, help=_LOOKUPS_HELP)
    job.add_argument(
        "--strict",
        action="store_true",
        help="stop at any file, sheet or key column that is lost",
    )

    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    inventory = commands.add_parser(
        "inventory", parents=[registers, job], help="publish the generator inventory"
    )
    inventory.set_defaults(run=_run_inventory)

    production = commands.add_parser(
        "production",
        parents=[extracts, job],
        help="publish the dimension and the series",
    )
    production.set_defaults(run=_run_production)

    sync = commands.add_parser(
        "sync", help="update published per-plant files, writing only those that change"
    )
    sync.add_argument("--data", required=True, help="folder of the loaded tables")
    sync.add_argument(
        "--output", required=True, help="folder that holds the published plant_series"
    )
    sync.set_defaults(run=_run_sync)

    preflight = commands.add_parser(
        "preflight",
        parents=[registers, extracts, output],
        help="check both jobs' input",
    )
    preflight.set_defaults(run=_run_preflight)

    load = commands.add_parser(
        "load",
        parents=[output],
        help="turn the jobs' output into tables for the reports",
    )
    load.add_argument("--inventory", help="output folder of the inventory job")
    load.add_argument("--production", help="output folder of the production job")
    load.add_argument("--lookups", required=True, help=_LOOKUPS_HELP)
    load.set_defaults(run=_run_load)

    commands.add_parser("list", help="list the reports")
    report = commands.add_parser(
        "report", parents=[result], help="run one report on a folder of tables"
    )
    report.add_argument("name", choices=QUERIES, metavar="name")
    report.add_argument("--data", required=True, help="folder of the loaded tables")
    for parameter, kwargs in _REPORT_PARAMETERS.items():
        report_names = (
            name for name in QUERIES if parameter in _get_report_parameters(name)
        )
        report.add_argument(
            _to_cli_flag(parameter), help=f"for {', '.join(report_names)}", **kwargs
        )
    report.set_defaults(run=_run_report)

    merge = commands.add_parser(
        "merge", parents=[store], help="merge one delivery into a store"
    )
    merge.add_argument(
        "--rows", required=True, help="Parquet file or folder of the delivered rows"
    )
    merge.add_argument(
        "--delivery",
        required=True,
        type=int,
        help="rising number; one already merged is skipped",
    )
    merge.set_defaults(run=_run_merge)

    stream = commands.add_parser(
        "stream", parents=[store], help="feed a store from a landing folder"
    )
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 hour'; else stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--raw",
        action="store_true",
        help="for workbooks: the files themselves arrive, not Parquet",
    )
    stream.set_defaults(run=_run_stream)

    export = commands.add_parser(
        "export", parents=[store, result], help="write out a store's main table"
    )
    export.set_defaults(run=_run_export)
    return parser
