"""Command-line interface with one subcommand per job. Run ``python -m roadrisk --help`` to list them."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadrisk.errors import MissingTableError
from roadrisk.jobs import daily, events, exports, layers, risk, sheets, staging
from roadrisk.operators import places, reports, routing
from roadrisk.operators.events import LOOKBACK_DAYS
from roadrisk.operators.proximity import DEFAULT_RADIUS_M
from roadrisk.operators.rates import Prior
from roadrisk.operators.roads import PRIMARY_CLASSES
from roadrisk.operators.sheets import (
    country_monthly,
    country_series,
    current_area_monthly,
)
from roadrisk.operators.tiles import ZOOM_LEVELS
from roadrisk.plans.catalog import named_queries
from roadrisk.session import build_session
from roadrisk.sinks.warehouse import Warehouse, check_table_name
from roadrisk.sources.feed import read_country_codes
from roadrisk.sources.files import read_landed_files, select_last_files_by_name
from roadrisk.sources.shapefiles import BoundaryNames, join_shapefile_components
from roadrisk.sources.tables import find_table
from roadrisk.streaming import events as event_streams
from roadrisk.streaming import monthly as monthly_streams
from roadrisk.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)


@dataclass
class Run:
    """Give a command access to its parsed options, its inputs and the output warehouse."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def table(self, name: str) -> DataFrame:
        """Look up a table in the data directory, then the warehouse, then the Spark catalog."""
        return find_table(
            self.spark, filter(None, (self.options.data, self.options.warehouse)), name
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def sheet_files(self, kind: str | None, suffix: str = "") -> DataFrame:
        if self.options.files:
            return read_landed_files(self.spark, self.options.files, f"*{suffix}")
        files_df = self.table("sheet_files")
        files_df = files_df.filter(files_df["file_name"].endswith(suffix))
        return files_df.filter(files_df["kind"] == kind) if kind else files_df

    def layer_files(self, kind: str) -> DataFrame:
        if not self.options.files:
            stored_files_df = self.table("layer_files")
            return stored_files_df.filter(stored_files_df["kind"] == kind)
        if self.options.unzipped:
            files_df = join_shapefile_components(
                read_landed_files(self.spark, self.options.files, "*.{shp,dbf}")
            )
        else:
            files_df = read_landed_files(self.spark, self.options.files, "*.zip")
        return files_df.withColumnRenamed("file_id", "layer_id")


Command = Callable[[Run], DataFrame | None]
Option = tuple[str, dict]

_COMMANDS: list[tuple[Command, tuple[Option, ...]]] = []


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(func: Command) -> Command:
        _COMMANDS.append((func, options))
        return func

    return register


def option(name: str, help_text: str, **kwargs: object) -> Option:
    return name, {"help": help_text, **kwargs}


COMMON_OPTIONS = (
    option(
        "--data",
        "folder of input tables; tables that it lacks are read from the warehouse",
    ),
    option("--warehouse", "folder to publish to", required=True),
    option("--master", "Spark master, if spark-submit does not set one"),
    option("--show", "number of result rows to print", type=int, default=20),
)
AS_OF_OPTION = option(
    "--as-of",
    "the day to look back from (default: today)",
    type=date.fromisoformat,
    default=datetime.now(UTC).date(),
)
FILES_OPTION = option(
    "--files", "file, folder or glob to read instead of the table of landed files"
)
UNZIPPED_OPTION = option(
    "--unzipped",
    "--files holds loose .shp and .dbf files, not archives",
    action="store_true",
)
MONTHLY_TABLE_OPTION = option(
    "--monthly-table",
    "table of monthly counts",
    type=check_table_name,
    default="area_months",
)
PRIOR_OPTIONS = (
    option("--alpha", "prior events", type=float, default=1.0),
    option("--beta", "prior months", type=float, default=1.0),
)
ROUTING_OPTIONS = (
    option(
        "--risk-weight", "how much risk counts beside distance", type=float, default=1.0
    ),
    option(
        "--method", "how to order the stops", choices=routing.METHODS, default="greedy"
    ),
)


@command(option("name", "the query to run", choices=named_queries(), metavar="NAME"))
def query(run: Run) -> DataFrame:
    """Run a named query over the data folder, and publish its result under that name."""
    if not run.options.data:
        raise ValueError("A named query needs --data")
    return run.warehouse.replace(
        run.options.name, named_queries()[run.options.name](run.spark, run.options.data)
    )


@command(
    option(
        "--source",
        "the feed's JSON response or a CSV cache (default: the country_codes table)",
    )
)
def list_countries(run: Run) -> DataFrame:
    """List the feed's countries, and refresh the CSV cache of the list."""
    countries_df = (
        read_country_codes(run.spark, run.options.source)
        if run.options.source
        else run.table("country_codes")
    )
    return places.list_countries(events.cache_countries(countries_df, run.warehouse))


@command()
def pull_event_feed(run: Run) -> DataFrame:
    """Replace the raw events with those of the landed feed responses. Fails if no pull is accepted."""
    return events.pull_event_feed(
        *run.tables("feed_pulls", "country_codes"), run.warehouse
    )


@command(
    option("places", "country names or region aliases", nargs="+"),
    option("--days-back", "length of the period", type=int, default=LOOKBACK_DAYS),
    AS_OF_OPTION,
)
def recent_events(run: Run) -> DataFrame:
    """Show the stored events of the last days in some places."""
    inputs = run.tables("events_raw", "country_codes")
    return places.recent_events(
        *inputs, run.options.places, run.options.as_of, run.options.days_back
    )


_MONTHLY_TARGET_OPTIONS = (
    option(
        "--destination",
        "table to replace",
        type=check_table_name,
        default=events.MONTHLY_EVENTS,
    ),
    option(
        "--dry-run", "print the totals without publishing them", action="store_true"
    ),
)


@command(
    option(
        "--source",
        "table of raw events",
        type=check_table_name,
        default=events.RAW_EVENTS,
    ),
    *_MONTHLY_TARGET_OPTIONS,
)
def events_to_monthly(run: Run) -> DataFrame:
    """Total the raw events per country and month."""
    source_df = run.table(run.options.source)
    return events.refresh_monthly_events(
        source_df, run.warehouse, run.options.destination, run.options.dry_run
    )


@command(FILES_OPTION, *_MONTHLY_TARGET_OPTIONS)
def event_snapshots_to_monthly(run: Run) -> DataFrame:
    """Total landed CSV event snapshots per country and month."""
    files_df = run.sheet_files("event_snapshot", ".csv")
    return events.monthly_events_from_snapshots(
        files_df, run.warehouse, run.options.destination, run.options.dry_run
    )


@command(
    option(
        "--source",
        "table with the batch of raw events",
        type=check_table_name,
        default=events.RAW_EVENTS,
    )
)
def upsert_event_revisions(run: Run) -> DataFrame:
    """Merge raw events into the table of each event's latest version."""
    return events.upsert_event_revisions(run.table(run.options.source), run.warehouse)


@command(
    FILES_OPTION, option("--skip-load", "update the manifest only", action="store_true")
)
def refresh_area_datasets(run: Run) -> DataFrame:
    """Update the download manifest from the dataset catalogs, then load the landed area sheets."""
    try:
        manifest_df = run.table(sheets.MANIFEST)
    except MissingTableError:
        manifest_df = None
    files_df = None if run.options.skip_load else run.sheet_files("area_sheet", ".csv")
    return sheets.refresh_area_datasets(
        run.table("dataset_catalogs"), run.warehouse, manifest_df, files_df
    )


@command(FILES_OPTION)
def load_area_monthly_csv(run: Run) -> DataFrame:
    """Load area-month CSV files, and publish their rows and their country totals together."""
    return sheets.load_area_monthly_csv(
        run.sheet_files("area_sheet", ".csv"), run.warehouse
    )


@command(FILES_OPTION)
def load_country_workbooks(run: Run) -> DataFrame:
    """Load country-month workbooks into a table and a tidy CSV."""
    return sheets.load_country_workbooks(
        run.sheet_files("country_sheet", ".xlsx"), run.warehouse
    )


@command(FILES_OPTION)
def read_area_workbooks(run: Run) -> DataFrame:
    """Load the cells of area workbooks as unchecked text."""
    return sheets.load_area_workbook_cells(
        run.sheet_files("area_sheet", ".xlsx"), run.warehouse
    )


@command(
    FILES_OPTION,
    option("--file", "load exactly this file instead of searching"),
    option("--sync", "then promote the rows to the clean table", action="store_true"),
    AS_OF_OPTION,
)
def load_latest_monthly_file(run: Run) -> DataFrame:
    """Replace the raw monthly table from each folder's last monthly file by name, or from one named file."""
    files_df = (
        read_landed_files(run.spark, run.options.file)
        if run.options.file
        else select_last_files_by_name(run.sheet_files(kind=None))
    )
    raw_df = sheets.load_monthly_files(files_df, run.warehouse)
    if run.options.sync:
        return staging.sync_monthly_clean(
            staging.raw_monthly_as_loads(raw_df), run.warehouse, run.options.as_of
        )
    return raw_df


@command(
    AS_OF_OPTION,
    option(
        "--standing",
        "table of earlier typed rows to merge in as well",
        type=check_table_name,
    ),
)
def sync_monthly_clean(run: Run) -> DataFrame:
    """Stage the landed monthly loads, upsert them into the clean table, and expire old staging rows."""
    existing_df = run.table(run.options.standing) if run.options.standing else None
    return staging.sync_monthly_clean(
        run.table("monthly_sheets"), run.warehouse, run.options.as_of, existing_df
    )


@command(option("iso", "three-letter country code"))
def country_totals(run: Run) -> DataFrame:
    """Show one country's monthly totals from the current area sheets."""
    return country_series(
        country_monthly(current_area_monthly(run.table("monthly_sheets")).accepted),
        run.options.iso,
    )


@command(
    MONTHLY_TABLE_OPTION,
    option("--descending", "latest month first", action="store_true"),
)
def monthly_totals(run: Run) -> DataFrame:
    """Show events and fatalities per month."""
    return reports.monthly_totals(
        run.table(run.options.monthly_table), run.options.descending
    )


@command(MONTHLY_TABLE_OPTION, AS_OF_OPTION)
def last_twelve_months_view(run: Run) -> DataFrame:
    """Rebuild the view of monthly totals from twelve months back."""
    return exports.refresh_last_twelve_months(
        run.table(run.options.monthly_table), run.warehouse, run.options.as_of
    )


@command(
    MONTHLY_TABLE_OPTION,
    AS_OF_OPTION,
    option(
        "--months",
        "length of the window",
        type=int,
        choices=reports.WINDOW_MONTHS,
        default=12,
    ),
    option("--region", "keep only this region"),
)
def dashboard_extract(run: Run) -> DataFrame:
    """Export the dashboard's rows as CSV."""
    options = run.options
    monthly_df = run.table(options.monthly_table)
    return exports.export_dashboard_extract(
        monthly_df, run.warehouse, options.as_of, options.months, options.region
    )


@command(FILES_OPTION, UNZIPPED_OPTION)
def load_road_layers(run: Run) -> DataFrame:
    """Load road shapefiles as they are, with a backup copy."""
    return layers.load_road_layers(run.layer_files("roads"), run.warehouse)


@command(
    FILES_OPTION,
    UNZIPPED_OPTION,
    option(
        "--district",
        "attribute that holds a district's name",
        default=BoundaryNames().district,
    ),
    option(
        "--region",
        "attribute that holds its region's name",
        default=BoundaryNames().region,
    ),
)
def load_boundary_layers(run: Run) -> DataFrame:
    """Replace the boundary table from district shapefiles, and list the layers that lack the names."""
    name_fields = BoundaryNames(run.options.district, run.options.region)
    return layers.load_boundary_layers(
        run.layer_files("boundaries"), run.warehouse, names=name_fields
    )


@command(FILES_OPTION, UNZIPPED_OPTION)
def bootstrap_road_layers(run: Run) -> DataFrame:
    """Replace the road table from shapefiles, and rebuild the simplified layer and the proximity view."""
    return layers.bootstrap_road_layers(
        run.layer_files("roads"), run.table("events_raw"), run.warehouse
    )


@command(MONTHLY_TABLE_OPTION)
def enrich_monthly_with_areas(run: Run) -> DataFrame:
    """Rebuild the table of monthly rows with the districts that contain them."""
    return layers.refresh_enriched_monthly(
        *run.tables(run.options.monthly_table, "admin_areas"), run.warehouse
    )


@command(
    option(
        "--radius",
        "metres within which an event is near a road",
        type=float,
        default=DEFAULT_RADIUS_M,
    )
)
def events_near_primary_roads(run: Run) -> DataFrame:
    """Rebuild the view of events near primary roads."""
    return layers.refresh_proximity_view(
        *run.tables("events_raw", "road_segments"), run.warehouse, run.options.radius
    )


@command(MONTHLY_TABLE_OPTION, *PRIOR_OPTIONS)
def update_road_risk_scores(run: Run) -> DataFrame:
    """Fit the district rates and replace the road risk table."""
    inputs = run.tables("road_segments", "admin_areas", run.options.monthly_table)
    return risk.update_risk_table(
        *inputs, run.warehouse, Prior(run.options.alpha, run.options.beta)
    )


@command(MONTHLY_TABLE_OPTION, AS_OF_OPTION, *PRIOR_OPTIONS)
def validate_risk_rmse(run: Run) -> DataFrame:
    """Show the error of the district rates on the most recent months."""
    inputs = run.tables(run.options.monthly_table, "admin_areas")
    return risk.validate_rates(
        *inputs, run.options.as_of, Prior(run.options.alpha, run.options.beta)
    )


@command(
    option("--limit", "number of stops", type=int, default=risk.ROUTE_STOPS),
    *ROUTING_OPTIONS,
)
def plan_route(run: Run) -> DataFrame:
    """Plan and publish one risk-aware route through primary roads."""
    options = run.options
    route_df = risk.plan_route(
        *run.tables("road_segments", "events_raw"),
        options.limit,
        options.risk_weight,
        options.method,
    )
    return run.warehouse.replace(risk.PLANNED_ROUTE, route_df).orderBy("stop_order")


@command(
    MONTHLY_TABLE_OPTION,
    option(
        "--rate-weight",
        "how much a district's rate counts beside distance",
        type=float,
        default=1.0,
    ),
    option(
        "--safe-rate",
        "events per month below which a district is safe",
        type=float,
        default=1.0,
    ),
)
def safest_exit_routes(run: Run) -> DataFrame:
    """Replace the layer that leads from every road junction to a quiet district."""
    inputs = run.tables("road_segments", "admin_areas", run.options.monthly_table)
    return risk.refresh_exit_routes(
        *inputs, run.warehouse, run.options.rate_weight, run.options.safe_rate
    )


@command(
    option("--min-zoom", "coarsest zoom level", type=int, default=min(ZOOM_LEVELS)),
    option("--max-zoom", "finest zoom level", type=int, default=max(ZOOM_LEVELS)),
)
def export_road_tiles(run: Run) -> DataFrame:
    """Replace the roads cut into web map tiles."""
    zoom_levels = range(run.options.min_zoom, run.options.max_zoom + 1)
    return exports.export_road_tiles(
        run.table("road_segments"), run.warehouse, zoom_levels
    )


@command(*ROUTING_OPTIONS)
def export_route_layers(run: Run) -> DataFrame:
    """Plan all requested routes, and write their GeoJSON layers to a folder named by the time."""
    output_dir = f"{run.warehouse.root}/route_layers"
    return exports.export_route_layers(
        run.table("route_stops"),
        output_dir,
        run.options.risk_weight,
        run.options.method,
    )


@command(
    option("--classes", "road classes", nargs="+", default=PRIMARY_CLASSES),
    option("--limit", "most roads", type=int),
)
def export_road_map(run: Run) -> DataFrame:
    """Export roads as GeoJSON features."""
    return exports.export_road_map(
        run.table("road_segments"),
        run.warehouse,
        run.options.classes,
        run.options.limit,
    )


@command(MONTHLY_TABLE_OPTION, AS_OF_OPTION)
def offline_map_packages(run: Run) -> DataFrame:
    """Export one offline map package per region."""
    inputs = run.tables(
        "road_segments", "admin_areas", run.options.monthly_table, "events_raw"
    )
    return exports.export_map_packages(*inputs, run.warehouse, run.options.as_of)


@command(AS_OF_OPTION)
def daily_refresh(run: Run) -> DataFrame:
    """Run or resume the daily workflow. Nothing is written unless all of its input tables exist."""
    return daily.DailyRefresh(*run.tables(*daily.INPUT_TABLES), run.options.as_of).run(
        run.warehouse
    )


# Stream name -> (start function, streaming source table, any static tables to join).
_STREAMS = {
    "event-feed": (event_streams.stream_event_feed, "feed_pulls"),
    "events-to-monthly": (event_streams.stream_monthly_events, "events_raw"),
    "road-event-counts": (
        event_streams.stream_road_event_counts,
        "events_raw",
        "road_segments",
    ),
    "fortnight-counts": (event_streams.stream_fortnight_counts, "events_raw"),
    "sync-monthly-clean": (monthly_streams.stream_monthly_clean, "monthly_sheets"),
    "area-event-rates": (
        monthly_streams.stream_area_event_rates,
        "area_months",
        "admin_areas",
    ),
}


@command(
    option("name", "the stream to run", choices=_STREAMS),
    option("landing", "folder in which its Parquet files land"),
    option(
        "--every",
        "keep running with this interval, such as '5 minutes', instead of stopping when caught up",
    ),
    option("--files-per-batch", "most files to take at once", type=int),
)
def stream(run: Run) -> None:
    """Apply newly landed files to a table, going on from where the last run stopped."""
    start_query, source_table, *static_tables = _STREAMS[run.options.name]
    stream_df = read_parquet_stream(
        run.spark, run.options.landing, source_table, run.options.files_per_batch
    )
    start_query(
        stream_df, *run.tables(*static_tables), run.warehouse, run.options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadrisk",
        description="Event risk on road networks, computed with PySpark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS:
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        for name, kwargs in (*options, *COMMON_OPTIONS):
            subparser.add_argument(name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 if an input is missing or invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadrisk").setLevel(logging.INFO)
    try:
        result_df = options.command(Run(build_session(options.master), options))
    except (MissingTableError, FileNotFoundError, ValueError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    if result_df is not None and options.show:
        result_df.show(options.show, truncate=40)
    return 0
