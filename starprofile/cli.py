"""Load health estimates into a star schema, add country codes, build maps and cluster locations."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starprofile.operators.centres import ClusterModel
from starprofile.operators.integrity import IntegrityError, audit_star
from starprofile.operators.profiles import build_profiles
from starprofile.operators.resolve import suggest_overrides, add_overrides
from starprofile.operators.star import Star, flatten
from starprofile.plans import clustering, dashboard, enrich, load, maps, stages
from starprofile.runtime import MAX_CATEGORIES
from starprofile.schema import EXPORT_ROWS, GAZETTEER
from starprofile.session import get_session
from starprofile.sources.export_csv import write_flat_facts
from starprofile.sources.geojson import read_feature_collections
from starprofile.sources.warehouse import Warehouse
from starprofile.streaming import intake, revisions
from starprofile.streaming.job import read_landing_stream

log = logging.getLogger(__name__)

_STREAM_JOBS = (
    "ingest",
    "quality",
    "latest",
    "totals",
    "layers",
    "scores",
    "locations",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 on a data integrity error, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starprofile").setLevel(logging.INFO)
    try:
        keep_superseded = getattr(args, "keep_superseded", None)
        args.command(
            Warehouse(get_session(), args.warehouse, args.database, keep_superseded),
            args,
        )
    except IntegrityError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_pipeline(warehouse: Warehouse, args: Namespace) -> None:
    """Run load, enrich, map and cluster, skipping stages whose inputs have not changed."""
    spark = warehouse.spark
    inputs = (
        args.exports,
        _load_gazetteer(spark, args),
        _read_boundary_features(spark, args),
    )
    stages.run_stages(warehouse, *inputs, args.k, silhouette=args.silhouette)
    if "enrich" not in stages.get_finished_stages(warehouse):
        raise IntegrityError("add overrides for the unmatched names and run again")


def _run_load(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV exports into the star schema."""
    load.load_csv(warehouse, args.exports, args.skip_loaded)


def _run_append(warehouse: Warehouse, args: Namespace) -> None:
    """Append export records to the star schema as new facts."""
    load.append_records(warehouse, _read_export_records(warehouse.spark, args))


def _run_merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert export records into the star schema, keeping the latest release of each cell."""
    load.merge_revisions(warehouse, _read_export_records(warehouse.spark, args))


def _run_enrich(warehouse: Warehouse, args: Namespace) -> None:
    """Store a country code for every location, or list all names that need an override."""
    gazetteer = _load_gazetteer(warehouse.spark, args)
    result = enrich.enrich_codes(warehouse, gazetteer)
    if not result.published:
        suggestions = suggest_overrides(result.unmatched, gazetteer)
        report_df = result.unmatched.join(suggestions, "location_name", "left")
        writer = csv.writer(sys.stdout)
        writer.writerow(report_df.columns)
        writer.writerows(report_df.orderBy(*report_df.columns).toLocalIterator())
        raise IntegrityError("add overrides for the unmatched names and run again")


def _run_map(warehouse: Warehouse, args: Namespace) -> None:
    """Write the shapes, values, legends and colours of the map."""
    maps.build_map(
        warehouse,
        _get_filtered_star(warehouse, args),
        _read_boundary_features(warehouse.spark, args),
    )


def _run_sweep(warehouse: Warehouse, args: Namespace) -> None:
    """Show inertia and silhouette scores for k from 2 to 10."""
    _show_all_rows(
        clustering.sweep_k(
            build_profiles(_get_filtered_star(warehouse, args)),
            silhouette=args.silhouette,
        )
    )


def _run_cluster(warehouse: Warehouse, args: Namespace) -> None:
    """Cluster the locations and overwrite the stored assignments."""
    profiles = build_profiles(_get_filtered_star(warehouse, args))
    clustering.fit_and_store(warehouse, profiles, args.k, silhouette=args.silhouette)
    _show_all_rows(warehouse.table(clustering.RATE_PROFILES_TABLE))
    _show_all_rows(warehouse.table(clustering.ROSTERS_TABLE))


def _run_dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the six dashboard tables."""
    dashboard.refresh_dashboard(warehouse, _get_filtered_star(warehouse, args))


def _run_audit(warehouse: Warehouse, args: Namespace) -> None:
    """Show the violation count for each constraint on the stored tables."""
    _show_all_rows(audit_star(Star(warehouse)))


def _run_export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the denormalized facts as CSV files."""
    write_flat_facts(flatten(_get_filtered_star(warehouse, args)), args.to)


def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates a table from export records in a landing directory."""
    spark, star = warehouse.spark, Star(warehouse)
    match args.job:
        case "ingest":
            job = intake.IngestJob(warehouse)
        case "quality":
            job = intake.DeliveryQualityJob(warehouse)
        case "latest":
            job = revisions.LatestEstimatesJob(warehouse)
        case "totals":
            job = revisions.KpiTotalsJob(warehouse, star)
        case "layers":
            job = revisions.MapLayersJob(warehouse, star)
        case "scores":
            model = ClusterModel.from_frame(warehouse.table(clustering.MODEL_TABLE))
            job = revisions.ClusterScoringJob(warehouse, star, model)
        case "locations":
            job = revisions.NewLocationsJob(
                warehouse, star, _load_gazetteer(spark, args)
            )
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(read_landing_stream(spark, args.records), **trigger).awaitTermination()


def _get_filtered_star(warehouse: Warehouse, args: Namespace) -> Star:
    return Star(warehouse).only(
        cause=args.cause, age=args.age, sex=args.sex, year=args.year
    )


def _read_export_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(EXPORT_ROWS.ddl).parquet(args.records)


def _load_gazetteer(spark: SparkSession, args: Namespace) -> DataFrame:
    def read_csv_or_parquet(path: str) -> DataFrame:
        is_csv = path.endswith(".csv")
        return (
            spark.read.csv(path, header=True, escape='"')
            if is_csv
            else spark.read.parquet(path)
        )

    if args.gazetteer is None:
        raise SystemExit("this command needs --gazetteer")
    gazetteer = read_csv_or_parquet(args.gazetteer).select(*GAZETTEER.columns)
    return (
        add_overrides(gazetteer, read_csv_or_parquet(args.overrides))
        if args.overrides
        else gazetteer
    )


def _read_boundary_features(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.boundaries.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(args.boundaries)
    return read_feature_collections(spark, args.boundaries)


def _show_all_rows(df: DataFrame) -> None:
    """Print a DataFrame with one row per category, sorted and untruncated."""
    df.orderBy(*df.columns).show(MAX_CATEGORIES, truncate=False)


_OPTIONS = {
    "exports": {"required": True, "help": "a CSV export, or a folder of them"},
    "skip-loaded": {
        "action": "store_true",
        "help": "pass over files that were loaded before",
    },
    "records": {
        "required": True,
        "help": "a folder of export records in Parquet files",
    },
    "gazetteer": {"help": "Parquet or CSV with the columns alias, iso3_code and kind"},
    "overrides": {"help": "Parquet or CSV with the columns alias and iso3_code"},
    "boundaries": {
        "required": True,
        "help": "GeoJSON collections or lines, or a .parquet table",
    },
    "k": {
        "type": int,
        "default": clustering.DEFAULT_K,
        "help": "the number of clusters",
    },
    "silhouette": {
        "choices": ("exact", "sampled"),
        "default": "exact",
        "help": "sampled is good to 0.02, and linear instead of quadratic in the locations",
    },
    "keep-superseded": {
        "type": int,
        "help": "delete all but so many of this run's old versions",
    },
    "to": {"required": True, "help": "a folder that does not exist yet"},
    "job": {"required": True, "choices": _STREAM_JOBS},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "cause": {"nargs": "+", "help": "only these causes"},
    "age": {"nargs": "+", "help": "only these age groups"},
    "sex": {"nargs": "+", "help": "only these sexes"},
    "year": {"nargs": "+", "type": int, "help": "only these years"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starprofile", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Warehouse, Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        subparser.add_argument(
            "--database", help="the name under which the catalog lists them"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(command=handler)

    gazetteer_options = ("gazetteer", "overrides")
    filter_options = ("cause", "age", "sex", "year")
    add_command(
        "run",
        _run_pipeline,
        "exports",
        *gazetteer_options,
        "boundaries",
        "k",
        "silhouette",
    )
    add_command("load", _run_load, "exports", "skip-loaded")
    add_command("append", _run_append, "records")
    add_command("merge", _run_merge, "records")
    add_command("enrich", _run_enrich, *gazetteer_options)
    add_command("map", _run_map, "boundaries", *filter_options)
    add_command("sweep", _run_sweep, "silhouette", *filter_options)
    add_command("cluster", _run_cluster, "k", "silhouette", *filter_options)
    add_command("dashboard", _run_dashboard, *filter_options)
    add_command("audit", _run_audit)
    add_command("export", _run_export, "to", *filter_options)
    add_command(
        "stream",
        _run_stream,
        "job",
        "records",
        "every",
        "keep-superseded",
        *gazetteer_options,
    )
    return parser
