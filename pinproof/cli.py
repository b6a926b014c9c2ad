"""Command-line interface: ``python -m pinproof --help``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pinproof import queries
from pinproof.analysis.dashboard import FLAG_AREA_CLUSTERING
from pinproof.analysis.flags import UnreadableCoordinates, filter_anomalies
from pinproof.plans import exports, register_updates, web_map
from pinproof.plans.business_frame import build_frame
from pinproof.plans.dashboard_view import (
    DashboardService,
    as_selection,
    explore_published,
)
from pinproof.plans.extract import read_register
from pinproof.plans.ground_check import NothingPublished, PublishedRun, run_ground_check
from pinproof.plans.map_index import index_map, load_map
from pinproof.plans.register_split import merge_listings, split_register
from pinproof.session import build_session
from pinproof.sources.listings import TooManyKeys, profile_keys, store_variant_listings
from pinproof.storage.files import ConcurrentWrite
from pinproof.storage.partitioned import HashedTable
from pinproof.storage.tables import VersionedTable
from pinproof.streaming import checks
from pinproof.streaming.ingest import DownloadIngest
from pinproof.vocabulary import CHECK_SCHEMA, FACETS

# Subcommand name -> (job class, static inputs required in addition to the stream).
_STREAMING_JOBS = {
    "downloads": (DownloadIngest, ()),
    "flags": (checks.CheckFlagging, ("map",)),
    "latest": (checks.LatestChecks, ()),
    "hourly": (checks.HourlyAnomalies, ("register", "map")),
    "open-anomalies": (checks.OpenAnomalies, ("register", "map")),
    "sessions": (checks.OfficerSessions, ()),
    "conflicts": (checks.ConflictAlerts, ()),
}
_INPUT_HELP = {
    "map": "a GeoJSON map file, a folder of them, or the output of index-map",
    "register": "Parquet table of the register, such as the clean table of ground-check",
}
# Exporters by product name. Each takes a published run and an output directory.
_EXPORTS: dict[str, Callable[[PublishedRun, str], object]] = {
    "tiles": lambda run, dest: web_map.export_tiles(
        run.boundaries(), filter_anomalies(run.flagged), dest
    ),
    "villages": lambda run, dest: web_map.export_villages(
        run.boundaries(), f"{dest}/villages.geojson"
    ),
    "simplified": lambda run, dest: web_map.export_simplified(
        run.boundaries().features, f"{dest}/simplified.geojson"
    ),
    "resolved": lambda run, dest: web_map.export_resolved(
        run.boundaries(), run.register(), f"{dest}/resolved.geojson"
    ),
    "point-shards": lambda run, dest: exports.export_points(
        run.flagged, dest, sharded=True
    ),
    "businesses": lambda run, dest: build_frame(run.register(), run.boundaries(), dest),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``pinproof.queries`` functions that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _ground_check(options: argparse.Namespace) -> None:
    paths = options.downloads, options.map, options.output
    layout = {"bucketed": options.bucketed, "clustering": options.clustering}
    try:
        stages = run_ground_check(
            build_session(), *paths, strict=not options.lenient, **layout
        )
    except UnreadableCoordinates as error:
        raise SystemExit(f"{error}; correct the record or pass --lenient") from error
    for name, stage in stages.items():
        print(f"{name:<10} {stage.rows:>12,} rows  {stage.path}")


def _split_register(options: argparse.Namespace) -> None:
    result = split_register(build_session(), options.listings, options.output)
    for file_name, record_count in result.file_sizes.sort(
        "file_name"
    ).toLocalIterator():
        print(f"read  {record_count:>12,} rows  {file_name}")
    for workbook in result.workbooks.manifest.sort("file_name").toLocalIterator():
        print(f"wrote {workbook.rows:>12,} rows  {workbook.file_name}")


def _merge_listings(options: argparse.Namespace) -> None:
    spark = build_session()
    if options.open:
        df = store_variant_listings(
            options.listings, VersionedTable(spark, options.table)
        ).table
        profile_keys(df).sort("records", ascending=False).show(100)
        return
    try:
        merge_listings(spark, options.listings, options.table).show(100)
    except TooManyKeys as error:
        raise SystemExit(f"{error}, with --open") from error


def _index_map(options: argparse.Namespace) -> None:
    boundaries = index_map(build_session(), options.map, options.output)
    print(
        f"{boundaries.features.count():,} features in {len(boundaries.index.tile_bytes):,} tiles"
    )


def _versions(options: argparse.Namespace) -> None:
    table = VersionedTable(build_session(), options.table)
    if options.restore is not None:
        table.restore(options.restore)
    if options.unused is not None:
        for folder in table.unused_folders(keep=options.unused):
            print(folder)
        return
    for version in filter(table.is_intact, range(1, table.versions() + 1)):
        print(version, *table.locations(version), sep="\n    ")


def _register(options: argparse.Namespace) -> None:
    spark, folder = build_session(), options.folder
    register = HashedTable(spark, f"{folder}/records", "idsbr")
    if options.action == "start":
        result = register_updates.initialize_register(
            register, read_register(spark, options.source)
        )
        print(f"{result.rows:>12,} businesses")
        return
    if not register.versions():
        raise SystemExit(f"{folder} holds no register; run 'register start' first")
    if options.action == "merge":
        download_df = register_updates.read_download(spark, options.source)
        rejects_table = VersionedTable(spark, f"{folder}/without_id")
        outcomes_df = register_updates.merge_download(
            register, download_df, rejects_table
        )
    else:
        checks_df = spark.read.schema(CHECK_SCHEMA).parquet(options.source)
        rejects_table = VersionedTable(spark, f"{folder}/unmatched_checks")
        applied_df = register_updates.apply_checks(register, checks_df, rejects_table)
        outcomes_df = applied_df.selectExpr(
            "IF(was_updated, 'updated', 'kept') AS outcome"
        )
    for outcome, count in sorted(outcomes_df.groupBy("outcome").count().collect()):
        print(f"{count:>12,} {outcome}")
    print(f"{rejects_table.read().count():>12,} set aside in {rejects_table.folder}")


def _dashboard(options: argparse.Namespace) -> None:
    spark = build_session()
    base_filters = {facet: getattr(options, facet) for facet in FACETS}
    requests = (
        map(json.loads, filter(str.strip, sys.stdin)) if options.keep_open else [{}]
    )
    with DashboardService(spark, options.published) as service:
        for index, filters in enumerate(
            (base_filters | request for request in requests), start=1
        ):
            if options.analyst and options.keep_open:
                view = service.explore(as_selection(spark, **filters))
            elif options.analyst:
                view = explore_published(
                    spark, options.published, as_selection(spark, **filters)
                )
            else:
                view = service.view(**filters)
            use_subfolder = options.output and options.keep_open
            _output_view(
                view, f"{options.output}/{index}" if use_subfolder else options.output
            )


def _output_view(view: NamedTuple, folder: str | None) -> None:
    for name, df in view._asdict().items():
        panel_df = df.drop("selection_id")
        if folder:
            panel_df.write.parquet(f"{folder}/{name}.parquet")
        else:
            print(name)
            panel_df.show(50, truncate=40)


def _export(options: argparse.Namespace) -> None:
    _EXPORTS[options.product](
        PublishedRun.open(build_session(), options.published), options.output
    )


def _watch(options: argparse.Namespace) -> None:
    spark = build_session()
    inputs = {}
    if "register" in options:
        inputs["register"] = read_register(spark, options.register)
    if "map" in options:
        inputs["boundaries"] = load_map(spark, options.map)
    if options.job is DownloadIngest:
        job = DownloadIngest(spark, options.output, options.inbox)
        job.watch(options.every, options.audit_every).awaitTermination()
    else:
        job = options.job(
            spark, options.output, partitions=options.partitions, **inputs
        )
        stream_df = checks.read_check_stream(
            spark, options.inbox, options.files_per_batch
        )
        job.start(stream_df, options.every).awaitTermination()
    job.result().show()


def _query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query) for name, query in discover_queries().items()
    }
    print(
        "".join(f"{name:<27} {summary}\n" for name, summary in summaries.items()),
        end="",
    )


def _add_streaming_subparsers(watch_parser: argparse.ArgumentParser) -> None:
    subparsers = watch_parser.add_subparsers(required=True)
    for name, (job_class, inputs) in _STREAMING_JOBS.items():
        parser = subparsers.add_parser(name, help=inspect.getdoc(job_class))
        parser.add_argument("inbox", help="folder in which new files land")
        parser.add_argument("output", help="folder for the tables and the checkpoint")
        for input_name in inputs:
            parser.add_argument(
                f"--{input_name}", required=True, help=_INPUT_HELP[input_name]
            )
        parser.add_argument(
            "--every", help="such as '1 minute'; by default stop once caught up"
        )
        if job_class is DownloadIngest:
            parser.add_argument(
                "--audit-every", default="10 minutes", help="for hidden, grown files"
            )
        else:
            parser.add_argument(
                "--files-per-batch", type=int, help="by default all that have landed"
            )
            parser.add_argument(
                "--partitions", type=int, help="of the state; set only once"
            )
        parser.set_defaults(run=_watch, job=job_class)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pinproof", description="Check the locations of a register."
    )
    commands = parser.add_subparsers(required=True)

    check = commands.add_parser(
        "ground-check", help="run or resume the whole location check"
    )
    check.add_argument("downloads", help="folder of JSON downloads")
    check.add_argument("map", help=_INPUT_HELP["map"])
    check.add_argument("output", help="folder for the tables and exports")
    check.add_argument(
        "--lenient", action="store_true", help="go on past unreadable coordinates"
    )
    check.add_argument(
        "--bucketed",
        action="store_true",
        help="keep the clean table in buckets, for several maps",
    )
    check.add_argument(
        "--unclustered",
        dest="clustering",
        action="store_const",
        default=FLAG_AREA_CLUSTERING,
        help="do not arrange the flagged table by flag and area",
    )
    check.set_defaults(run=_ground_check)

    index = commands.add_parser(
        "index-map", help="prepare a map once for all later jobs"
    )
    index.add_argument("map", help="a GeoJSON map file, or a folder of them")
    index.add_argument("output", help="new folder, to be given in place of the map")
    index.set_defaults(run=_index_map)

    merge = commands.add_parser(
        "merge-listings", help="keep all listing files as one table"
    )
    merge.add_argument("listings", help="folder of JSON listing files")
    merge.add_argument("table", help="folder of the table, which gets a new version")
    merge.add_argument(
        "--open", action="store_true", help="one VARIANT value per record"
    )
    merge.set_defaults(run=_merge_listings)

    versions = commands.add_parser(
        "versions", help="list the Parquet folders of each version"
    )
    versions.add_argument("table", help="folder of the table")
    versions.add_argument(
        "--restore", type=int, metavar="N", help="go back to version N"
    )
    versions.add_argument(
        "--unused",
        type=int,
        metavar="K",
        help="list the folders unused by the last K versions",
    )
    versions.set_defaults(run=_versions)

    register = commands.add_parser(
        "register", help="keep one current record per business"
    )
    register.add_argument("action", choices=("start", "merge", "checks"))
    register.add_argument(
        "source",
        help="start: a clean table; merge: JSON downloads; checks: Parquet field checks",
    )
    register.add_argument(
        "folder", help="folder for the table 'records' and for rejected rows"
    )
    register.set_defaults(run=_register)

    split = commands.add_parser("split-register", help="write one workbook per regency")
    split.add_argument("listings", help="folder of JSON listing files")
    split.add_argument("output", help="folder for the workbooks")
    split.set_defaults(run=_split_register)

    dashboard = commands.add_parser(
        "dashboard", help="explore the anomalies of a published run"
    )
    dashboard.add_argument("published", help="output folder of ground-check")
    for facet, level in zip(
        FACETS, ("regency", "district", "village", "officer"), strict=True
    ):
        dashboard.add_argument(
            f"--{level}", dest=facet, metavar="NAME", help=f"only this {level}"
        )
    dashboard.add_argument(
        "--analyst",
        action="store_true",
        help="list all anomalies, markers and boundaries instead",
    )
    dashboard.add_argument(
        "--keep-open",
        action="store_true",
        help='answer each line of standard input, such as {"nmkab": "KOTA A"}',
    )
    dashboard.add_argument(
        "--output", help="new Parquet folder; by default the first rows are shown"
    )
    dashboard.set_defaults(run=_dashboard)

    export = commands.add_parser(
        "export", help="make maps or the business frame of a run"
    )
    export.add_argument("product", choices=_EXPORTS)
    export.add_argument("published", help="output folder of ground-check")
    export.add_argument("output", help="folder to keep the export in")
    export.set_defaults(run=_export)

    _add_streaming_subparsers(
        commands.add_parser("watch", help="keep tables current as files arrive")
    )

    query = commands.add_parser("query", help="run a ready-made query on a data folder")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir", help="folder of <table>.parquet tables")
    query.add_argument(
        "--output", help="new Parquet folder; by default the first rows are shown"
    )
    query.set_defaults(run=_query)

    commands.add_parser("queries", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pinproof").setLevel(logging.INFO)
    try:
        options.run(options)
    except NothingPublished as error:
        raise SystemExit(f"{error}; run ground-check first") from error
    except ConcurrentWrite as error:
        raise SystemExit(f"{error}; that job's result stays") from error
