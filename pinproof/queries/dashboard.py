"""Dashboard queries, evaluated for every stored filter selection."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pinproof.analysis import dashboard
from pinproof.analysis.flags import filter_mappable, filter_anomalies
from pinproof.plans.dashboard_view import DashboardService, explore_published
from pinproof.plans.ground_check import prepare_run, run_ground_check
from pinproof.plans.register_updates import with_latest_checks
from pinproof.queries.dataset import Dataset
from pinproof.queries.validation import export_anomaly_geojson
from pinproof.storage import scratch
from pinproof.vocabulary import AREA_NAMES, FLAG


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published points in total and by regency for the web dashboard's side panel."""
    published = export_anomaly_geojson(spark, data_dir)
    return dashboard.rank_regencies(published, Dataset(spark, data_dir).selections())


def published_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web dashboard's table of published points, with dashes for null or empty values."""
    published = export_anomaly_geojson(spark, data_dir)
    return dashboard.recap(
        published, Dataset(spark, data_dir).selections(), placeholder="-"
    )


def anomaly_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysts' table of anomalies, mappable or not, filtered by regency and officer."""
    dataset = Dataset(spark, data_dir)
    anomalies = filter_anomalies(dataset.stored_flagged())
    return dashboard.recap(
        anomalies, dataset.selections(), facets=("nmkab", "gc_username")
    )


def anomaly_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers and pop-up details for the analysts' maps."""
    dataset = Dataset(spark, data_dir)
    return dashboard.markers(
        filter_mappable(filter_anomalies(dataset.stored_flagged())),
        dataset.selections(),
    )


def explore_ground_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw files and return the analysts' panels from its outputs."""
    dataset = Dataset(spark, data_dir)
    output_folder = scratch.create_scratch_folder(spark)
    with dataset.briefly_unpacked("register_files", "boundary_files") as input_folders:
        run_ground_check(spark, *input_folders, output_folder)
    view = explore_published(spark, output_folder, dataset.selections())
    recap, markers, boundaries = (
        df.selectExpr("*", f"'{panel}' AS panel")
        for df, panel in zip(view, ("recap", "marker", "boundary"), strict=True)
    )
    return (
        recap.unionByName(markers, allowMissingColumns=True)
        .unionByName(boundaries, allowMissingColumns=True)
        .select(
            *(
                "selection_id",
                "panel",
                *AREA_NAMES,
                "idsbr",
                "nama_usaha",
                "latitude_gc",
            ),
            *("longitude_gc", "gc_username", FLAG, "idsls", "lon", "lat", "vertices"),
        )
    )


def dashboard_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot an open dashboard before, during and after publishing a run with the field checks."""
    dataset = Dataset(spark, data_dir)
    output_folder = scratch.create_scratch_folder(spark)
    prepare_attempt = partial(
        prepare_run,
        features=dataset.features(),
        output_folder=output_folder,
        strict=False,
        boundaries=dataset.boundaries(),
    )
    with DashboardService(spark, output_folder) as service:
        prepare_attempt(dataset.register()).publish()
        snapshots = [service.overview(dataset.selections())]
        second_attempt = prepare_attempt(
            with_latest_checks(dataset.register(), dataset.checks())
        )
        snapshots.append(service.overview(dataset.selections()))
        second_attempt.publish()
        snapshots.append(service.overview(dataset.selections()))
        numbered_snapshots = (
            df.selectExpr(f"{n} AS moment", "*") for n, df in enumerate(snapshots, 1)
        )
        return scratch.store(reduce(DataFrame.union, numbered_snapshots)).table


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted filter options for regency, district, village and officer."""
    return dashboard.get_facet_options(Dataset(spark, data_dir).anomalous_records())


def cascading_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district and village options available under the selected parent filters."""
    dataset = Dataset(spark, data_dir)
    return dashboard.get_cascading_options(
        filter_mappable(dataset.anomalous_records()), dataset.selections()
    )


def resolve_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection after resetting any district or village that is no longer available."""
    dataset = Dataset(spark, data_dir)
    return dashboard.resolve_selections(
        filter_mappable(dataset.anomalous_records()), dataset.selections()
    )


def selection_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box that the map zooms to for each selection."""
    dataset = Dataset(spark, data_dir)
    points = filter_mappable(dataset.anomalous_records())
    return dashboard.compute_selection_extents(
        points, dataset.selections(), weight="copies"
    )


def boundary_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary features matching each selection. The officer facet does not apply."""
    dataset = Dataset(spark, data_dir)
    matched = dashboard.match_selections(
        dataset.features(), dataset.selections(), AREA_NAMES
    )
    return matched.select("selection_id", "feature_no", "idsls")


def anomaly_facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the anomaly counts for every combination of filters."""
    cube = dashboard.build_facet_cube(
        Dataset(spark, data_dir).anomalous_records(), weight="copies"
    )
    return scratch.store(cube).table


def anomaly_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anomalies by web map tile for zoom levels 8 to 14."""
    points = filter_mappable(Dataset(spark, data_dir).anomalous_records())
    return dashboard.count_by_tile(points, weight="copies")
