"""Serve data for the web and analyst dashboards from a published run."""

import logging
from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis import dashboard
from pinproof.analysis.flags import filter_mappable, filter_anomalies
from pinproof.plans.ground_check import PublishedRun
from pinproof.sources.geojson import read_points, with_geometry_metadata
from pinproof.storage.scratch import store
from pinproof.vocabulary import AREA_NAMES, FACETS

log = logging.getLogger(__name__)


class DashboardView(NamedTuple):
    """The web dashboard panels. ``selection`` holds the filters applied to the other panels."""

    selection: DataFrame
    options: DataFrame
    summary: DataFrame
    extent: DataFrame
    recap: DataFrame


class AnalystView(NamedTuple):
    """The analyst dashboard panels, with one row per ``selection_id`` and matching item.

    ``anomalies`` is filtered by regency and officer, and includes rows without a position.
    ``markers`` has the mappable anomalies that match all facets. ``boundaries`` has the features
    of the selected area, with their geometry.
    """

    anomalies: DataFrame
    markers: DataFrame
    boundaries: DataFrame


class _Cache:
    """Cache of the tables that ``loader`` builds from a run, invalidated when the path changes."""

    def __init__(self, loader: Callable[[PublishedRun], Sequence[DataFrame]]):
        self._load = loader
        self._path: str | None = None
        self._tables: list[DataFrame] = []

    def tables(self, run: PublishedRun, path: str) -> list[DataFrame]:
        # A run that reuses an earlier stage publishes the same path, whose content is immutable.
        if path != self._path:
            loaded = self._load(run)
            self.clear()
            self._path, self._tables = path, [table.persist() for table in loaded]
            log.info("loaded %s of run %d", path, run.number)
        return self._tables

    def clear(self) -> None:
        for table in self._tables:
            table.unpersist()
        self._path, self._tables = None, []


class DashboardService:
    """Serve both dashboards from an output folder, caching their data between requests.

    Each request first reads one small file to look up the published run, and is served from that
    run alone. A run's GeoJSON is parsed once into a table in the shared folder, which executors
    then cache, so the file is not reread even after executor loss. The same applies to the map
    geometry in the analyst view. Each view is loaded lazily. Results returned before a new run is
    published continue to reflect their original run.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        self._spark, self._folder = spark, output_folder
        self._page = _Cache(_load_page_tables)
        self._analysts = _Cache(_load_analyst_tables)
        self._loading = Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def overview(self, selections: DataFrame) -> DataFrame:
        """Return one ``summarise_selections`` row per selection, with its source ``run_no``."""
        run_no, _, groups = self._current()
        summary = dashboard.summarise_selections(groups, selections)
        return summary.select(
            "selection_id", F.lit(run_no).alias("run_no"), *summary.columns[1:]
        )

    def view(self, **filters: str | None) -> DashboardView:
        """Return all panels for one set of facet filters, such as ``nmkab="KOTA A"``.

        As in the web UI, a district or village unavailable under its parent levels is reset to all.
        """
        requested = as_selection(self._spark, **filters)
        _, points, groups = self._current()
        resolved = dashboard.resolve_selections(groups, requested).first().asDict()
        active_filters = {facet: resolved[facet] for facet in FACETS}
        selection = as_selection(self._spark, **active_filters)
        panels = (
            selection.withColumn("was_reset", F.lit(resolved["was_reset"])),
            dashboard.get_selection_options(groups, **active_filters).orderBy(
                "facet", "place"
            ),
            dashboard.rank_regencies(groups, selection, weight="points").orderBy(
                "place"
            ),
            dashboard.merge_group_extents(groups, selection),
            dashboard.recap(
                dashboard.filter_by_selection(points, **active_filters),
                selection,
                placeholder="-",
            ),
        )
        return DashboardView(*(panel.drop("selection_id") for panel in panels))

    def explore(self, selections: DataFrame) -> AnalystView:
        """Return the same view as ``explore_published``, using cached anomalies and boundaries."""
        with self._loading:
            run = PublishedRun.open(self._spark, self._folder)
            anomalies, boundaries = self._analysts.tables(run, run.flagged_path)
        return _build_analyst_view(anomalies, boundaries, selections)

    def close(self) -> None:
        """Unpersist the cached tables. A later request reloads the published run."""
        with self._loading:
            self._page.clear()
            self._analysts.clear()

    def _current(self) -> tuple[int, DataFrame, DataFrame]:
        with self._loading:
            run = PublishedRun.open(self._spark, self._folder)
            points, groups = self._page.tables(run, run.points_path)
        return run.number, points, groups


def as_selection(spark: SparkSession, **filters: str | None) -> DataFrame:
    """Build a single-row selection DataFrame from facet filters, such as ``nmkab="KOTA A"``."""
    if unknown := filters.keys() - set(FACETS):
        raise ValueError(
            f"the facets are {', '.join(FACETS)}, not {', '.join(sorted(unknown))}"
        )
    return spark.range(0, 1, numPartitions=1).select(
        F.col("id").alias("selection_id"),
        *(F.lit(filters.get(facet)).cast("string").alias(facet) for facet in FACETS),
    )


def explore_published(
    spark: SparkSession, output_folder: str, selections: DataFrame
) -> AnalystView:
    """Build the analyst view from the last successful run's stored flagged table and map."""
    run = PublishedRun.open(spark, output_folder)
    return _build_analyst_view(
        _load_anomalies(run), with_geometry_metadata(run.features), selections
    )


def _load_anomalies(run: PublishedRun) -> DataFrame:
    return filter_anomalies(run.flagged).select(*dashboard.RECAP_COLUMNS, "nama_usaha")


def _load_page_tables(run: PublishedRun) -> tuple[DataFrame, DataFrame]:
    """Load a run's points, and their count and bounding box per combination of the four facets."""
    points = read_points(run.spark, run.points_path, dashboard.RECAP_COLUMNS)
    # Sort so that each cached batch spans few areas and filters can prune most batches.
    points = store(points.sortWithinPartitions(*FACETS)).table
    return points, store(dashboard.extent(points, *FACETS)).table


def _load_analyst_tables(run: PublishedRun) -> tuple[DataFrame, DataFrame]:
    """Load a run's anomalies, and its boundaries with metadata parsed from their geometry."""
    boundaries = with_geometry_metadata(run.features).sortWithinPartitions(*AREA_NAMES)
    return _load_anomalies(run), store(boundaries).table


def _build_analyst_view(
    anomalies: DataFrame, boundaries: DataFrame, selections: DataFrame
) -> AnalystView:
    anomaly_facets = ("nmkab", "gc_username")
    anomalies = dashboard.prefilter_by_selections(anomalies, selections, anomaly_facets)
    return AnalystView(
        dashboard.match_selections(anomalies, selections, anomaly_facets),
        dashboard.match_selections(
            filter_mappable(dashboard.prefilter_by_selections(anomalies, selections)),
            selections,
        ),
        dashboard.match_selections(boundaries, selections, AREA_NAMES),
    )
