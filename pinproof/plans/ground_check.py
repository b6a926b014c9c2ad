"""End-to-end location validation pipeline, from raw downloads and map files to published exports.

The four stages write under the output folder::

    attempt-<n>/clean/                    attempt-<n>/regencies/
    attempt-<n>/flagged/                  attempt-<n>/anomali_titik.geojson
    attempt-<n>/map.parquet               ledger/, published/

Each attempt writes to its own folder, so its outputs are isolated from aborted or earlier attempts
and readers always see a complete set, even if a run fails. The ledger records each completed stage
with a fingerprint of its inputs, and later attempts skip stages whose inputs are unchanged. The
highest-numbered record in ``published`` points to the current outputs and is appended only after
all four stages complete. Files are never overwritten. Attempts may run concurrently, but an
attempt cannot be published once a later one has been.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from pinproof.analysis.dashboard import FLAG_AREA_CLUSTERING
from pinproof.analysis.flags import flag_register, filter_anomalies
from pinproof.operators.containment import BoundaryMap, with_polygons
from pinproof.operators.relational import select_as_strings, repartition_scan
from pinproof.plans.exports import POINTS_FILE, export_points, export_workbooks
from pinproof.plans.extract import extract_downloads, read_register
from pinproof.plans.map_index import indexed_features
from pinproof.session import HASH_JOIN_SETTINGS, session_defaults
from pinproof.sources.downloads import DOWNLOAD_SUFFIX
from pinproof.sources.folders import list_documents
from pinproof.sources.geojson import read_boundaries, with_feature_no
from pinproof.storage import files
from pinproof.storage.bucketed import Bucketed, BucketedTable
from pinproof.storage.clustering import Clustering
from pinproof.storage.scratch import release, store, temp_folder
from pinproof.storage.tables import VersionedTable, read_table
from pinproof.vocabulary import REGISTER_COLUMNS

log = logging.getLogger(__name__)

STAGE_OUTPUTS = {
    "extract": "clean",
    "flag": "flagged",
    "workbooks": "regencies",
    "geojson": POINTS_FILE,
}
_MAP, _MAP_INDEX = "map.parquet", "map-index"
_LEDGER, _PUBLISHED = "ledger", "published"
_INITIAL_RUN_STATE = {"attempt": 0, "stages": {}}


@dataclass(frozen=True)
class FinishedStage:
    """A completed stage's attempt number, input fingerprint, output path and row count."""

    attempt: int
    inputs: str
    path: str
    rows: int


def _log_progress(stage: str, message: str) -> None:
    log.info("%s: %s", stage, message)


def run_ground_check(
    spark: SparkSession,
    downloads_folder: str,
    map_folder: str,
    output_folder: str,
    strict: bool = True,
    on_progress: Callable[[str, str], None] = _log_progress,
    bucketed: bool = False,
    clustering: Clustering | None = FLAG_AREA_CLUSTERING,
) -> dict[str, FinishedStage]:
    """Run or resume the pipeline and return the published stages by name.

    The first stage failure aborts the run with its error. ``on_progress`` receives a stage name and
    a message before the stage is recorded as complete, and can cancel the run by raising.

    ``map_folder`` may be the output of ``index_map``. A ``bucketed`` clean table is shuffled once
    and can then be flagged against any number of maps without reshuffling. ``clustering`` the
    flagged table costs a shuffle but enables data skipping for exports and analyst queries.
    """
    attempt = Attempt(spark, output_folder, on_progress)

    def write_clean_table(path: str) -> int:
        if not bucketed:
            return extract_downloads(spark, downloads_folder, path).rows
        with temp_folder(spark) as folder:
            records = extract_downloads(spark, downloads_folder, folder).table
            return BucketedTable(spark, path, "idsbr").replace(records).rows

    download_files = _list_files(spark, downloads_folder, DOWNLOAD_SUFFIX)
    extract_stage = attempt.run(
        "extract", (download_files, bucketed), write_clean_table
    )
    is_indexed = BoundaryMap.is_saved(spark, map_folder)

    def write_flagged_table(path: str) -> int:
        clean_table = BucketedTable(spark, extract_stage.path, "idsbr")
        register = clean_table.for_joins() if bucketed else clean_table.read()
        features = (indexed_features if is_indexed else read_boundaries)(
            spark, map_folder
        )
        boundaries = BoundaryMap.open(spark, map_folder) if is_indexed else None
        return _run_flag_stage(register, features, boundaries, path, strict, clustering)

    map_files = _list_files(spark, map_folder)
    if is_indexed:
        map_files = sorted(indexed_features(spark, map_folder).inputFiles())
    attempt.export(
        attempt.run(
            "flag", (extract_stage, map_files, strict, clustering), write_flagged_table
        )
    )
    return attempt.publish()


def prepare_run(
    register: DataFrame,
    features: DataFrame,
    output_folder: str,
    strict: bool = True,
    boundaries: BoundaryMap | None = None,
) -> "Attempt":
    """Write all outputs for an existing register DataFrame, such as one with new field checks.

    ``features`` holds numbered boundaries with their ``geometry``; pass ``boundaries`` to reuse a
    map already prepared for joins. Outputs are not visible to readers until the returned attempt
    is published.
    """
    spark = register.sparkSession
    attempt = Attempt(spark, output_folder)

    def write_clean_table(path: str) -> int:
        with session_defaults(spark, HASH_JOIN_SETTINGS):
            return (
                VersionedTable(spark, path)
                .replace(select_as_strings(register, REGISTER_COLUMNS))
                .rows
            )

    # A DataFrame has no fingerprint, so stages from earlier attempts are never reused.
    extract_stage = attempt.run("extract", uuid.uuid4(), write_clean_table)

    def write_flagged_table(path: str) -> int:
        records = read_table(spark, extract_stage.path)
        return _run_flag_stage(
            records, features, boundaries, path, strict, FLAG_AREA_CLUSTERING
        )

    attempt.export(attempt.run("flag", extract_stage, write_flagged_table))
    return attempt


def _run_flag_stage(
    register: DataFrame | Bucketed,
    features: DataFrame,
    boundaries: BoundaryMap | None,
    path: str,
    strict: bool,
    clustering: Clustering | None,
) -> int:
    stored_map = store(features, _sibling_path(path, _MAP)).table
    boundaries = boundaries or BoundaryMap.prepare(
        with_polygons(repartition_scan(stored_map.select("geometry")))
    )
    flagged = VersionedTable(features.sparkSession, path, clustering=clustering)
    with session_defaults(features.sparkSession, HASH_JOIN_SETTINGS):
        return flagged.replace(flag_register(register, boundaries, strict)).rows


def _repartition_anomalies(flagged: DataFrame) -> DataFrame:
    """Materialize the anomalies as a scratch table, repartitioned evenly across all cores.

    Clustering concentrates them in a few adjacent row groups, so with a plain scan one or two
    tasks would render and compress all exports.
    """
    spark = flagged.sparkSession
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": str(FLAG_AREA_CLUSTERING.row_group_bytes)
    }
    repartitioned = filter_anomalies(flagged).repartition(
        spark.sparkContext.defaultParallelism
    )
    with session_defaults(spark, scan_settings):
        return store(repartitioned).table


def published_stages(
    spark: SparkSession, output_folder: str
) -> dict[str, FinishedStage]:
    """Return the stages of the latest published run, or an empty dict if there is none."""
    publish_log = files.AppendOnlyLog(
        f"{files.qualify_path(spark, output_folder)}/{_PUBLISHED}"
    )
    return (
        _parse_stages(publish_log[run_count - 1])
        if (run_count := len(publish_log))
        else {}
    )


class NothingPublished(FileNotFoundError):
    """Raised when an output folder has no published run."""


@dataclass(frozen=True)
class PublishedRun:
    """The stored outputs of the latest published run."""

    spark: SparkSession
    # 1-based run number, in publication order.
    number: int
    clean_path: str
    flagged_path: str
    points_path: str

    @classmethod
    def open(cls, spark: SparkSession, output_folder: str) -> "PublishedRun":
        publish_log = files.AppendOnlyLog(
            f"{files.qualify_path(spark, output_folder)}/{_PUBLISHED}"
        )
        if not (run_number := len(publish_log)):
            raise NothingPublished(f"no run has been published in {output_folder}")
        stages = publish_log[run_number - 1]["stages"]
        paths = (stages[name]["path"] for name in ("extract", "flag", "geojson"))
        return cls(spark, run_number, *paths)

    @cached_property
    def flagged(self) -> DataFrame:
        return read_table(self.spark, self.flagged_path)

    @cached_property
    def features(self) -> DataFrame:
        """The boundary features used by the run, as returned by ``read_boundaries``."""
        return self.spark.read.parquet(_sibling_path(self.flagged_path, _MAP))

    def register(self) -> DataFrame:
        """Return the clean table with the ``record_no`` column required by the analyses."""
        return store(read_register(self.spark, self.clean_path)).table

    def boundaries(self) -> BoundaryMap:
        """Return the numbered map, prepared for joins. The first call builds and saves its index."""
        folder = _sibling_path(self.flagged_path, _MAP_INDEX)
        features = self.features
        if BoundaryMap.is_saved(self.spark, folder):
            return BoundaryMap.open(self.spark, folder)
        numbered = (
            features if "feature_no" in features.columns else with_feature_no(features)
        )
        return BoundaryMap.prepare(with_polygons(numbered)).save(folder)

    def name_tables(self, prefix: str) -> None:
        """Point the catalog views ``<prefix>clean`` and ``<prefix>flagged`` at this run."""
        for name, path in (("clean", self.clean_path), ("flagged", self.flagged_path)):
            VersionedTable(self.spark, path, prefix + name)


class Attempt:
    """A single execution of the pipeline stages, tracked in the ledger."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_progress: Callable[[str, str], None] = _log_progress,
    ):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._on_progress = on_progress
        # The latest ledger record always holds the highest attempt number started so far.
        self._ledger = files.AppendOnlyLog(f"{self._folder}/{_LEDGER}")
        start_record = self._ledger.extend(
            lambda latest: latest | {"attempt": latest["attempt"] + 1},
            _INITIAL_RUN_STATE,
        )
        self._number = start_record["attempt"]
        self._finished = _parse_stages(start_record)

    def run(
        self, stage: str, inputs: object, write_output: Callable[[str], int]
    ) -> FinishedStage:
        """Run a stage, or reuse its previous output if that is up to date.

        ``write_output`` writes the stage to the given path and returns the row count.
        """
        fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
        previous = self._finished.get(stage)
        if previous and previous.inputs == fingerprint and files.exists(previous.path):
            self._on_progress(stage, f"kept from attempt {previous.attempt}")
            return previous

        path = f"{self._folder}/attempt-{self._number}/{STAGE_OUTPUTS[stage]}"
        row_count = write_output(path)
        self._on_progress(stage, f"{row_count} rows")
        self._finished[stage] = FinishedStage(
            self._number, fingerprint, path, row_count
        )
        self._ledger.extend(lambda latest: self._record(latest["attempt"]))
        return self._finished[stage]

    def export(self, flagged: FinishedStage) -> None:
        """Run the workbook and GeoJSON export stages for a flagged table."""

        @cache
        def get_anomalies() -> DataFrame:
            anomalies = _repartition_anomalies(read_table(self._spark, flagged.path))
            cleanup.callback(release, anomalies)
            return anomalies

        with ExitStack() as cleanup:
            self.run(
                "workbooks",
                flagged,
                lambda path: export_workbooks(get_anomalies(), path).rows,
            )
            self.run(
                "geojson", flagged, lambda path: export_points(get_anomalies(), path)
            )

    def publish(self) -> dict[str, FinishedStage]:
        """Atomically publish the completed stages as the current outputs.

        Raises ``ConcurrentWrite`` if an attempt that started later is already published.
        """

        def build_publish_record(latest: dict) -> dict:
            if latest["attempt"] > self._number:
                raise files.ConcurrentWrite(
                    f"attempt {latest['attempt']} was published before attempt {self._number} ended"
                )
            return self._record(self._number)

        files.AppendOnlyLog(f"{self._folder}/{_PUBLISHED}").extend(
            build_publish_record, _INITIAL_RUN_STATE
        )
        return {stage: self._finished[stage] for stage in STAGE_OUTPUTS}

    def _record(self, attempt: int) -> dict:
        stages = {stage: asdict(finished) for stage, finished in self._finished.items()}
        return {"attempt": attempt, "stages": stages}


def _parse_stages(record: dict) -> dict[str, FinishedStage]:
    return {name: FinishedStage(**stage) for name, stage in record["stages"].items()}


def _sibling_path(path: str, name: str) -> str:
    return f"{path.rpartition('/')[0]}/{name}"


def _list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[dict]:
    return list_documents(files.qualify_path(spark, folder), suffix).to_pylist()
