"""Streaming jobs that maintain tables derived from field checks.

Devices may deliver a check days late or more than once, and none may be dropped, so these jobs
have no watermark. Their final output is independent of micro-batch size and order. All check
state is held in Spark's state store. The only previous output that a batch reads is the latest
totals per regency.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.analysis.field_checks import (
    find_conflicting_checks,
    flag_checks,
    latest_checks,
)
from pinproof.analysis.register_quality import get_latest_records
from pinproof.functions.text import default_if_blank
from pinproof.functions.times import utc_hour_sql
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.relational import join_lookup
from pinproof.storage import scratch
from pinproof.storage.partitioned import HashedTable
from pinproof.streaming import state
from pinproof.streaming.job import EnrichingJob, StreamJob
from pinproof.vocabulary import (
    CHECK_COLUMNS,
    CHECK_SCHEMA,
    FLAG,
    HAS_OFFICER,
    IS_ANOMALY,
    IS_FOUND,
    IS_INVALID,
    IS_OUTSIDE,
    UNKNOWN_REGENCY,
)

_MIN_TIMESTAMP = -(2**63)


def read_check_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream checks from Parquet files in ``folder``, with no batch size limit by default."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.load(folder, "parquet", CHECK_SCHEMA, **options)


def _deduplicate_checks(stream: DataFrame, condition: str = "true") -> DataFrame:
    # dropDuplicates shuffles every row to its state partition, so deduplicate locally first.
    locally_deduped = stream.filter(condition).mapInArrow(
        _deduplicate_within_batches, stream.schema
    )
    return locally_deduped.dropDuplicates(["check_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["check_id"].unique(), batch["check_id"]))


def _prepare_boundaries(boundaries: BoundaryMap) -> BoundaryMap:
    return boundaries.merging_copies("feature_no").for_small_batches("feature_no")


class CheckFlagging(StreamJob):
    """Flags each check against the boundary map on arrival, while the officer can still fix it."""

    schemas = {"flagged": f"{CHECK_SCHEMA}, feature_no BIGINT, {FLAG} STRING"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        boundaries: BoundaryMap,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, partitions)
        self._boundaries = _prepare_boundaries(boundaries)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_checks(stream)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.append(batch_id, flagged=flag_checks(batch, self._boundaries))

    def result(self) -> DataFrame:
        return self.tables.read("flagged")


class LatestChecks(StreamJob):
    """Maintains the latest check and the distinct check count (``checks``) for each business."""

    output_mode = "update"
    schemas = {
        "latest": f"idsbr STRING, check_id BIGINT, {' STRING, '.join(CHECK_COLUMNS)} STRING, "
        "checked_at TIMESTAMP, checks BIGINT"
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        # Structs compare field by field with nulls first, so the maximum is the latest check.
        latest_expr = (
            f"max(struct(checked_at, check_id, {', '.join(CHECK_COLUMNS)})) AS latest"
        )
        by_business = _deduplicate_checks(stream, "idsbr IS NOT NULL").groupBy("idsbr")
        return by_business.agg(F.expr(latest_expr), F.expr("count(*) AS checks"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.append(batch_id, latest=batch.select("idsbr", "latest.*", "checks"))

    def result(self) -> DataFrame:
        return self.tables.read_newest("latest", ["idsbr"])


class _RegencyJob(EnrichingJob):
    """Base class for jobs that enrich flagged checks with the regency of their business."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        register: DataFrame,
        boundaries: BoundaryMap,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, partitions)
        self._boundaries = _prepare_boundaries(boundaries)
        self._regencies = HashedTable(
            spark, scratch.create_scratch_folder(spark), "idsbr"
        )
        self._regencies.replace(
            get_latest_records(register).select("idsbr", "kdkab", "nmkab")
        )

    def _flagged(self, checks: DataFrame) -> DataFrame:
        regencies = self._regencies.matching(checks.select("idsbr").distinct())
        return join_lookup(flag_checks(checks, self._boundaries), regencies, ["idsbr"])


class HourlyAnomalies(_RegencyJob):
    """Counts checks and anomalies per regency and event-time hour. Late data updates past hours."""

    output_mode = "update"
    enriched_schema = "check_id BIGINT, hour_start TIMESTAMP, kdkab STRING, outside BOOLEAN, invalid BOOLEAN"
    schemas = {
        "hours": "hour_start TIMESTAMP, kdkab STRING, checks BIGINT, outside BIGINT, invalid BIGINT"
    }

    def enrich(self, batch: DataFrame) -> DataFrame:
        return self._flagged(batch.filter("checked_at IS NOT NULL")).selectExpr(
            "check_id",
            f"{utc_hour_sql('checked_at')} AS hour_start",
            "kdkab",
            f"{IS_OUTSIDE} AS outside",
            f"{IS_INVALID} AS invalid",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        by_hour_and_regency = stream.dropDuplicates(["check_id"]).groupBy(
            "hour_start", "kdkab"
        )
        return by_hour_and_regency.agg(
            F.expr("count(*) AS checks"),
            F.expr("count_if(outside) AS outside"),
            F.expr("count_if(invalid) AS invalid"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.append(batch_id, hours=batch)

    def result(self) -> DataFrame:
        return self.tables.read_newest("hours", ["hour_start", "kdkab"])


class OpenAnomalies(_RegencyJob):
    """Publishes per-regency counts of businesses with an anomalous latest check, every batch."""

    output_mode = "update"
    enriched_schema = f"idsbr STRING, {state.BUSINESS_STATE_SCHEMA}"
    schemas = {
        "counts": "regency_label STRING, businesses BIGINT, open_anomalies BIGINT"
    }

    def enrich(self, batch: DataFrame) -> DataFrame:
        return self._flagged(latest_checks(batch)).select(
            "idsbr",
            F.coalesce(F.unix_micros("checked_at"), F.lit(_MIN_TIMESTAMP)).alias(
                "moment"
            ),
            "check_id",
            default_if_blank("nmkab", UNKNOWN_REGENCY).alias("regency_label"),
            F.expr(f"bigint({IS_ANOMALY}) AS is_open"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return state.compute_count_deltas(stream)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("businesses", "open_anomalies")
        )
        counts = (
            self.result().unionByName(batch).groupBy("regency_label").agg(*sum_exprs)
        )
        self.tables.append(batch_id, counts=counts.filter("businesses > 0"))

    def result(self) -> DataFrame:
        return self.tables.read_last("counts")


class OfficerSessions(StreamJob):
    """Sessionizes each officer's checks. A late check can extend a session or merge two."""

    schemas = {
        "sessions": "gc_username STRING, started_at TIMESTAMP, ended_at TIMESTAMP, "
        "checks BIGINT, found BIGINT"
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 30 * 60,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, partitions)
        self._gap_seconds = gap_seconds

    def transform(self, stream: DataFrame) -> DataFrame:
        checks = _deduplicate_checks(
            stream, f"checked_at IS NOT NULL AND {HAS_OFFICER}"
        )
        return state.sessionize_checks(checks, self._gap_seconds)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.append(batch_id, sessions=batch)

    def result(self) -> DataFrame:
        """Return current sessions. Sessions only grow, so one covered by another is superseded."""
        previous_end_expr = """max(ended_at) OVER (PARTITION BY gc_username ORDER BY started_at
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        return (
            self.tables.read_newest("sessions", ["gc_username", "started_at"])
            .withColumn("reached", F.expr(previous_end_expr))
            .filter("reached IS NULL OR reached < started_at")
            .drop("reached")
        )


class ConflictAlerts(StreamJob):
    """Emits an alert when two officers disagree, within a day, on whether a business was found."""

    schemas = {
        "alerts": "found_check_id BIGINT, other_check_id BIGINT, idsbr STRING, "
        "found_by STRING, other_by STRING, other_result STRING"
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 24 * 3600,
        partitions: int | None = None,
    ):
        super().__init__(spark, folder, partitions)
        self._window_seconds = window_seconds

    def transform(self, stream: DataFrame) -> DataFrame:
        """Find conflicts with a stream-stream join.

        Each pair is emitted only once, in the batch in which its second check arrives.
        """
        complete_checks = stream.dropna(subset=["idsbr", "checked_at"]).filter(
            HAS_OFFICER
        )
        checks = complete_checks.select(
            "check_id", "idsbr", "gc_username", "gcs_result", "checked_at"
        )
        found_checks = _deduplicate_checks(checks, IS_FOUND)
        other_checks = _deduplicate_checks(
            checks, f"gcs_result != '' AND NOT {IS_FOUND}"
        )
        return find_conflicting_checks(found_checks, other_checks, self._window_seconds)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.append(batch_id, alerts=batch)

    def result(self) -> DataFrame:
        return self.tables.read("alerts")
