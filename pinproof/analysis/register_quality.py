"""Profile the register and check its consistency, internally and against the map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.flags import count_verdicts
from pinproof.functions.text import area_code_sql, industry_code, village_id
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.ordering import first_per_group
from pinproof.operators.relational import join_lookup
from pinproof.vocabulary import AREA_CODES, AREA_NAMES, IS_FOUND, REGISTER_COLUMNS


def get_latest_records(register: DataFrame) -> DataFrame:
    """Return the last record in the extract for each non-null business id."""
    return first_per_group(
        register.filter("idsbr IS NOT NULL"), ["idsbr"], "record_no DESC"
    )


def find_duplicate_ids(register: DataFrame, boundaries: BoundaryMap) -> DataFrame:
    """Find duplicate ids, with the join fan-out and conflicting verdicts they cause in flagging."""
    # Hash the 33 columns into one digest to reduce shuffle size.
    row_hash_sql = f"unhex(sha2(to_json(struct({', '.join(REGISTER_COLUMNS)})), 256))"
    duplicates = (
        register.filter("idsbr IS NOT NULL")
        .groupBy("idsbr")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"count(DISTINCT {row_hash_sql}) AS versions"),
        )
        .filter("records > 1")
    )
    return duplicates.join(
        count_verdicts(register, boundaries), "idsbr", "left"
    ).selectExpr(
        "idsbr",
        "records",
        "versions",
        "coalesce(inside_verdicts + outside_verdicts, 0) AS verdicts",
        "records * greatest(verdicts, 1) AS flagged_rows",
        "coalesce(inside_verdicts > 0 AND outside_verdicts > 0, false) AS mixed",
    )


def find_area_code_mismatches(register: DataFrame, features: DataFrame) -> DataFrame:
    """Validate area codes and names, returning one row per record and ``fault``."""
    code_parts = ", ".join(f"nullif({code}, '')" for code in ("kdprov", *AREA_CODES))
    villages = features.filter("idsls IS NOT NULL").select(village_id(), *AREA_NAMES)
    known_ids = villages.selectExpr("iddesa", "true AS mapped").distinct()
    known_names = villages.dropna().selectExpr("*", "true AS named").distinct()
    records = register.selectExpr(
        "record_no", "kode_wilayah", *AREA_NAMES, f"concat({code_parts}) AS iddesa"
    )
    joined = join_lookup(
        join_lookup(records, known_ids, ["iddesa"]),
        known_names,
        ["iddesa", *AREA_NAMES],
    )
    errors_sql = """
        IF(iddesa IS NULL, array('missing_code'), array(
            IF(kode_wilayah <=> iddesa, NULL, 'code_mismatch'),
            CASE WHEN mapped IS NULL THEN 'unknown_village'
                 WHEN named IS NULL THEN 'name_mismatch' END))
    """
    return joined.selectExpr("record_no", f"explode({errors_sql}) AS fault").dropna()


def find_name_variants(register: DataFrame, features: DataFrame) -> DataFrame:
    """Find area names in the register that differ from the area's most frequent name on the map.

    Dashboards filter points and boundaries by name, so each variant becomes a separate filter
    option. Replacing ``name`` with ``map_name`` fixes this. Areas are matched on ``kode_wilayah``.
    """
    area_keys = ["facet", "area_id"]

    def count_names(df: DataFrame, id_col: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', {area_code_sql(code, id_col)}, {name}"
            for code, name in zip(("idkab", "idkec", "iddesa"), AREA_NAMES, strict=True)
        )
        return (
            df.filter(f"{id_col} != ''")
            .selectExpr(f"stack(3, {stack_args}) AS (facet, area_id, name)")
            .groupBy(*area_keys, "name")
            .agg(F.expr("count(*) AS records"))
        )

    canonical_names = (
        count_names(features, "idsls")
        .filter("name != ''")
        .groupBy(*area_keys)
        .agg(F.expr("min_by(name, struct(-records, name)) AS map_name"))
    )
    joined = join_lookup(
        count_names(register, "kode_wilayah"), canonical_names, area_keys, "inner"
    )
    return joined.filter("NOT name <=> map_name")


def profile_columns(
    df: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS
) -> DataFrame:
    """Profile each string column's completeness, cardinality and mode in a single scan."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) AS size"))
    )
    # Ensure every column has an output row even if the table is empty.
    placeholder_rows = df.sparkSession.sql(
        "SELECT explode(split(:names, ',')) AS column_name, string(NULL) AS value, 0L AS size",
        args={"names": ",".join(columns)},
    )
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return (
        value_counts.unionByName(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, size, 0)) AS null_count"),
            F.expr("sum(IF(value = '', size, 0)) AS empty_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                f"min_by(value, struct(-size, value)) {non_null_filter} AS top_value"
            ),
            F.expr(f"coalesce(max(size) {non_null_filter}, 0) AS top_count"),
        )
    )


def count_by_regency_and_sector(
    register: DataFrame, industry_codes: DataFrame
) -> DataFrame:
    """Count businesses per regency and sector. A location quotient above 1 marks concentration."""
    counts_by_code = register.groupBy("kdkab", industry_code().alias("kbli")).agg(
        F.expr("count(*) AS records"), F.expr(f"count_if({IS_FOUND}) AS found")
    )
    sector_sql = "IF(kbli IS NULL, 'none', coalesce(sector, 'unlisted')) AS sector"
    return (
        counts_by_code.join(industry_codes, "kbli", "left")
        .groupBy("kdkab", F.expr(sector_sql))
        .agg(F.expr("sum(records) AS records"), F.expr("sum(found) AS found"))
        .withColumn("total", register.selectExpr("count(*)").scalar())
        .selectExpr("*", "records / sum(records) OVER (PARTITION BY kdkab) AS share")
        .selectExpr(
            "*",
            "share / (sum(records) OVER (PARTITION BY sector) / total) AS location_quotient",
        )
        .drop("total")
    )
