"""Listing files: well-formed JSON arrays of objects, merged into one schema with inferred types.

``read_listings`` creates a column per key, which suits files that share a few hundred keys.
For records with arbitrary keys, ``store_variant_listings`` stores each as one VARIANT value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinproof.functions.json_text import (
    parse_array_sql,
    is_object_sql,
    parse_object_members,
    plain_text_sql,
    value_type_sql,
    with_members,
)
from pinproof.functions.sql import let_sql
from pinproof.session import session_settings
from pinproof.sources.folders import read_documents
from pinproof.storage.scratch import MaterializedTable, checkpoint
from pinproof.storage.tables import VersionedTable
from pinproof.vocabulary import REGISTER_COLUMNS

MAX_COLUMNS = 50_000
_VARIANT_SETTINGS = {
    # If an object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would create a Parquet column for each key in a file's first rows.
    "spark.sql.variant.inferShreddingSchema": "false",
}


class TooManyKeys(ValueError):
    """Raised when the number of distinct keys in the listing files exceeds the column limit."""


@dataclass(frozen=True)
class Listings:
    """The merged records of a folder of listing files.

    ``types`` maps every key to its SQL type: register columns first, then the rest sorted by name.
    Keys can be any string and may differ only in case, so ``records`` holds their values as strings
    in numbered columns, along with ``file_name`` and ``place``, a sortable position in the file.
    ``file_sizes`` has the ``records`` count per ``file_name``, and ``files`` is the file count.
    """

    records: DataFrame
    types: dict[str, str]
    file_sizes: DataFrame
    files: int

    def text_sql(self, key: str) -> str:
        """Return SQL for the key's raw value in ``records``, or for null if no file has the key."""
        return (
            f"value_{list(self.types).index(key)}"
            if key in self.types
            else "string(NULL)"
        )

    def typed_sql(self, key: str) -> str:
        """Return SQL that casts the key's value in ``records`` to its inferred type."""
        return f"CAST({self.text_sql(key)} AS {self.types[key]})"

    def table(self) -> DataFrame:
        """Return a DataFrame with one typed column per key, named after the key."""
        return self.records.selectExpr(*map(self.typed_sql, self.types)).toDF(
            *self.types
        )


def read_listings(
    spark: SparkSession, folder: str, max_columns: int = MAX_COLUMNS
) -> Listings:
    """Merge a folder's ``*.json`` files. The job fails if any is not an array of objects.

    Raises ``TooManyKeys`` if there are more than ``max_columns`` distinct keys.
    """
    documents = read_documents(spark, folder, ".json")
    observation = Observation()
    exploded = _explode_objects(
        documents.all().observe(observation, F.expr("count_if(piece_no = 0) AS files"))
    )
    # File sizes are skewed, so rebalance the records before the two passes below.
    exploded = checkpoint(exploded.repartition(documents.tasks))
    objects = exploded.filter("object IS NOT NULL")
    types = _infer_key_types(objects, max_columns)
    records = objects.selectExpr(
        "file_name", "struct(piece_no, position) AS place", "object"
    )
    if types:
        column_names = [f"value_{index}" for index in range(len(types))]
        records = with_members(records, list(types), column_names)
    file_sizes = exploded.groupBy("file_name").agg(F.expr("count(object) AS records"))
    return Listings(
        records.drop("object"), types, file_sizes, observation.get.get("files", 0)
    )


def store_variant_listings(folder: str, table: VersionedTable) -> MaterializedTable:
    """Overwrite ``table`` with each object's ``file_name``, sortable ``place`` and ``record``.

    Runs in a single pass without collecting the keys. Every value keeps its JSON type, and
    duplicate keys keep their last value. Files are validated as in ``read_listings``.
    """
    documents = read_documents(table.spark, folder, ".json")
    objects = (
        _explode_objects(documents.all())
        .filter("object IS NOT NULL")
        .repartition(documents.tasks)
    )
    # Parse each object separately, or its VARIANT metadata would hold every key in the file.
    record_sql = f"parse_json({plain_text_sql('object')}) AS record"
    with session_settings(table.spark, _VARIANT_SETTINGS):
        return table.replace(
            objects.selectExpr(
                "file_name", "struct(piece_no, position) AS place", record_sql
            )
        )


def record_value(key: str, data_type: str = "string") -> Column:
    """Extract any ``key`` from the VARIANT ``record``; null if it is missing or the cast fails."""
    members = F.col("record").cast("MAP<STRING, VARIANT>")
    return F.try_variant_get(F.try_element_at(members, F.lit(key)), "$", data_type)


def profile_keys(records: DataFrame) -> DataFrame:
    """Count the VARIANT records that contain each ``key``, in total and by value type.

    Keys are never collected to the driver, so there can be as many keys as records.
    """
    type_predicates = {
        "nulls": "= 'VOID'",
        "texts": "= 'STRING'",
        "numbers": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
        "booleans": "= 'BOOLEAN'",
        "nested": "RLIKE '^(ARRAY|OBJECT)'",
    }
    return (
        records.selectExpr("explode(CAST(record AS MAP<STRING, VARIANT>))")
        .selectExpr("key", "schema_of_variant(value) AS kind")
        .groupBy("key")
        .agg(
            F.expr("count(*) AS records"),
            *(
                F.expr(f"count_if(kind {predicate}) AS {name}")
                for name, predicate in type_predicates.items()
            ),
        )
    )


def _explode_objects(documents: DataFrame) -> DataFrame:
    """Explode into a marked ``object`` and ``position`` per row, both null for an empty array."""
    validated_sql = let_sql(
        "elements",
        parse_array_sql("content"),
        f"""IF(forall(elements, element -> {is_object_sql("element")}), elements,
               raise_error(concat(file_name, ' is not a JSON array of objects')))""",
    )
    return documents.selectExpr(
        "file_name",
        "piece_no",
        f"posexplode_outer({validated_sql}) AS (position, object)",
    )


def _infer_key_types(objects: DataFrame, max_keys: int) -> dict[str, str]:
    deduplicated_entries_sql = """
        IF(size(array_distinct(entries.key)) = size(entries), entries,
           filter(entries, (entry, i) ->
               NOT array_contains(slice(entries.key, i + 2, size(entries)), entry.key)))
    """
    key_types = (
        objects.select(
            F.map_entries(parse_object_members("object", "MAP<STRING, STRING>")).alias(
                "entries"
            )
        )
        .selectExpr(f"inline({deduplicated_entries_sql})")
        .selectExpr("key", f"{value_type_sql('value')} AS value_type")
        .groupBy("key")
        .agg(F.expr("""
                CASE WHEN every(value_type = 'bigint') THEN 'bigint'
                     WHEN every(value_type IN ('bigint', 'double')) THEN 'double'
                     WHEN every(value_type = 'boolean') THEN 'boolean'
                     ELSE 'string' END
            """))
    )
    types_by_key = dict(key_types.limit(max_keys + 1).collect())
    if len(types_by_key) > max_keys:
        raise TooManyKeys(
            f"the files have over {max_keys} distinct keys; store them as open listings"
        )
    register_keys = [name for name in REGISTER_COLUMNS if name in types_by_key]
    return {
        key: types_by_key[key]
        for key in (*register_keys, *sorted(types_by_key.keys() - register_keys))
    }
