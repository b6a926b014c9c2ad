"""Diff two map editions and measure the impact on checked businesses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.analysis.flags import get_checked_points
from pinproof.functions.geometry import segments_sql
from pinproof.functions.text import area_code_sql
from pinproof.operators.containment import BoundaryMap
from pinproof.operators.ordering import first_per_group
from pinproof.vocabulary import AREA_NAMES


def diff_map_editions(old_shapes: DataFrame, new_shapes: DataFrame) -> DataFrame:
    """Return the neighbourhoods that were added, removed, renamed or redrawn.

    Each edition is deduplicated by id, keeping the first feature by ``feature_no`` in the old map
    and by ``file_name`` and ``feature_pos`` in the new one. A border is redrawn if its set of
    segments differs, so ring orientation, starting vertex and Z coordinates are ignored.
    """

    def prepare_edition(shapes: DataFrame, order_by: str, alias: str) -> DataFrame:
        deduplicated = first_per_group(
            shapes.filter("idsls IS NOT NULL"), ["idsls"], order_by
        )
        return deduplicated.selectExpr(
            "idsls",
            f"struct(struct({', '.join(AREA_NAMES)}) AS names, polygons) AS {alias}",
        )

    def distinct_segments_sql(alias: str) -> str:
        sorted_sql = f"sort_array({segments_sql(f'flatten({alias}.polygons)')})"
        return f"transform(array({sorted_sql}), es -> filter(es, (e, i) -> NOT e <=> get(es, i - 1)))"

    old = prepare_edition(old_shapes, "feature_no", "old")
    new = prepare_edition(new_shapes, "file_name, feature_pos", "new")
    # The inline generator prevents Spark from re-evaluating the border comparison in the filter.
    diff_sql = f"""inline(array(struct(
        CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
             ELSE 'changed' END AS change_type,
        old.names != new.names AS renamed,
        old.polygons != new.polygons AND {distinct_segments_sql("old")} != {distinct_segments_sql("new")} AS redrawn)))"""
    diff = old.join(new, "idsls", "full").selectExpr("idsls", diff_sql)
    return diff.filter("change_type != 'changed' OR renamed OR redrawn")


def compute_revision_impact(
    register: DataFrame, old_shapes: DataFrame, new_shapes: DataFrame
) -> DataFrame:
    """Return checked positions whose containment or village differs between map editions."""
    village_sql = f"{area_code_sql('iddesa')} AS iddesa"
    combined_map = BoundaryMap.prepare(
        old_shapes.selectExpr("false AS is_new", village_sql, "polygons").union(
            new_shapes.selectExpr("true AS is_new", village_sql, "polygons")
        )
    ).merging_copies("iddesa IS NULL", "iddesa", apart=["is_new"])
    return (
        combined_map.locate(
            get_checked_points(register, "record_no"), "is_new", "iddesa", how="inner"
        )
        .groupBy("record_no")
        .agg(
            F.expr("bool_or(NOT is_new) AS old_inside"),
            F.expr("bool_or(is_new) AS new_inside"),
            F.expr("min(IF(is_new, NULL, iddesa)) AS old_iddesa"),
            F.expr("min(IF(is_new, iddesa, NULL)) AS new_iddesa"),
        )
        .filter("old_inside != new_inside OR NOT old_iddesa <=> new_iddesa")
    )
