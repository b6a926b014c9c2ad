import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pinproof.plans.register_split import merge_listings, split_register
from pinproof.queries import listings, steps
from pinproof.sources.listings import (
    TooManyKeys,
    profile_keys,
    read_listings,
    record_value,
    store_variant_listings,
)
from pinproof.storage.tables import VersionedTable
from tests import brute_force
from tests.builders import read_rows, write_files
from tests.compare import assert_same_rows
from tests.test_sinks import read_sheets


def listed_records(data_dir):
    files = sorted(
        (row["file_name"], row["content"])
        for row in read_rows(data_dir, "listing_files")
    )
    return [
        record
        for file_name, content in files
        if file_name.endswith(".json")
        for record in brute_force.parse_json(content)
    ]


def column_type(values):
    if values and all(isinstance(value, brute_force.Number) for value in values):
        fits_bigint = all(
            re.fullmatch(r"-?\d+", value) and -(2**63) <= int(value) < 2**63
            for value in values
        )
        return "bigint" if fits_bigint else "double"
    return (
        "boolean"
        if values and all(isinstance(value, bool) for value in values)
        else "string"
    )


def has_code(record):
    tokens = (
        (brute_force.as_text(record.get("kegiatan_usaha")) or "")
        .partition("KBLI:")[2]
        .split()
    )
    return bool(tokens) and not re.fullmatch(r"-?,*\]*", tokens[0])


def test_merge_listing_files(spark, any_dir):
    records = listed_records(any_dir)
    values_by_column = {
        key: [r[key] for r in records if r.get(key) is not None]
        for key in set().union(*records)
    }
    expected = (
        (key, column_type(v), len(v), len(records) - len(v))
        for key, v in values_by_column.items()
    )
    assert_same_rows(listings.merge_listing_files(spark, any_dir), expected)


def test_split_register_workbooks(spark, any_dir):
    records = listed_records(any_dir)
    records_by_regency = defaultdict(list)
    expected = []
    for record in records:
        records_by_regency[
            "UNKNOWN" if record.get("kdkab") is None else str(record["kdkab"])
        ].append(record)
    for code, regency_records in records_by_regency.items():
        regency_name = next(
            (row["nmkab"] for row in regency_records if row.get("nmkab") is not None),
            "UNKNOWN",
        )
        label = "".join(
            c for c in regency_name if c.isalnum() or c.isspace() or c in "_-"
        ).strip()
        file_name = f"SBR_{code}_{label}.xlsx".translate(
            {37: "%25", 47: "%2F", 92: "%5C"}
        )
        expected.append(
            (
                code,
                label,
                file_name,
                len(regency_records),
                sum(map(has_code, regency_records)),
            )
        )
    column_count = len(set().union(*records)) + 1
    assert_same_rows(
        listings.split_register_workbooks(spark, any_dir),
        ((*row, column_count) for row in expected),
    )
    workbook_plan_df = steps.first_label_per_group(spark, any_dir)
    assert_same_rows(
        workbook_plan_df.select(
            "kdkab", "regency_label", "workbook", "records", "coded_records"
        ),
        expected,
    )


def test_preserves_column_order_types_and_leading_zeros(spark, tmp_path):
    contents = {
        "a.json": '[{"zone": 2.5, "kdkab": "04", "KBLI": "old", '
        '"kegiatan_usaha": "KBLI: 01", "area": true}]',
        "b.json": '[{"kdkab": 4, "idsbr": 7, "zone": 1}]',
        "c.json": "[]",
    }
    input_dir = write_files(tmp_path / "in", contents)
    result = split_register(spark, input_dir, str(tmp_path / "out"))
    assert (
        result.files,
        result.records,
        result.coded_records,
        result.workbooks.files,
    ) == (3, 2, 1, 2)
    assert_same_rows(result.file_sizes, [("a.json", 1), ("b.json", 1), ("c.json", 0)])
    [rows] = read_sheets(tmp_path / "out" / "SBR_04_UNKNOWN.xlsx")
    assert [["".join(cell.itertext()) for cell in row] for row in rows] == [
        ["idsbr", "kdkab", "kegiatan_usaha", "area", "zone", "KBLI"],
        ["", "04", "KBLI: 01", "1", "2.5", "01"],
    ]
    merge_listings(spark, input_dir, str(tmp_path / "table"))
    merged_table = pq.read_table(
        tmp_path / "table", columns=["idsbr", "kdkab", "area", "zone"]
    )
    assert_same_rows(merged_table, [(None, "04", True, 2.5), (7, "4", None, 1.0)])


def test_union_by_name_combines_listings_and_register(spark, data_dir):
    listing_records = listed_records(data_dir)
    assert steps.json_document_scan(spark, data_dir).count() == len(listing_records)
    columns = ("idsbr", "kdkab", "allow_edit", "jumlah_pekerja")
    expected = (
        [brute_force.as_text(record.get(name)) for name in columns]
        for record in read_rows(data_dir, "register_records") + listing_records
    )
    union_df = steps.union_by_name(spark, data_dir)
    assert_same_rows(
        union_df.selectExpr(*(f"string({name})" for name in columns)), expected
    )


def test_variant_listings_load_100k_keys_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    contents = {
        f"{part}.json": json.dumps(
            [{"idsbr": n, f"answer {n}": n} for n in range(part, 10**5, 4)]
        )
        for part in range(4)
    }
    input_dir = write_files(tmp_path / "in", contents)
    original_collect = type(spark.range(0)).collect
    with pytest.raises(TooManyKeys):
        read_listings(spark, input_dir)

    def collect_with_size_check(df):
        assert len(rows := original_collect(df)) < 10
        return rows

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_with_size_check)
    records_df, record_count = store_variant_listings(
        input_dir, VersionedTable(spark, tmp_path / "table")
    )
    assert (record_count, profile_keys(records_df).count()) == (100_000, 100_001)
    answers_df = records_df.select(
        record_value("idsbr"), record_value("answer 77", "int")
    )
    assert_same_rows(answers_df.toDF("idsbr", "answer").dropna(), [("77", 77)])


def test_variant_listings_preserve_unusual_keys_and_value_types(spark, tmp_path):
    content = r"""[{"a": "04", "A": 4, "": {"b": [1.5]}, "x.\"y'": true, "a": "[1]"},
                   {"A": null}]"""
    input_dir = write_files(tmp_path / "in", {"a.json": content, "b.json": "[]"})
    records_df = store_variant_listings(
        input_dir, VersionedTable(spark, tmp_path / "table")
    ).table
    assert_same_rows(
        records_df.select(
            *map(record_value, ["a", "A", "", "x.\"y'"]), record_value("a", "int")
        ),
        [("[1]", "4", '{"b":[1.5]}', "true", None), (None,) * 5],
    )
    assert_same_rows(
        profile_keys(records_df).filter("length(key) < 2"),
        [("a", 1, 0, 1, 0, 0, 0), ("A", 2, 1, 0, 1, 0, 0), ("", 1, 0, 0, 0, 0, 1)],
    )
