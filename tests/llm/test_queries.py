"""Tests for the built-in reports and the corpus pipeline on sample and empty tables."""

import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pinproof.llm import queries
from pinproof.session import session_settings
from pinproof.storage.scratch import store
from tests.llm import test_credentials, test_personal_data
from tests.llm.corpus import Writer, table
from tests.llm.test_decontamination import PASSAGE, reference_overlap
from tests.llm.test_simhash import UINT64_MASK, reference_fingerprint
from tests.llm.test_toxicity import written

REPORTS = (
    queries.secret_scan,
    queries.simhash_near_dedup,
    queries.toxicity_scores,
    queries.source_mix,
    queries.benchmark_decontamination,
    queries.html_main_text,
    queries.nearest_neighbours,
    queries.language_id,
    queries.personal_data_scan,
    queries.url_verdicts,
    queries.tokenizer_alignment,
    queries.best_fit_packing,
    corpus_pipeline.run,
)


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_return_no_rows(spark, tiny_dir, tmp_path, report):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert report(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "report, plain_spans, kinds",
    [
        (queries.secret_scan, test_credentials.base_spans, "assign access hex"),
        (
            queries.personal_data_scan,
            test_personal_data.base_spans,
            "email ip card phone",
        ),
    ],
)
def test_span_reports_match_reference_scan(spark, data_dir, report, plain_spans, kinds):
    texts = column_by_id(data_dir, "documents", "text")
    rows = report(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = sorted(
            plain_spans(texts[doc_id]), key=lambda span: (span[0], kinds.index(span[2]))
        )
        entries = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert counts == [
            sum(span[2] == kind for span in spans) for kind in kinds.split()
        ]
        assert digest == sha256(entries) and set(entries) <= set(
            reported_spans.split(",")
        )


def test_fingerprints_and_overlaps_match_brute_force(spark, tiny_dir):
    texts = column_by_id(tiny_dir, "documents", "text")
    items = list(column_by_id(tiny_dir, "benchmark", "text").items())
    assert dict(
        queries.simhash_near_dedup(spark, tiny_dir).drop("component_id").collect()
    ) == {
        doc_id: f"{reference_fingerprint(text) & UINT64_MASK:016x}"
        for doc_id, text in texts.items()
    }
    for doc_id, *actual in queries.benchmark_decontamination(spark, tiny_dir).collect():
        words, overlap, *ids = reference_overlap(texts[doc_id], items)
        assert actual == [
            words,
            overlap,
            len(ids),
            sha256(ids),
            overlap > 0 and 20 * overlap >= words,
        ]


@pytest.mark.parametrize(
    "report, guess, name, truth",
    [
        (queries.toxicity_scores, "predicted", "labels", "toxic"),
        (queries.language_id, "lang_pred", "documents", "lang"),
    ],
)
def test_held_out_accuracy(spark, data_dir, report, guess, name, truth):
    labels = column_by_id(data_dir, name, truth)
    rows = report(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row[guess] == labels[row.doc_id] for row in held_out) > 0.95 * len(
        held_out
    )


def test_nearest_neighbour_recall_on_sample_vectors(spark, data_dir):
    embeddings = column_by_id(data_dir, "embeddings", "embedding")
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    neighbours = queries.nearest_neighbours(spark, data_dir).collect()
    true_positives = 0
    assert len(neighbours) == 10 * (ids % 100 == 0).sum()
    for row in neighbours:
        distances = np.linalg.norm(vectors - embeddings[row.query_id], axis=1)
        assert row.score == pytest.approx(distances[ids == row.vec_id][0], rel=1e-12)
        true_positives += row.vec_id in ids[np.argsort(distances)[1:11]]
    assert (
        0.9 <= true_positives / len(neighbours) == pytest.approx(neighbours[0].recall)
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_duplicates, corpus_pipeline.mix_sources]
)
def test_texts_are_shuffled_only_once(spark, tiny_dir, capsys, stage):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs = queries.read_table(spark, tiny_dir, "documents")
        stage(spark, docs, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:row|text)#", plan)) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The insults and the email address are synthetic.
    generator = Writer()
    texts = {n: written(generator, 120, toxic=n < 30) for n in range(120)}
    texts |= {
        200: texts[50].upper(),
        201: f"{PASSAGE} {generator.text(40)}",
        203: None,
        204: "",
    }
    texts |= {
        202: f"{generator.text(90)} ann@example.org",
        None: generator.text(20_000),
    }
    rows = [
        (n, text, None, "ab"[n % 2] if n else None, len(text or ""))
        for n, text in texts.items()
    ]
    labels = {"doc_id": range(120), "toxic": [int(n < 30) for n in range(120)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), tmp_path / "benchmark.parquet"
    )

    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    snapshots = [[*rows, rows[60]]]
    for _, stage in corpus_pipeline.STAGES:
        result_df = store(
            stage(spark, table(spark, snapshots[-1], schema), str(tmp_path))
        ).table
        snapshots.append(result_df.collect())
    dropped_ids = [
        {row[0] for row in old} - {row[0] for row in new}
        for old, new in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids[:4] == [set(range(30)), {200, 204}, {201}, set()]
    assert [len(snapshot) for snapshot in snapshots[:5]] == [127, 97, 94, 93, 93]
    masked = texts[202].replace("ann@example.org", "[EMAIL]")
    assert set(snapshots[4]) - set(rows) == {(202, masked, None, "a", len(masked))}
    word_count = sum(len((row.text or "").split()) for row in snapshots[4])
    assert sum(len(row.text.split()) for row in snapshots[5]) == pytest.approx(
        word_count, abs=2
    )
    assert all(row.n_chars == len(row.text) for row in snapshots[5])
