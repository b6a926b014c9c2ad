import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pinproof.llm.staged_run import RunMismatchError, run_stages


def keep(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def stop(spark, docs, data_dir):
    raise InterruptedError


@pytest.fixture
def run(spark, tmp_path):
    pq.write_table(pa.table({"doc_id": range(6)}), tmp_path / "documents.parquet")
    return lambda **stages: run_stages(
        spark, list(stages.items()), str(tmp_path), ["documents"], str(tmp_path / "out")
    )


def test_interrupted_run_resumes_from_incomplete_stage(spark, tmp_path, run):
    with pytest.raises(InterruptedError):
        run(even=keep("doc_id % 2 = 0"), large=stop)
    uncommitted_path = tmp_path / "out" / "large" / "v1-0badc0de"
    spark.range(90, 99).toDF("doc_id").write.parquet(str(uncommitted_path))

    results = run(even=stop, large=keep("doc_id > 0"), none=keep("false"))
    assert [result.rows for result in results.values()] == [3, 2, 0]
    assert sorted(results["large"].table.collect()) == [(2,), (4,)]
    assert results["none"].table.columns == ["doc_id"]


def test_resume_rejects_changed_stages_or_inputs(tmp_path, run):
    run(even=keep("doc_id % 2 = 0"))
    with pytest.raises(RunMismatchError):
        run(odd=stop)
    pq.write_table(pa.table({"doc_id": range(60)}), tmp_path / "documents.parquet")
    with pytest.raises(RunMismatchError):
        run(even=stop, large=stop)
